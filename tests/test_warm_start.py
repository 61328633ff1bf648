"""Test that a stream seeded from an archive does not repeatedly copy or shuffle its history."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from payrisk.functions.clock import DAY, HOUR
from payrisk.operators import arrival
from payrisk.operators.features import (
    ONLINE_FEATURES,
    WEIGHT_COLUMN,
    Lookback,
    history_columns,
    compute_measures_with_history,
    select_payment_columns,
)
from payrisk.schemas import ARCHIVED_PAYMENT_SCHEMA, STRING, struct
from payrisk.session import cut_lineage, session_sized_for
from payrisk.sources.stores import KeySet
from payrisk.streaming.history import HistorySettings, UserHistory
from tests.compare import assert_same_rows, collect_rows
from tests.rows import collect_by_id, make_df, make_payment

COLUMNS = history_columns(ONLINE_FEATURES)


def make_history_entries(spark, rows):
    return select_payment_columns(make_df(spark, rows), COLUMNS).withColumn(
        WEIGHT_COLUMN, lit(1)
    )


def make_seeded_history(spark, path, rows, **overrides):
    stream_df = spark.readStream.schema(ARCHIVED_PAYMENT_SCHEMA).parquet(str(path))
    settings = replace(HistorySettings(fold_days=4), **overrides)
    history = UserHistory(
        stream_df, COLUMNS, Lookback.of(ONLINE_FEATURES), str(path), settings
    )
    history.seed(make_df(spark, rows))
    return history


def test_seeding_writes_each_payment_once(spark, tmp_path, either_path):
    rows = [
        make_payment(str(n), n * HOUR, user_id="ann" if n % 4 else str(n))
        for n in range(40)
    ]
    rows += rows[:2] * 9
    make_seeded_history(spark, tmp_path, rows)
    KeySet(spark, f"{tmp_path}/ids", struct(transaction_id=STRING)).seed(
        make_df(spark, rows)
    )
    reader = spark.read.option("recursiveFileLookup", "true")
    weights_df = (
        reader.parquet(f"{tmp_path}/history").groupBy("form").sum(WEIGHT_COLUMN)
    )
    assert dict(weights_df.collect()) == {"single": 40, "total": 40, "first use": 0}
    assert reader.parquet(f"{tmp_path}/ids").count() == 40


@pytest.mark.usefixtures("either_path")
def test_bulk_batch_reads_exact_history_without_shuffling_it(spark, tmp_path, capsys):
    spark = session_sized_for(spark, 0)
    rng = random.Random(3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def make_random_payment(transaction_id, day):
        return make_payment(
            transaction_id,
            day * DAY + rng.randrange(12) * HOUR / 4,
            str(rng.randrange(99)),
            user_id=rng.choice("aaaabc"),
            merchant_id=rng.choice([None, *"lmnopqr"]),
            device_id=rng.choice([None, *"tuvwxyz"]),
            recipient_country=rng.choice([None, "SG"]),
        )

    past_payments = [
        make_random_payment(str(n), rng.randrange(60)) for n in range(1500)
    ]
    new_payments = [
        make_random_payment(f"new{n}", rng.choice([13, 57, 60])) for n in range(40)
    ]
    history = make_seeded_history(spark, tmp_path, past_payments, bulk_rows=10)
    with history.advanced(
        make_history_entries(spark, [*new_payments, past_payments[0]]), "new"
    ) as batch:
        actual = collect_rows(batch.new_payments(ONLINE_FEATURES))
        batch.earlier.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    expected_df = compute_measures_with_history(
        make_history_entries(spark, new_payments),
        make_history_entries(spark, past_payments),
        ONLINE_FEATURES,
    )
    assert_same_rows(actual, collect_rows(expected_df))


def test_features_on_arrival_does_not_materialize_full_history(spark, monkeypatch):
    materialized_dfs = []

    def cut_lineage_spy(df):
        materialized_dfs.append(cut_lineage(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(arrival, "cut_lineage", cut_lineage_spy)
    history_df = make_history_entries(
        spark,
        [make_payment(str(n), n * DAY / 2, merchant_id=str(n)) for n in range(100)],
    )
    arrivals_df = make_history_entries(
        spark, [make_payment("100", 50 * DAY, merchant_id="new")]
    )
    features_df = arrival.features_on_arrival(
        arrivals_df, history_df, "int(transaction_id)"
    )
    assert collect_by_id(features_df, "unique_merchants_24h") == {"100": 2}
    assert sum(df.count() for df in materialized_dfs) < 20
