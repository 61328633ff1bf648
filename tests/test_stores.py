"""Test that table writes and batch load jobs are idempotent and do not lose data."""

import json
import uuid
from contextlib import nullcontext
from datetime import UTC, datetime
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import col, raise_error, when

from payrisk.functions.clock import DAY
from payrisk.jobs import backfill, snapshots
from payrisk.operators.views import register_hourly_fraud_summary
from payrisk.schemas import AUDIT_TABLE, SNAPSHOT_TABLE, TRIGGER_TABLE
from payrisk.session import get_checkpoint_dir
from payrisk.sources.feature_store import ServedStore, export_features
from payrisk.sources.folders import AtomicDirectory
from payrisk.sources.stores import (
    append_load,
    open_latest_table,
    read_loads,
    open_summed_table,
)
from payrisk.sources.tables import read_table
from tests.rows import collect_by_id, make_df, make_payment


def make_key_value_df(spark, **values):
    return spark.createDataFrame(values.items(), "key string, value bigint").coalesce(1)


def get_parquet_mtimes(path):
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")}


def test_append_load_is_atomic_and_idempotent(spark, folder):
    failing_df = spark.range(4).select(
        when(col("id") == 3, raise_error("lost")).cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        append_load(failing_df.toDF("id"), folder, "monday")
    assert read_loads(spark, folder, "id bigint").count() == 0
    for _ in range(2):
        append_load(spark.range(4), folder, "monday")
    assert read_loads(spark, folder, "id bigint").count() == 4


def test_upsert_keeps_latest_record_regardless_of_load_order(spark, folder):
    loads = [
        make_key_value_df(spark, a=1, b=5),
        make_key_value_df(spark, a=3),
        make_key_value_df(spark, a=2, c=0),
    ]
    for index, ordered_loads in enumerate(list(permutations(loads))[::2]):
        table = open_latest_table(
            spark, f"{folder}/{index}", ["key"], ["value"], compact_every=2
        )
        for load_df in (*ordered_loads, ordered_loads[0]):
            table.upsert(load_df)
        assert collect_by_id(table.read(), "value", "key") == {"a": 3, "b": 5, "c": 0}


def test_compaction_preserves_sums_and_deletes_only_current_run_loads(spark, tmp_path):
    open_summed_table(spark, str(tmp_path), ["key"]).upsert(
        make_key_value_df(spark, a=100), "earlier-run"
    )
    table = open_summed_table(spark, str(tmp_path), ["key"], compact_every=2)
    for batch_id in range(5):
        for _ in range(2):
            table.upsert(make_key_value_df(spark, a=1), f"batch{batch_id}")
    assert collect_by_id(table.read(), "value", "key") == {"a": 105}
    load_ids = [path.name.partition("-")[2] for path in sorted(tmp_path.iterdir())]
    assert "earlier-run" in load_ids and "batch0" not in load_ids
    assert load_ids[-3:] == ["compacted2", "batch3", "batch4"]


def test_backfill_recovers_from_interrupted_swap_without_data_loss(
    spark, folder, monkeypatch
):
    output_path = f"{folder}/scores"
    original_take_in = AtomicDirectory.take_in

    def failing_take_in(self, path, name):
        if self.path == output_path:
            raise OSError("lost")
        original_take_in(self, path, name)

    backfill.backfill_scores(make_df(spark, [make_payment("a")]), output_path, "v1")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(AtomicDirectory, "take_in", failing_take_in)
        backfill.backfill_scores(make_df(spark, [make_payment("b")]), output_path, "v2")
    backfill.backfill_scores(make_df(spark, [make_payment("c")]), output_path, "v3")
    assert collect_by_id(spark.read.parquet(output_path), "model_version") == {
        "a": "v1",
        "b": "v2",
        "c": "v3",
    }


def test_dashboard_view_lookback_is_relative_to_current_time(spark):
    row = {
        "payment_rail": "PROMPTPAY",
        "country_code": "TH",
        "risk_level": "LOW",
        "decision": "APPROVE",
        "processing_latency_ms": 45,
    }
    rows = [
        {**row, "transaction_time": datetime.now(UTC) - days_ago * DAY}
        for days_ago in (0, 8)
    ]
    register_hourly_fraud_summary(make_df(spark, rows, AUDIT_TABLE.schema))
    summary_df = spark.sql(
        "SELECT total_transactions, p99_latency_ms FROM hourly_fraud_summary"
    )
    assert list(map(tuple, summary_df.collect())) == [(1, 45)]


class FakeKeyValueServer:
    """Fake key-value server that records each `mset` call in a JSON file."""

    def __init__(self, folder):
        self.folder = folder

    def connector(self):
        folder = self.folder

        def mset(entries):
            (folder / uuid.uuid4().hex).write_text(json.dumps(entries))

        return lambda: nullcontext(SimpleNamespace(mset=mset))

    def received(self):
        chunks = (json.loads(file.read_text()) for file in self.folder.iterdir())
        return sorted(
            [(key, json.loads(text)["n"]) for key, text in chunk.items()]
            for chunk in chunks
        )


def make_user_counts_df(spark, **counts):
    return make_key_value_df(spark, **counts).toDF("user_id", "n")


def test_features_are_exported_as_json_by_user(spark, tmp_path):
    server = FakeKeyValueServer(tmp_path)
    export_features(
        make_user_counts_df(spark, a=1, b=None, c=3), server.connector(), chunk_size=2
    )
    assert server.received() == [
        [("features:a", 1), ("features:b", None)],
        [("features:c", 3)],
    ]


def test_online_store_exports_latest_records_for_upserted_users(
    spark, folder, tmp_path
):
    store = open_latest_table(spark, folder, ["user_id"], ["n"])
    server = FakeKeyValueServer(tmp_path)
    store.upsert(make_user_counts_df(spark, a=5, b=1))
    ServedStore(store, server.connector()).upsert(make_user_counts_df(spark, a=2))
    assert server.received() == [[("features:a", 5)]]


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = MagicMock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert get_checkpoint_dir(cluster_session) == "hdfs:///shared"
