"""Tests that rescoring and loading an archive avoid unnecessary caching."""

import pytest

from payrisk.functions.clock import DAY, HOUR
from payrisk.jobs import backfill
from payrisk.schemas import AUDIT_TABLE, TRIGGER_TABLE
from tests.rows import START, collect_by_id, make_df, make_payment


@pytest.fixture
def cached_columns(spark, monkeypatch):
    """Record the columns of each DataFrame that is persisted."""
    df_class = type(spark.range(0))
    recorded_columns = []
    original_persist = df_class.persist

    def persist_spy(df):
        recorded_columns.append(df.columns)
        return original_persist(df)

    monkeypatch.setattr(df_class, "persist", persist_spy)
    return recorded_columns


def test_rescoring_replaces_records_without_caching(spark, folder, cached_columns):
    rows = [make_payment("a"), make_payment("b", HOUR), make_payment("c", DAY)]
    backfill.backfill_scores(make_df(spark, rows), folder, "v1", START + DAY)
    backfill.backfill_scores(make_df(spark, rows[1:]), folder, "v2", START + DAY)
    assert collect_by_id(spark.read.parquet(folder), "model_version") == {
        "a": "v1",
        "b": "v2",
        "c": "v2",
    }
    assert not cached_columns
