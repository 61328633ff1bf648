"""Test that stateful replays handle larger tables with more batches, not more state partitions."""

from pyspark.sql.functions import col

from payrisk.plans.streams import queries
from payrisk.session import SHUFFLE_PARTITIONS_SETTING, session_sized_for
from payrisk.sources import replay


def test_state_partition_count_is_capped_for_large_tables(
    spark, odd_dir, tmp_path, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_SETTING, cores + 3)
    monkeypatch.setattr(
        replay,
        "session_sized_for",
        lambda base_session, _: session_sized_for(base_session, 10**9),
    )
    monkeypatch.setattr(queries, "work_folder", lambda *_: str(tmp_path))
    assert not queries.stream_score_payment_match(session, odd_dir).isEmpty()
    partitions = {
        state_dir.name for state_dir in tmp_path.glob("checkpoint/state/*/[0-9]*")
    }
    assert 0 < len(partitions) <= cores


def test_stateful_batch_size_matches_state_partition_capacity(spark):
    max_batch_rows = replay.get_max_state_partitions(spark) * 250_000
    df = spark.range(5 * max_batch_rows)
    assert len(replay.compute_batch_boundaries(df, col("id"), stateful=True)) + 1 == 5
