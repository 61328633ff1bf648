"""Helpers for writing streaming DataFrames to sinks."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from payrisk.operators.messages import to_messages
from payrisk.session import cached
from payrisk.sources.topics import Topic

# Arguments for `DataStreamWriter.trigger`. None starts each micro-batch as soon as possible.
Trigger = Mapping[str, object] | None
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def _build_writer(
    stream_df: DataFrame, checkpoint: str, trigger: Trigger
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger) if trigger else writer


def start_parquet_sink(
    stream_df: DataFrame, path: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Append a stream to a Parquet table using Spark's exactly-once file sink."""
    return _build_writer(stream_df, checkpoint, trigger).format("parquet").start(path)


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Cache each micro-batch and call `handler(batch_df, load_id)` if it is non-empty.

    `load_id` is an idempotency key: stable across retries of a batch and otherwise unique, even
    across jobs that share an output or after a checkpoint is replaced.
    """
    # A streaming query runs in a cloned session, which may have adaptive query execution disabled.
    # A union inherits the session of its left side, so `handler` runs in the caller's session.
    empty_df = stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch_df):
            # count() materializes the cache, which gives Spark size statistics for the batch.
            if batch_df.count():
                handler(empty_df.union(batch_df), f"{query_id}-{batch_id:010}")

    return (
        _build_writer(stream_df, checkpoint, trigger)
        .foreachBatch(process_batch)
        .start()
    )


def start_publishing(
    records_df: DataFrame,
    schema: StructType,
    topic: Topic,
    checkpoint: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Publish a stream of records as unkeyed JSON messages."""
    return start_foreach_batch(
        to_messages(records_df, schema), topic.publish, checkpoint, trigger
    )
