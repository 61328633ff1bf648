"""Replay a stored table through a streaming job, in order, for backfills or to test changes."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from payrisk.functions.arrays import array_literal, search_sorted_right
from payrisk.session import SHUFFLE_PARTITIONS_SETTING, session_sized_for
from payrisk.sources.folders import AtomicDirectory

MAX_BATCH_ROWS_SETTING = "spark.payrisk.maxReplayBatchRows"
DEFAULT_MAX_BATCH_ROWS = 50_000_000

# Write several files per batch, even if the source table is a single unsplittable file.
_FILES_PER_BATCH = 4
_MIN_FILE_ROWS = 3000

_MAX_STATE_PARTITIONS = 200
_ROWS_PER_STATE_PARTITION = 250_000


def get_max_state_partitions(spark: SparkSession) -> int:
    """Return the partition limit for jobs that keep rows in the state store: at most one per core.

    Each task of such a job reports metrics for every partition to the driver, so driver traffic
    grows quadratically with the partition count. The limit must therefore not scale with table size.
    """
    return min(spark.sparkContext.defaultParallelism, _MAX_STATE_PARTITIONS)


def compute_split_points(rows: DataFrame, position: Column, parts: int) -> list[int]:
    """Return the positions that split `rows` into `parts` ranges of roughly equal row count."""
    percentiles = [i / parts for i in range(parts)]
    lower_bounds = rows.agg(
        percentile_approx(position, percentiles, 30 * parts)
    ).first()[0]
    return lower_bounds[1:] if lower_bounds else []


def range_partition_id(position: Column, cuts: Sequence[int]) -> Column:
    """Return the zero-based range index of `position`, treating `cuts` as inclusive lower bounds."""
    return search_sorted_right(
        array_literal(sorted(cuts), "array<bigint>"), position, len(cuts)
    )


def compute_batch_boundaries(
    rows: DataFrame, position: Column, batches: int = 3, stateful: bool = False
) -> list[int]:
    """Return boundaries for `batches` roughly equal batches, or more if they exceed the row limit.

    A `stateful` job holds a whole batch in state, so `get_max_state_partitions` also caps its size.
    """
    spark = rows.sparkSession
    max_rows = int(spark.conf.get(MAX_BATCH_ROWS_SETTING, str(DEFAULT_MAX_BATCH_ROWS)))
    if stateful:
        max_rows = min(
            max_rows, get_max_state_partitions(spark) * _ROWS_PER_STATE_PARTITION
        )
    return compute_split_points(
        rows, position, max(batches, math.ceil(rows.count() / max_rows))
    )


class Replay:
    """A table split into consecutive batches, released one by one into a stream's source directory.

    `position` is an integer ordering column; rows with the same position stay in the same batch.
    `cuts` are the batch boundaries, by default from `compute_batch_boundaries` for `batches`.
    Tables replayed together must share the same boundaries to stay in sync. Each batch is a
    directory of files that are written and read in parallel.
    """

    def __init__(
        self,
        rows: DataFrame,
        work_dir: str,
        position: Column,
        batches: int = 3,
        cuts: Sequence[int] | None = None,
    ):
        self.spark = rows.sparkSession
        self._schema = rows.schema
        self.size = rows.count()
        self.cuts = (
            compute_batch_boundaries(rows, position, batches) if cuts is None else cuts
        )
        self._numbered = rows.withColumn(
            "batch", range_partition_id(position, self.cuts)
        )
        self._next = 0
        rows_per_file = max(
            _MIN_FILE_ROWS, self.size // ((len(self.cuts) + 1) * _FILES_PER_BATCH)
        )
        writer = self._numbered.write.partitionBy("batch").option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(f"{work_dir}/waiting")
        self._waiting = AtomicDirectory(self.spark, f"{work_dir}/waiting")
        self._released = AtomicDirectory(self.spark, f"{work_dir}/released")

    def stream(self, spark: SparkSession | None = None) -> DataFrame:
        """Return a streaming DataFrame over the released batches."""
        reader = (spark or self.spark).readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", "true").parquet(self._released.path)

    def backlog(self, partition: str) -> Callable[[], list[int]]:
        """Return a function that lists the `partition` values that still have unreleased rows."""
        last_batches = self._numbered.groupBy(partition).agg(F.max("batch")).collect()
        return lambda: [
            value for value, last_batch in last_batches if last_batch >= self._next
        ]

    def release(self, before: int | None = None) -> bool:
        """Release the next batch, or return False if none remain. Stop at the boundary `before`."""
        batch_limit = (
            len(self.cuts) + 1
            if before is None
            else sum(boundary <= before for boundary in self.cuts)
        )
        if self._next >= batch_limit:
            return False
        batch_name, self._next = f"batch={self._next}", self._next + 1
        if batch_name in self._waiting:
            self._released.take_in(self._waiting / batch_name, batch_name)
        return True


def run_replay(
    start: Callable[..., StreamingQuery | list[StreamingQuery]],
    *replays: Replay,
    before: int | None = None,
    stateful: bool = False,
) -> list[StreamingQuery]:
    """Call `start` on the replay streams, process the batches in order, then stop the queries.

    A `stateful` job is one that keeps rows in Spark's state store, such as a stream-stream join.
    """
    spark = session_sized_for(replays[0].spark, sum(replay.size for replay in replays))
    if stateful:
        num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING,
            min(num_partitions, get_max_state_partitions(spark)),
        )
    if any(replay.cuts != replays[0].cuts for replay in replays):
        raise ValueError(
            "Tables that are played together must be cut at the same positions"
        )
    # The streams advance in sync, so an idle stream doesn't need to hold back the watermark.
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "max")
    started = start(*(replay.stream(spark) for replay in replays))
    queries = started if isinstance(started, list) else [started]
    try:
        while any([replay.release(before) for replay in replays]):
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return queries
