"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    regexp_count,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payrisk.llm.words import WORD_PATTERN
from payrisk.session import cut_lineage

_ROW_BATCH_SIZE = 512


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def text_bytes(documents: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return documents.select(F.sum(octet_length("text"))).first()[0] or 0


def identity() -> Column:
    """Build a join key that distinguishes documents even when their ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("version"))


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased_cols)


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, replacing columns of the same name."""
    if result_cols:
        df = df.withColumn("row", col("row").dropFields(*result_cols))
    return df.select("row.*", *result_cols)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, then delete its upstream shuffle files."""
    checkpointed_df = cut_lineage(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `checkpoint_and_cleanup` wrapper whose temporary checkpoints are deleted on exit."""
    checkpoint_paths = []

    def checkpoint(df: DataFrame) -> DataFrame:
        checkpointed_df = checkpoint_and_cleanup(df)
        checkpoint_paths.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed_df

    try:
        yield checkpoint
    finally:
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, checkpoint_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a non-null `key` that may be heavily skewed in `df`.

    Spark splits a skewed join only if both sides read directly from a shuffle added for that join,
    which is not the case after aggregating by the same key. Joining on a struct forces such a
    shuffle on each side.
    """
    keyed_df = lookup_df.withColumn("_key", struct(key)).drop(key)
    return df.join(keyed_df, struct(key) == col("_key"), how).drop("_key")


def hash_bucket(hash_col: str, num_rows: int) -> Column:
    """Assign rows to about sqrt(`num_rows`) ordered buckets by the high bits of a 64-bit hash."""
    return shiftright(hash_col, 63 - num_rows.bit_length() // 2)


def with_offsets(
    df: DataFrame,
    output_col: str,
    key: str,
    bucket: Column,
    order_by: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add the cumulative `weight` of the preceding rows with the same non-null `key`.

    `bucket` must be non-decreasing in `order_by`. Running sums are computed per bucket and offset
    by the totals of earlier buckets, so keys may be arbitrarily skewed.
    """
    df = df.withColumns({"_cell": bucket, "_weight": weight.cast("long")})

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("_weight").over(frame) - col("_weight")

    bucket_totals = df.groupBy(key, "_cell").agg(F.sum("_weight").alias("_weight"))
    bucket_offsets = bucket_totals.select(
        key, "_cell", sum_preceding([key], ["_cell"]).alias("_carry")
    )
    return (
        df.join(bucket_offsets, [key, "_cell"])
        .withColumn(output_col, col("_carry") + sum_preceding([key, "_cell"], order_by))
        .drop("_cell", "_weight", "_carry")
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func` as dicts, converting them in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _ROW_BATCH_SIZE)
            for row in batch.slice(start, _ROW_BATCH_SIZE).to_pylist()
        )
        for output_rows in batched(func(input_rows), _ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)
