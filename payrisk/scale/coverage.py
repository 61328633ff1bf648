"""Block-level aggregates for checking whether a value occurred within a sliding window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, when

from payrisk.functions.clock import floor_div


def compute_block_coverage(
    df: DataFrame, keys: Sequence[str], column: str, position: Column, block_size: int
) -> DataFrame:
    """Return one row per key, non-null value of `column` and `block` that the value covers.

    Each occurrence covers its own block and the next, since a window (t - block_size, t] lies in
    t's block and the previous one. The window contains the value if and only if `first_own <= t`
    or `last_before > t - block_size`, where `first_own` is the value's first position in the
    block and `last_before` is its last position in the previous block.
    """
    is_carried_over = col("_ahead") == 1
    return (
        df.filter(isnotnull(column))
        .select(
            *keys, column, position.alias("_at"), explode(lit([0, 1])).alias("_ahead")
        )
        .groupBy(
            *keys,
            column,
            (floor_div(col("_at"), block_size) + col("_ahead")).alias("block")
        )
        .agg(
            F.min(when(~is_carried_over, col("_at"))).alias("first_own"),
            F.max(when(is_carried_over, col("_at"))).alias("last_before"),
        )
    )
