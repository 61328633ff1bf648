"""Sessionise each key's rows without sorting the individual rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag, unix_micros

from payrisk.functions.clock import to_micros, period_index


def sessionise_blocks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Aggregate rows by key and time `block` of length `gap`, and assign each block a `session`.

    Inactivity longer than `gap` starts a new session. Rows within a block are never that far
    apart, so only the aggregated rows need sorting. There is at most one per key and block,
    however large the key. Each has the block's `first_time`, `last_time` and the given aggregates.
    """
    blocks = df.groupBy(*keys, period_index(time_col, gap).alias("block")).agg(
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        *aggregates
    )
    key_window = Window.partitionBy(*keys).orderBy("block")
    idle_micros = unix_micros("first_time") - unix_micros(
        lag("last_time").over(key_window)
    )
    return (
        blocks.withColumn("_opens", idle_micros > to_micros(gap))
        .withColumn("session", count_if("_opens").over(key_window))
        .drop("_opens")
    )
