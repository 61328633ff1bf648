"""Top-N rows per key. Each task applies the limit before the shuffle, avoiding hot-key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, numbered from 1 in `rank_col`.

    Spark applies limits up to `spark.sql.optimizer.windowGroupLimitThreshold` before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by `order_by`."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per key with the greatest values in the `order_by` columns."""
    return first_per_key(df, keys, [desc(name) for name in order_by])
