"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys` with null-safe equality, so that nulls match as they do in `groupBy`."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def find_existing_keys(
    batch_df: DataFrame, target_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the keys of a cached `batch_df` that already exist in a much larger `target_df`.

    Counting the batch materialises the cache, so Spark knows its size. If that is under the
    broadcast threshold, `target_df` is scanned without being shuffled.
    """
    batch_df.count()
    return target_df.select(*keys).join(batch_df.select(*keys), keys, "left_semi")


def drop_existing_keys(
    batch_df: DataFrame, target_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Drop the rows of a cached `batch_df` whose keys exist in a much larger `target_df`."""
    return batch_df.join(
        find_existing_keys(batch_df, target_df, keys), keys, "left_anti"
    )
