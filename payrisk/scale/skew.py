"""Detect hot keys that are too large for one task and choose split points to partition them.

`measure_skew` samples a table and collects a bounded list of split points. Results are the same
for any choice of split points; the sample only affects how evenly the work is distributed.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from payrisk.functions.arrays import evaluate_once, array_literal, search_sorted_right
from payrisk.scale.joins import join_null_safe
from payrisk.session import SHUFFLE_PARTITIONS_SETTING

MIN_SLICE_ROWS_SETTING = "spark.payrisk.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
MAX_SLICE_ROWS = 4_000_000
MAX_CUTS = 20_000
SAMPLES_PER_SLICE = 24


@dataclass(frozen=True)
class KeyOrdering:
    """The partition keys and the sort order of rows within each key.

    `position` is a SQL expression for a non-null integer, such as a time in microseconds.
    `tie` is a SQL expression for a non-null string that breaks ties between equal positions.
    """

    keys: tuple[str, ...]
    position: str
    tie: str = "''"

    def owner(self) -> Column:
        """Return a 64-bit hash of the row's key. A collision only makes a small key look hot."""
        return xxhash64(*self.keys) if self.keys else lit(0).cast("long")

    def place(self) -> list[Column]:
        """Return the row's key hash, position and tiebreaker, comparable with a `SplitPoint`."""
        return [
            self.owner().alias("owner"),
            expr(self.position).cast("long").alias("position"),
            expr(self.tie).alias("tie"),
        ]


class SplitPoint(NamedTuple):
    """A boundary within one key's rows at which a new partition begins."""

    owner: int
    position: int
    tie: str


@dataclass(frozen=True)
class SkewProfile:
    """A key ordering and the sorted split points that divide hot keys into balanced partitions."""

    axis: KeyOrdering
    cuts: tuple[SplitPoint, ...] = ()

    @cached_property
    def cuts_by_key(self) -> dict[int, list[SplitPoint]]:
        """The split points of each hot key, grouped by key hash (`owner`)."""
        return {
            key_hash: list(splits)
            for key_hash, splits in groupby(self.cuts, lambda split: split.owner)
        }

    def is_hot(self) -> Column:
        """Return whether the row's key has a split point."""
        return self.axis.owner().isin(list(self.cuts_by_key))

    def key_number(self) -> Column:
        """Return the zero-based index of the row's key in `cuts_by_key`, or null if it isn't hot."""
        key_hashes = array_literal(list(self.cuts_by_key), "array<bigint>")
        hot_key_count = len(self.cuts_by_key)
        rank = evaluate_once(
            self.axis.owner(),
            lambda key_hash: search_sorted_right(key_hashes, key_hash, hot_key_count),
        )
        return when(self.is_hot(), rank - 1)

    def part(self) -> Column:
        """For a hot key's row, count the key's split points at or before the row's position."""
        split_positions = [
            [split.position for split in splits] for splits in self.cuts_by_key.values()
        ]
        key_splits = get(
            array_literal(split_positions, "array<array<bigint>>"), self.key_number()
        )
        position = expr(self.axis.position)
        max_length = max(map(len, split_positions))
        return evaluate_once(
            key_splits, lambda splits: search_sorted_right(splits, position, max_length)
        )

    def lanes(self) -> Column:
        """Return the number of salt buckets to spread the row's key across."""
        bucket_counts = array_literal(
            [len(splits) + 1 for splits in self.cuts_by_key.values()], "array<int>"
        )
        return coalesce(get(bucket_counts, self.key_number()), lit(1))

    def salt(self) -> Column:
        """Return a deterministic salt for the row, from 0 to `lanes() - 1`."""
        return pmod(xxhash64(*self.axis.place()), self.lanes()).cast("int")


def get_slice_size(spark: SparkSession, row_count: int) -> int:
    """Return the maximum rows of one key that a task should get in a table of `row_count` rows."""
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return max(
        min_rows,
        min(row_count // (4 * num_partitions), MAX_SLICE_ROWS),
        row_count // MAX_CUTS,
    )


def measure_skew(
    df: DataFrame, ordering: KeyOrdering, row_count: int | None = None
) -> SkewProfile:
    """Sample `df` and compute split points for every key that exceeds the slice size.

    This runs a count, unless `row_count` is given, and one scan of the columns in `ordering`, so
    `df` should be cheap to read. Regardless of table size, the sample holds at most about
    `MAX_CUTS * SAMPLES_PER_SLICE` rows, and only the split points are collected to the driver.
    """
    row_count = df.count() if row_count is None else row_count
    slice_size = get_slice_size(df.sparkSession, row_count)
    if row_count <= slice_size:
        return SkewProfile(ordering)
    stride = min(SAMPLES_PER_SLICE, slice_size)
    key_window = Window.partitionBy("owner").orderBy("position", "tie")
    splits_df = (
        df.sample(fraction=stride / slice_size, seed=0)
        .select(*ordering.place())
        .withColumn("number", row_number().over(key_window))
        .filter(col("number") % stride == 0)
        .drop("number")
    )
    return SkewProfile(
        ordering, tuple(sorted({SplitPoint(*row) for row in splits_df.collect()}))
    )


def find_hot_keys(df: DataFrame, column: str, row_count: int | None = None) -> list:
    """Return the non-null values of `column` that fill a slice, at most one per split point."""
    df = df.filter(isnotnull(column))
    skew = measure_skew(df, KeyOrdering((column,), "0"), row_count)
    if not skew.cuts:
        return []
    return [
        value
        for (value,) in df.filter(skew.is_hot()).select(column).distinct().collect()
    ]


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, skew: SkewProfile, how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, salting only the hot keys.

    Rows with the same key, position and tiebreaker get the same salt, so exact duplicates should
    be merged first.
    """
    join_keys = list(skew.axis.keys)
    if not skew.cuts:
        return df.join(lookup_df, join_keys, how)
    salted_df = df.withColumn("_salt", skew.salt())
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), skew.lanes() - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def with_key_aggregates(
    df: DataFrame, skew: SkewProfile, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-key `aggregates` to every row without shuffling the rows of hot keys."""
    keys = skew.axis.keys
    key_window = Window.partitionBy(*keys)
    window_exprs = {name: agg.over(key_window) for name, agg in aggregates.items()}
    if not skew.cuts:
        return df.withColumns(window_exprs)
    hot_df = df.filter(skew.is_hot())
    aggregated_df = hot_df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    # Safe to broadcast: one row per hot key, and there are no more hot keys than split points.
    joined_df = join_null_safe(hot_df, broadcast(aggregated_df), keys)
    return df.filter(~skew.is_hot()).withColumns(window_exprs).unionByName(joined_df)
