"""Running aggregates per key, computed in linear time with bounded task sizes.

Every window frame starts at one end of a key's rows, so Spark evaluates it in a single pass.
Unskewed keys use one shuffle and plain window functions. Hot keys are range-partitioned into
slices: each slice is scanned independently, then merged with the other slices' contribution from
a small table of partial aggregates. `payrisk.scale.timeline` builds sliding-window aggregates
from these primitives.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    desc,
    explode_outer,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from payrisk.functions.arrays import evaluate_once, array_literal, search_sorted_right
from payrisk.scale.coverage import compute_block_coverage
from payrisk.scale.joins import join_null_safe
from payrisk.scale.skew import SkewProfile
from payrisk.session import cut_lineage

POSITION_COLUMN = "_position"
TIEBREAKER_COLUMN = "_tie"

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS = {
    "sum": lambda a, b: coalesce(a + b, a, b),
    "min": least,
    "max": greatest,
}
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


class WindowFrame(Enum):
    """The rows of a key that an aggregate covers, relative to the current row at position t."""

    PASSED = auto()  # position + lag <= t
    PENDING = auto()  # position + lag > t
    PRECEDING = auto()  # strictly earlier by (position, tiebreaker)
    ALL = auto()


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """The sum, min or max of `value` over the rows or `RunBoundaries` markers in a window frame."""

    combine: str
    value: Column
    reach: WindowFrame = WindowFrame.PASSED
    lag: int = 0
    of_marks: bool = False


@dataclass(frozen=True, eq=False)
class GroupMinimum:
    """The minimum `value` over all rows with the same key and `column` value as the current row."""

    column: str
    value: Column


@dataclass(frozen=True)
class RunBoundaries:
    """Start and end markers for runs of the same `column` value. A gap of `gap` or more ends a run.

    Markers are 1 or null. Their columns are named after the entry in `AggregateSpec.runs`, with
    the suffixes `_opens` and `_closes`.
    """

    column: str
    gap: int


@dataclass
class AggregateSpec:
    """The aggregates to compute in one pass, keyed by output column name."""

    running: dict[str, RunningAggregate] = field(default_factory=dict)
    minima: dict[str, GroupMinimum] = field(default_factory=dict)
    runs: dict[str, RunBoundaries] = field(default_factory=dict)


def with_running_aggregates(
    df: DataFrame, skew: SkewProfile, spec: AggregateSpec
) -> DataFrame:
    """Add `POSITION_COLUMN`, `TIEBREAKER_COLUMN` and each running aggregate and group minimum."""
    ordering = skew.axis
    df = df.withColumns(
        {
            POSITION_COLUMN: expr(ordering.position).cast("long"),
            TIEBREAKER_COLUMN: expr(ordering.tie),
        }
    )
    columns = [*df.columns, *spec.minima, *spec.running]
    if not skew.cuts:
        return _scan_unskewed_keys(df, ordering.keys, spec).select(columns)
    is_hot = skew.is_hot()
    unskewed_df = _scan_unskewed_keys(df.filter(~is_hot), ordering.keys, spec)
    # Materialise the hot rows: they are read repeatedly, and a hash filter prevents file skipping.
    hot_df = _scan_hot_keys(cut_lineage(df.filter(is_hot)), skew, spec)
    return unskewed_df.select(columns).unionByName(hot_df.select(columns))


def _apply_window_frame(window: WindowSpec, agg: RunningAggregate) -> WindowSpec:
    if agg.reach is WindowFrame.PASSED:
        return window.orderBy(POSITION_COLUMN).rangeBetween(
            _UNBOUNDED_PRECEDING, -agg.lag
        )
    if agg.reach is WindowFrame.PENDING:
        return window.orderBy(desc(POSITION_COLUMN)).rangeBetween(
            _UNBOUNDED_PRECEDING, agg.lag - 1
        )
    if agg.reach is WindowFrame.PRECEDING:
        return window.orderBy(POSITION_COLUMN, TIEBREAKER_COLUMN).rowsBetween(
            _UNBOUNDED_PRECEDING, -1
        )
    return window


def _scan_unskewed_keys(
    df: DataFrame, keys: tuple[str, ...], spec: AggregateSpec
) -> DataFrame:
    """Compute aggregates with plain window functions for keys known to fit in one task."""
    if keys:
        # Repartition once so that the windows over the key and its subgroups share one shuffle.
        df = df.repartition(*keys).withColumn("_owner", xxhash64(*keys))
        # IDs often share a prefix, so sort by their hash first to avoid full string comparisons.
        keys = ("_owner", *keys)
    position = col(POSITION_COLUMN)
    subgroup_exprs = {
        name: F.min(agg.value).over(Window.partitionBy(*keys, agg.column))
        for name, agg in spec.minima.items()
    }
    for name, run_spec in spec.runs.items():
        value_window = Window.partitionBy(*keys, run_spec.column).orderBy(
            POSITION_COLUMN
        )
        for suffix, offset_fn in (("opens", F.lag), ("closes", lead)):
            is_within_gap = (
                F.abs(position - offset_fn(POSITION_COLUMN).over(value_window))
                < run_spec.gap
            )
            subgroup_exprs[f"{name}_{suffix}"] = when(
                isnull(run_spec.column) | is_within_gap, None
            ).otherwise(1)
    key_window = Window.partitionBy(*keys)
    return df.withColumns(subgroup_exprs).withColumns(
        {
            name: _AGGREGATES[agg.combine](agg.value).over(
                _apply_window_frame(key_window, agg)
            )
            for name, agg in spec.running.items()
        }
    )


def _scan_hot_keys(df: DataFrame, skew: SkewProfile, spec: AggregateSpec) -> DataFrame:
    """Compute aggregates for hot keys, with no window or join partition holding an entire key."""
    keys = skew.axis.keys
    salted_df = df.withColumns({"_salt": skew.salt(), "_wanted": lit(True)})
    enriched_df = salted_df
    for name, agg in spec.minima.items():
        group_keys = [*keys, agg.column]
        minima = (
            salted_df.groupBy(*group_keys, "_salt")
            .agg(F.min(agg.value).alias(name))
            .withColumn(name, F.min(name).over(Window.partitionBy(*group_keys)))
        )
        enriched_df = join_null_safe(
            enriched_df, minima, [*group_keys, "_salt"], "left"
        )
    for name, run_spec in spec.runs.items():
        enriched_df = enriched_df.unionByName(
            _build_run_markers(df, keys, name, run_spec), allowMissingColumns=True
        )
    return (
        _aggregate_over_slices(enriched_df, skew, spec.running)
        if spec.running
        else enriched_df
    )


def _build_run_markers(
    df: DataFrame, keys: tuple[str, ...], name: str, run_spec: RunBoundaries
) -> DataFrame:
    """Build marker rows at the start and end positions of each run, using aggregation only."""
    blocks = compute_block_coverage(
        df, keys, run_spec.column, col(POSITION_COLUMN), run_spec.gap
    )
    markers = stack(
        lit(2), "first_own", lit(1), lit(None), "last_before", lit(None), lit(1)
    )
    return (
        blocks.filter(expr(f"(first_own - last_before < {run_spec.gap}) IS NOT TRUE"))
        .select(
            *keys, markers.alias(POSITION_COLUMN, f"{name}_opens", f"{name}_closes")
        )
        .filter(isnotnull(POSITION_COLUMN))
        .withColumn("_wanted", lit(False))
    )


def _aggregate_over_slices(
    df: DataFrame, skew: SkewProfile, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Scan each slice independently, then merge in partial aggregates from the key's other slices.

    Odd slices hold the single position at a split point, and even slices the ranges in between.
    A single position can hold any number of rows, so it is split further into buckets (`_lane`),
    and its position-based aggregates come entirely from the partial aggregates.
    """
    partition_keys = ["_slice", "_lane", *skew.axis.keys]
    is_split_point = col("_on_cut")
    replicated_df = _replicate_to_slices(df, skew, aggregates)
    partials_df = replicated_df.groupBy(*partition_keys, "_on_cut").agg(
        *(
            _AGGREGATES[agg.combine](name).alias(name)
            for name, agg in aggregates.items()
        )
    )
    key_window = Window.partitionBy(*skew.axis.keys)
    carry_df = partials_df.select(
        *partition_keys,
        *(
            _carry(name, agg, key_window).alias(f"{name}_carry")
            for name, agg in aggregates.items()
        ),
    )

    local_window = Window.partitionBy(*partition_keys)
    local_exprs, merged_exprs = {}, {}
    for name, agg in aggregates.items():
        carry = col(f"{name}_carry")
        if agg.reach is WindowFrame.ALL:
            merged_exprs[name] = carry
            continue
        value = (
            col(name)
            if agg.reach is WindowFrame.PRECEDING
            else when(~is_split_point, col(name))
        )
        local_exprs[name] = _AGGREGATES[agg.combine](value).over(
            _apply_window_frame(local_window, agg)
        )
        merged_exprs[name] = _MERGE_FUNCTIONS[agg.combine](col(name), carry)
    scanned_df = (
        replicated_df.filter("_wanted OR NOT _on_cut")
        .withColumns(local_exprs)
        .filter("_wanted")
    )
    # Safe to broadcast: one row per window partition, so the bounded number of split points
    # determines the size regardless of data volume.
    return join_null_safe(
        scanned_df, broadcast(carry_df), partition_keys, "left"
    ).withColumns(merged_exprs)


def _replicate_to_slices(
    df: DataFrame, skew: SkewProfile, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Assign each row to its slice and replicate it to any other slice containing position + lag.

    A row at position u takes effect for an aggregate at u + lag, so only the replica in that
    position's slice holds the aggregate's value. Only the replica in the row's own slice stays
    flagged for output (`_wanted`). No replica is created for lags where the row has no value.
    """
    value_exprs = {
        name: when(col("_wanted") | agg.of_marks, agg.value)
        for name, agg in aggregates.items()
    }
    lags = sorted({0, *(agg.lag for agg in aggregates.values())})
    needs_replica = {lag: col("_wanted") if lag == 0 else lit(False) for lag in lags}
    for name, agg in aggregates.items():
        needs_replica[agg.lag] |= isnotnull(name)
    shifted_positions = array(
        *(when(needs_replica[lag], col(POSITION_COLUMN) + lag) for lag in lags)
    )
    is_split_point = expr("_slice % 2 = 1")
    is_target_slice = {
        lag: expr(f"_slices[{index}] <=> _slice") for index, lag in enumerate(lags)
    }
    is_output_row = col("_wanted") & is_target_slice[0]
    return (
        df.withColumns({**value_exprs, "_key_number": skew.key_number()})
        .withColumn("_slices", _get_slice_ids(shifted_positions, skew, lags))
        .withColumn("_lane", when(expr("_wanted AND _slices[0] % 2 = 1"), _lane(skew)))
        .withColumn("_slice", explode_outer(array_distinct("_slices")))
        .filter(isnotnull("_slice"))
        .withColumns(
            {
                "_on_cut": is_split_point,
                "_lane": when(is_split_point & is_output_row, col("_lane")).otherwise(
                    0
                ),
                "_wanted": is_output_row,
                **{
                    name: when(is_target_slice[agg.lag], col(name))
                    for name, agg in aggregates.items()
                },
            }
        )
    )


def _get_slice_ids(positions: Column, skew: SkewProfile, lags: Sequence[int]) -> Column:
    """Map each non-null element of `positions` to its slice ID within the row's key."""
    # A burst of rows causes a burst of replicas one lag later, so repeat the split points there.
    split_positions = [
        sorted({split.position + lag for split in splits for lag in lags})
        for splits in skew.cuts_by_key.values()
    ]
    boundaries = [
        [point + offset for point in key_points for offset in (0, 1)]
        for key_points in split_positions
    ]
    max_length = max(map(len, boundaries))

    def find_slices(key_boundaries: Column) -> Column:
        return transform(
            positions,
            lambda pos: when(
                pos.isNotNull(), search_sorted_right(key_boundaries, pos, max_length)
            ),
        )

    return evaluate_once(
        get(array_literal(boundaries, "array<array<bigint>>"), "_key_number"),
        find_slices,
    )


def _lane(skew: SkewProfile) -> Column:
    """Return the row's bucket: the count of its key's split points up to its (position, tie)."""
    split_points = [
        [split._asdict() for split in splits] for splits in skew.cuts_by_key.values()
    ]
    split_array = array_literal(
        split_points, "array<array<struct<position: bigint, tie: string>>>"
    )
    sort_key = struct(
        col(POSITION_COLUMN).alias("position"), col(TIEBREAKER_COLUMN).alias("tie")
    )
    return search_sorted_right(
        get(split_array, "_key_number"), sort_key, max(map(len, split_points))
    )


def _carry(name: str, agg: RunningAggregate, key_window: WindowSpec) -> Column:
    """Return the carry-in for a partition's local scan, from the key's partial aggregates."""
    agg_expr = _AGGREGATES[agg.combine](name)
    if agg.reach is WindowFrame.ALL:
        return agg_expr.over(key_window)
    if agg.reach is WindowFrame.PRECEDING:
        return agg_expr.over(
            key_window.orderBy("_slice", "_lane").rowsBetween(_UNBOUNDED_PRECEDING, -1)
        )
    if agg.reach is WindowFrame.PENDING:
        return agg_expr.over(
            key_window.orderBy(desc("_slice")).rangeBetween(_UNBOUNDED_PRECEDING, -1)
        )
    inclusive = agg_expr.over(
        key_window.orderBy("_slice").rangeBetween(_UNBOUNDED_PRECEDING, 0)
    )
    exclusive = agg_expr.over(
        key_window.orderBy("_slice").rangeBetween(_UNBOUNDED_PRECEDING, -1)
    )
    return when(col("_on_cut"), inclusive).otherwise(exclusive)
