"""Exact percentiles computed without holding a group's values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, when

from payrisk.functions.money import to_decimal
from payrisk.scale.skew import KeyOrdering, SkewProfile, measure_skew
from payrisk.scale.timeline import UP_TO_CURRENT, Timeline


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Mapping[str, float],
    additive_aggs: Mapping[str, Column] | None = None,
    split_groups: bool = True,
) -> DataFrame:
    """Compute linearly interpolated percentiles of an integer `column` per group, as doubles.

    Rows are first counted per value. A cumulative count over that histogram then locates each
    rank. Nulls are ignored, and a group with only nulls gets null percentiles.

    `fractions` maps output column names to percentiles between 0 and 1. `additive_aggs` defines
    extra additive aggregates, such as counts, to compute in the same pass. `split_groups` samples
    the input so that a large group can be split across tasks. Disable it for low-cardinality
    columns, whose histograms are already small.
    """
    additive_aggs = additive_aggs or {}
    ordering = KeyOrdering(tuple(keys), f"coalesce({column}, 0)")
    histogram = df.groupBy(*keys, column).agg(
        count(column).alias("_rows"),
        *(agg.alias(name) for name, agg in additive_aggs.items()),
    )
    timeline = Timeline(
        histogram, measure_skew(df, ordering) if split_groups else SkewProfile(ordering)
    )
    cumulative_df = timeline.with_columns(
        _up_to=timeline.sum("_rows", UP_TO_CURRENT), _all=timeline.total("_rows")
    )
    return cumulative_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in additive_aggs),
        *(
            _interpolate_percentile(column, fraction).alias(name)
            for name, fraction in fractions.items()
        ),
    )


def _interpolate_percentile(column: str, fraction: float) -> Column:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A percentile must lie between 0 and 1, not {fraction}")
    rank = (col("_all") - 1) * lit(to_decimal(fraction))
    value = col(column).cast("long")
    lower, upper = (
        F.min(when(col("_up_to") > round_fn(rank), value)) for round_fn in (floor, ceil)
    )
    return (lower + (upper - lower) * F.max(rank % 1)).cast("double")
