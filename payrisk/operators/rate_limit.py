"""Replay payments under a sliding-window rate limit that doesn't count blocked payments.

Whether a payment is allowed depends on earlier outcomes, so a window function can't express it:
state has to be carried forward in order. That takes one pass over the bursts that exceed the limit.

A hot user's payments may form one very large burst, which is split in two steps without changing
the result. First, payments that are certain to be blocked are pruned from dense ranges, since they
affect no other payment. The rest are split into partitions and replayed in parallel, after
per-partition summaries have determined each partition's initial state.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from payrisk.functions.clock import HOUR, floor_div, to_micros, period_index
from payrisk.operators.admission import RateLimit
from payrisk.operators.velocity import VELOCITY_LIMIT
from payrisk.scale.ranking import top_per_key
from payrisk.scale.sessions import sessionise_blocks
from payrisk.scale.skew import (
    KeyOrdering,
    SkewProfile,
    salted_lookup_join,
    measure_skew,
    get_slice_size,
)
from payrisk.scale.timeline import UP_TO_CURRENT, Timeline
from payrisk.session import cut_lineage

_BURST_KEYS = ["user_id", "session"]
_USER_ORDERING = KeyOrdering(("user_id",), "at", "transaction_id")
_CELL_ORDERING = replace(_USER_ORDERING, keys=("user_id", "cell"))

# Dense bursts are aggregated into time buckets (cells), which get narrower with every pass.
_INITIAL_CELLS_PER_WINDOW = 4096
_REFINEMENT_FACTOR = 16


def find_blocked_payments(
    payments: DataFrame, limit: int = VELOCITY_LIMIT, duration: timedelta = HOUR
) -> DataFrame:
    """Return the payments blocked by the rate limit, each with its `retry_at` time.

    A payment at time t is blocked if `limit` payments were already allowed in (t - duration, t].
    Each user's payments are deduplicated and processed in order of time, then id.
    """
    rate_limit = RateLimit(limit, to_micros(duration))
    candidates = cut_lineage(_filter_large_bursts(payments, limit, duration))
    row_count = candidates.count()
    skew = measure_skew(candidates, _USER_ORDERING, row_count)
    partitioned = candidates.withColumn("part", lit(0))
    if skew.cuts:
        max_rows = get_slice_size(payments.sparkSession, row_count)
        hot_df = _prune_blocked_payments(
            candidates.filter(skew.is_hot()), rate_limit, max_rows
        )
        partitioned = partitioned.filter(~skew.is_hot()).unionByName(
            _split_into_independent_partitions(hot_df, rate_limit, skew),
            allowMissingColumns=True,
        )
    allowed = _find_allowed_payments(partitioned, rate_limit)
    timeline = Timeline(candidates.unionByName(allowed, allowMissingColumns=True), skew)
    # Allowed payments sort first within a timestamp, so any payment after the last one is blocked.
    return (
        timeline.with_columns(last=timeline.max("allowed", UP_TO_CURRENT))
        .filter(
            "allowed IS NULL AND (at, transaction_id) > (last.at, last.transaction_id)"
        )
        .select(
            "transaction_id",
            "user_id",
            timestamp_micros("at").alias("event_time"),
            timestamp_micros(col("last.oldest_counted") + rate_limit.span).alias(
                "retry_at"
            ),
        )
    )


def _filter_large_bursts(payments: DataFrame, limit: int, gap: timedelta) -> DataFrame:
    """Keep payments in bursts of over `limit` deliveries. Inactivity of `gap` ends a burst."""
    blocks = sessionise_blocks(
        payments, ["user_id"], "event_time", gap, count("*").alias("rows")
    )
    large_bursts = (
        blocks.withColumn(
            "burst_rows", F.sum("rows").over(Window.partitionBy(*_BURST_KEYS))
        )
        .filter(col("burst_rows") > limit)
        .select(*_BURST_KEYS, col("block").alias("cell"))
    )
    bucketed = payments.select(
        "transaction_id",
        "user_id",
        unix_micros("event_time").alias("at"),
        period_index("event_time", gap).alias("cell"),
    )
    return salted_lookup_join(
        bucketed.distinct(),
        large_bursts,
        measure_skew(bucketed, _CELL_ORDERING),
        "inner",
    )


def _find_allowed_payments(partitioned: DataFrame, rate_limit: RateLimit) -> DataFrame:
    """Return the payments allowed by the rate limit, each with an `allowed` struct column."""
    return (
        partitioned.select("user_id", "part", "at", "transaction_id")
        .repartition("user_id", "part")
        .sortWithinPartitions("user_id", "part", "at", "transaction_id")
        .mapInArrow(
            rate_limit.allowed,
            "user_id string, part int, at bigint, transaction_id string, oldest_counted bigint",
        )
        .filter(isnotnull("transaction_id"))
        .withColumn("allowed", struct("at", "transaction_id", "oldest_counted"))
    )


def _prune_blocked_payments(
    df: DataFrame, rate_limit: RateLimit, max_rows: int
) -> DataFrame:
    """Cap rows per timestamp, then prune dense bursts over `max_rows` rows with shrinking cells."""
    df = top_per_key(df, ["user_id", "at"], ["transaction_id"], rate_limit.limit)
    cell_width = rate_limit.span // _INITIAL_CELLS_PER_WINDOW
    while cell_width:
        df = cut_lineage(df.withColumn("cell", floor_div(col("at"), cell_width)))
        cells = df.groupBy(*_BURST_KEYS, "cell").agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            count("*").alias("rows"),
        )
        is_dense = (F.sum("rows") > max_rows) & (avg("rows") > 2)
        dense_keys = cut_lineage(
            cells.groupBy(*_BURST_KEYS).agg(is_dense.alias("dense")).filter("dense")
        )
        if dense_keys.isEmpty():
            break
        # Safe to broadcast: each dense burst fills a slice, and the number of slices is bounded.
        dense_keys = broadcast(dense_keys)
        bursts = cells.join(dense_keys, _BURST_KEYS, "left_semi").groupBy(*_BURST_KEYS)
        open_cells = _apply_per_group(
            bursts, rate_limit.open_cells, "user_id string, cell bigint"
        )
        dense_df = df.join(dense_keys, _BURST_KEYS, "left_semi")
        pruned_df = salted_lookup_join(
            dense_df, open_cells, measure_skew(dense_df, _CELL_ORDERING), "inner"
        )
        df = df.join(dense_keys, _BURST_KEYS, "left_anti").unionByName(pruned_df)
        cell_width //= _REFINEMENT_FACTOR
    return df


def _split_into_independent_partitions(
    hot_df: DataFrame, rate_limit: RateLimit, skew: SkewProfile
) -> DataFrame:
    """Assign each row a `part`, and seed each part with earlier timestamps still in its window."""
    partitioned = hot_df.withColumn("part", skew.part())
    summaries = _apply_per_group(
        partitioned.select("user_id", "part", "at").groupBy("user_id", "part"),
        rate_limit.fresh_starts,
        "user_id string, part int, at bigint, count bigint, last array<bigint>",
    )
    initial_state = _apply_per_group(
        summaries.groupBy("user_id"),
        rate_limit.carried_in,
        "user_id string, part int, at array<long>",
    )
    return partitioned.unionByName(
        initial_state.withColumn("at", explode("at")), allowMissingColumns=True
    )


def _apply_per_group(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    # Wrap `func` because Spark would count a method's `self` as a parameter and pass the group key.
    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return groups.applyInArrow(apply, schema)
