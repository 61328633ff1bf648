"""Estimates from fixed-size, mergeable sketches, for data too large to sort or count exactly."""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from payrisk.functions.clock import utc_date
from payrisk.operators.features import distinct_payments
from payrisk.schemas import MONEY

HOT_KEY_COLUMNS = ("user_id", "merchant_id", "device_id")

_MAX_KLL_SKETCH_SIZE = 65_535
_NUM_MERGE_BUCKETS = 512


def _merge_salt() -> Column:
    """Return a salt for the first merge stage, so no task receives all of a group's sketches."""
    return pmod(spark_partition_id(), lit(_NUM_MERGE_BUCKETS))


def _approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return each group's row count (`size`) and approximate quantiles of an integer `value`.

    Each estimate is a value from the input. KLL sketches preserve 64-bit integers, whereas
    `percentile_approx` would convert them to doubles. A sketch of size k has a rank error under
    3 / k with 99% confidence, so the size chosen here leaves a fivefold margin.
    """
    sketch_size = math.ceil(15 / rank_error)
    if sketch_size > _MAX_KLL_SKETCH_SIZE:
        raise ValueError(
            f"No sketch has a rank error under {15 / _MAX_KLL_SKETCH_SIZE:.5f}"
        )
    sketch = kll_sketch_agg_bigint(value.cast("long"), sketch_size)
    estimates = [
        kll_sketch_get_quantile_bigint("sketch", lit(quantile)).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        df.groupBy(*keys, _merge_salt())
        .agg(count("*").alias("size"), sketch.alias("sketch"))
        .groupBy(*keys)
        .agg(
            F.sum("size").alias("size"),
            kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"),
        )
        .select(*keys, "size", *estimates)
    )


def approx_latency_percentiles(
    audit: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate median and p99 latency per day and rail, within `rank_error` of the true rank."""
    keys = ["txn_date", "payment_rail"]
    latency = col("processing_latency_ms")
    measured = audit.filter(latency.isNotNull()).withColumn(
        "txn_date", utc_date("transaction_time")
    )
    estimates = _approx_quantiles(
        measured, keys, latency, {"p50": 0.5, "p99": 0.99}, rank_error
    )
    return estimates.selectExpr(
        *keys, "size AS measured", "int(p50) AS p50_ms", "int(p99) AS p99_ms"
    )


def approx_amount_cutoffs(payments: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate p90 and p99 USD amounts per rail and payment type, to set high-value thresholds."""
    keys = ["payment_rail", "transaction_type"]
    quantiles = {"p90_usd": 0.9, "p99_usd": 0.99}
    amounts = distinct_payments(payments, *keys, "amount_usd")
    estimates = _approx_quantiles(
        amounts, keys, col("amount_usd") * 100, quantiles, rank_error
    )
    usd_columns = {
        name: (col(name) * Decimal("0.01")).cast(MONEY) for name in quantiles
    }
    return estimates.withColumns(usd_columns).withColumnRenamed("size", "payment_count")


def approx_rolling_reach(
    payments: DataFrame, days: int = 30, precision: int = 14
) -> DataFrame:
    """Estimate distinct users, devices and merchants per day and country over the trailing `days`.

    Builds HyperLogLog sketches with 2 ** `precision` registers per day and country, then unions
    the daily sketches in each rolling window.
    """
    key_columns = {
        f"users_{days}d": "user_id",
        f"devices_{days}d": "device_id",
        f"merchants_{days}d": "merchant_id",
    }
    # Hash the keys because sketches skip empty strings, which are valid values here.
    daily_sketches = payments.groupBy(
        utc_date("event_time").alias("day"), "country_code"
    ).agg(
        *(
            hll_sketch_agg(when(isnotnull(key), xxhash64(key)), precision).alias(name)
            for name, key in key_columns.items()
        )
    )
    return (
        daily_sketches.withColumn("ahead", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", "ahead").alias("event_date"), "country_code")
        .agg(
            expr("min(ahead) = 0 AS has_payments"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in key_columns
            ),
        )
        .filter("has_payments")
        .drop("has_payments")
    )


def approx_hot_keys(
    deliveries: DataFrame,
    min_share: float = 0.01,
    max_error: float = 0.002,
    kinds: Sequence[str] = HOT_KEY_COLUMNS,
) -> DataFrame:
    """Find the values of each column in `kinds` that account for at least `min_share` of all rows.

    Counts come from frequent-items sketches and are accurate to `max_error` as a fraction of all
    rows. No value with a share below `min_share - max_error` is returned.
    """
    # A sketch tracking m items has an error under 4 / m of the rows: here, half of `max_error`.
    max_tracked = math.ceil(8 / max_error)
    share_cutoff = min_share - max_error / 2
    k = math.ceil(1 / (min_share - max_error)) + 1
    partial_sketches = deliveries.groupBy(_merge_salt()).agg(
        count("*").alias("rows"),
        *(
            expr(f"approx_top_k_accumulate({key}, {max_tracked}) AS {key}")
            for key in kinds
        ),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        partial_sketches.unpivot("rows", list(kinds), "key_kind", "sketch")
        .groupBy("key_kind")
        .agg(F.sum("rows").alias("rows"), top_k.alias("top"))
        .select("rows", "key_kind", inline("top").alias("key_value", "estimated_rows"))
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") >= col("rows") * share_cutoff)
        )
        .drop("rows")
    )
