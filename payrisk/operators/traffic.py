"""Profiles of the payment archive: hourly risk, peak throughput, corridors and micro-merchants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    min_by,
    struct,
    when,
)

from payrisk.functions.clock import DAY, MINUTE, SECOND, period_start, utc_date
from payrisk.functions.money import Number, to_decimal, money_sum
from payrisk.functions.records import is_cross_border
from payrisk.operators.accounts import with_fraud_label
from payrisk.operators.features import distinct_payments
from payrisk.operators.reports import mean_score
from payrisk.operators.rules import Rule
from payrisk.operators.scoring import score_archive
from payrisk.scale.joins import join_null_safe
from payrisk.scale.percentiles import exact_percentiles
from payrisk.session import cut_lineage


def compute_hourly_risk(
    payments: DataFrame, threshold: Number = "0.5", rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Score raw payments and count those at or above `threshold` per hour, rail and country."""
    is_high_risk = col("fraud_score") >= to_decimal(threshold)
    return (
        score_archive(payments, rules, keep=["payment_rail"])
        .groupBy(
            period_start("event_time").alias("hour_start"),
            "payment_rail",
            "country_code",
        )
        .agg(
            count("*").alias("total_transactions"),
            count_if(is_high_risk).alias("high_risk_count"),
            money_sum(when(is_high_risk, col("amount_usd"))).alias("high_risk_usd"),
            mean_score().alias("avg_fraud_score"),
        )
    )


def peak_throughput(deliveries: DataFrame) -> DataFrame:
    """Compute each day's delivery volume and its peak throughput per second and per minute.

    Duplicates of a payment share its `sent_at`, so distinct counts are additive from second to day.
    """
    per_second = deliveries.groupBy(
        period_start("sent_at", SECOND).alias("second")
    ).agg(count("*").alias("rows"), count_distinct("transaction_id").alias("payments"))
    per_minute = per_second.groupBy(period_start("second", MINUTE).alias("minute")).agg(
        F.sum("rows").alias("rows"),
        F.sum("payments").alias("payments"),
        F.max("rows").alias("top"),
    )
    return per_minute.groupBy(utc_date("minute").alias("sent_date")).agg(
        F.sum("rows").alias("deliveries"),
        F.sum("payments").alias("distinct_payments"),
        F.max("top").alias("peak_per_second"),
        F.max("rows").alias("peak_per_minute"),
        min_by("minute", struct(-col("rows"), "minute")).alias("peak_minute"),
        (F.sum("rows") / DAY.total_seconds()).alias("mean_per_second"),
    )


def _aggregate_amounts(
    payments: DataFrame, keys: Sequence[str], **extra_sums: Column
) -> DataFrame:
    """Compute `payment_count`, `total_usd`, the exact `median_usd` and `extra_sums` per group."""
    aggregated = exact_percentiles(
        payments.withColumn("cents", (col("amount_usd") * 100).cast("long")),
        keys,
        "cents",
        {"median_cents": 0.5},
        {
            "payment_count": count("*"),
            "total_usd": money_sum("amount_usd"),
            **extra_sums,
        },
    )
    return aggregated.withColumn("median_usd", col("median_cents") / 100)


def cross_border_corridors(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate volume, remittances, fraud and repeat senders per directed country pair."""
    corridor_keys = ["country_code", "recipient_country"]
    cross_border = distinct_payments(
        payments.filter(is_cross_border()),
        *corridor_keys,
        "user_id",
        "amount_usd",
        utc_date("event_time").alias("day"),
        expr("transaction_type = 'REMITTANCE' AS is_remittance"),
    )
    cross_border = cut_lineage(
        with_fraud_label(cross_border, labels).drop("transaction_id")
    )
    volumes = _aggregate_amounts(
        cross_border,
        corridor_keys,
        remittance_count=count_if("is_remittance"),
        fraud_count=count_if("is_fraud"),
    )
    sender_counts = (
        cross_border.groupBy(*corridor_keys, "user_id")
        .agg(expr("min(day) < max(day) AS returns"))
        .groupBy(*corridor_keys)
        .agg(count("*").alias("senders"), count_if("returns").alias("repeat_senders"))
    )
    return join_null_safe(volumes, sender_counts, corridor_keys).select(
        *corridor_keys,
        "payment_count",
        "remittance_count",
        "fraud_count",
        "senders",
        "repeat_senders",
        "total_usd",
        "median_usd",
    )


def micro_merchants(
    payments: DataFrame, min_payments: int = 20, max_median_usd: Number = 5
) -> DataFrame:
    """Return merchants with at least `min_payments` payments and a median below `max_median_usd`."""
    sales = distinct_payments(
        payments.filter(isnotnull("merchant_id")),
        "merchant_id",
        "user_id",
        "amount_usd",
        utc_date("event_time").alias("day"),
    )
    sales = cut_lineage(sales.drop("transaction_id"))
    small_merchants = _aggregate_amounts(sales, ["merchant_id"]).filter(
        (col("payment_count") >= min_payments)
        & (col("median_cents") < to_decimal(max_median_usd) * 100)
    )
    activity_counts = sales.groupBy("merchant_id").agg(
        count_distinct("user_id").alias("payers"),
        count_distinct("day").alias("active_days"),
    )
    return small_merchants.join(activity_counts, "merchant_id").select(
        "merchant_id",
        "payment_count",
        "payers",
        "active_days",
        "total_usd",
        "median_usd",
    )
