"""Tumbling-window velocity alerts, with blind spot detection and threshold tuning."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    unix_micros,
    window,
)

from payrisk.functions.clock import (
    HOUR,
    MINUTE,
    floor_div,
    format_interval,
    to_micros,
    period_index,
)
from payrisk.operators.accounts import with_fraud_label
from payrisk.operators.features import IDENTITY_COLUMNS, distinct_payments
from payrisk.scale.ranking import top_per_key

VELOCITY_LIMIT = 10


def build_window_alerts(grouped_payments: GroupedData, threshold: int) -> DataFrame:
    """Build alerts from batch or streaming payments grouped by `user_id` and `window`."""
    window_counts = grouped_payments.agg(
        F.count("transaction_id").alias("txn_count"),
        F.max(struct("event_time", "transaction_id")).alias("last"),
    )
    return window_counts.filter(col("txn_count") > threshold).selectExpr(
        "user_id",
        "window.start AS window_start",
        "window.end AS window_end",
        "txn_count",
        "last.transaction_id AS last_transaction_id",
        "last.event_time AS last_event_time",
    )


def detect_velocity_alerts(
    payments: DataFrame, threshold: int = VELOCITY_LIMIT, length: timedelta = HOUR
) -> DataFrame:
    """Return one alert per user and tumbling window with over `threshold` distinct payments."""
    grouped_payments = distinct_payments(payments, "user_id", "event_time").groupBy(
        "user_id", window("event_time", format_interval(length))
    )
    return build_window_alerts(grouped_payments, threshold)


def find_unreported_alerts(
    payments: DataFrame, emitted_alerts: DataFrame, **options
) -> DataFrame:
    """Return alerts recomputed from the archive that the stream missed or undercounted."""
    return detect_velocity_alerts(payments, **options).join(
        emitted_alerts, ["user_id", "window_start", "txn_count"], "left_anti"
    )


def find_velocity_blind_spots(
    payments: DataFrame, threshold: int = VELOCITY_LIMIT, length: timedelta = HOUR
) -> DataFrame:
    """Find payments over the trailing-hour limit where neither overlapping clock hour alerts.

    Any hour with more than `threshold` payments excludes both itself and the next hour. Capping
    each user and hour at `threshold + 1` rows therefore preserves the result and bounds the size
    of the window frames.
    """
    payments_with_hour = distinct_payments(
        payments, "user_id", "event_time"
    ).withColumn("hour", period_index("event_time", length))
    capped = top_per_key(
        payments_with_hour, ["user_id", "hour"], ["transaction_id"], threshold + 1
    )
    by_time = Window.partitionBy("user_id").orderBy(unix_micros("event_time"))
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    count = F.count("*")
    window_counts = capped.select(
        *IDENTITY_COLUMNS,
        count.over(by_time.rangeBetween(1 - to_micros(length), 0))
        .cast("int")
        .alias("txn_count_1h"),
        count.over(by_hour.rangeBetween(0, 0)).alias("this_hour_count"),
        count.over(by_hour.rangeBetween(-1, -1)).alias("previous_hour_count"),
    )
    has_no_alert = greatest("this_hour_count", "previous_hour_count") <= threshold
    return window_counts.filter((col("txn_count_1h") > threshold) & has_no_alert)


def sweep_velocity_thresholds(
    payments: DataFrame,
    labels: DataFrame,
    window_minutes: Sequence[int] = (15, 60, 240),
    thresholds: Sequence[int] = (3, 5, 10, 15, 20),
) -> DataFrame:
    """Compute alert volume and fraud coverage for each combination of window length and threshold.

    Payments are pre-aggregated once into time buckets sized to the GCD of the window lengths.
    """
    bucket_size = math.gcd(*window_minutes)
    exploded_windows = explode(lit(list(window_minutes)))
    exploded_thresholds = explode(lit(list(thresholds)))
    bucket_counts = (
        with_fraud_label(distinct_payments(payments, "user_id", "event_time"), labels)
        .groupBy(
            "user_id",
            (period_index("event_time", bucket_size * MINUTE) * bucket_size).alias(
                "minute"
            ),
        )
        .agg(F.count("*").alias("payments"), count_if("is_fraud").alias("fraud"))
    )
    alert_metrics = (
        bucket_counts.withColumn("window_minutes", exploded_windows)
        .groupBy(
            "window_minutes", "user_id", floor_div(col("minute"), col("window_minutes"))
        )
        .agg(F.sum("payments").alias("payments"), F.sum("fraud").alias("fraud"))
        .withColumn("threshold", exploded_thresholds)
        .filter("payments > threshold")
        .groupBy("window_minutes", "threshold")
        .agg(
            F.count("*").alias("alert_count"),
            count_distinct("user_id").alias("alerted_users"),
            count_if(col("fraud") > 0).alias("alerts_with_fraud"),
            F.sum("fraud").alias("fraud_covered"),
        )
    )
    parameter_grid = (
        payments.sparkSession.range(1, numPartitions=1)
        .select(exploded_windows.alias("window_minutes"))
        .withColumn("threshold", exploded_thresholds)
    )
    return parameter_grid.join(
        alert_metrics, ["window_minutes", "threshold"], "left"
    ).fillna(0)
