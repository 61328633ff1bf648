"""Offline features: snapshots, training sets and training-serving skew checks."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
)

from payrisk.functions.clock import DAY, instant, period_index, shift_timestamp
from payrisk.functions.records import is_alert
from payrisk.operators import features
from payrisk.operators.accounts import with_fraud_label
from payrisk.operators.features import (
    IDENTITY_COLUMNS,
    WEIGHT_COLUMN,
    distinct_payments,
    detect_user_skew,
)
from payrisk.operators.scoring import NO_PREVIOUS_PAYMENT
from payrisk.scale.skew import KeyOrdering, salted_lookup_join, measure_skew
from payrisk.scale.timeline import BEFORE_CURRENT, Timeline
from payrisk.schemas import MONEY, RATIO, SNAPSHOT_MEASURES_SCHEMA

SNAPSHOT_FEATURES = {
    **features.features(*SNAPSHOT_MEASURES_SCHEMA.names),
    "txn_amount_avg_7d": features.txn_amount_avg(7 * DAY, rounded_to=MONEY),
    "cross_border_ratio_30d": features.cross_border_ratio(30 * DAY, rounded_to=RATIO),
}


def user_features_snapshot(
    payments: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Compute the eight offline measures per snapshot time for users active in the prior 30 days.

    Each snapshot is one extra row on its user's timeline, so payments are not duplicated for
    every snapshot.
    """
    lookback = features.Lookback.of(SNAPSHOT_FEATURES).longest
    event_time = col("event_time")
    payments_in_range = payments.filter(
        event_time.between(
            instant(min(snapshot_times) - lookback), instant(max(snapshot_times))
        )
    )
    projected = features.select_payment_columns(
        payments_in_range, features.history_columns(SNAPSHOT_FEATURES)
    )
    matching_snapshot_times = F.filter(
        array(*map(instant, snapshot_times)),
        lambda ts: (ts >= event_time) & (ts < shift_timestamp(event_time, lookback)),
    )
    # Each period's first and last payments are enough to find active users: a window of the same
    # duration that contains any payment from the period must contain one of those two.
    snapshot_keys = (
        payments_in_range.groupBy("user_id", period_index(event_time, lookback))
        .agg(array(F.min(event_time), F.max(event_time)).alias("ends"))
        .select("user_id", explode("ends").alias("event_time"))
        .select("user_id", explode(matching_snapshot_times).alias("event_time"))
        .distinct()
    )
    return features.compute_measures_with_history(
        snapshot_keys.withColumns({"transaction_id": lit(""), WEIGHT_COLUMN: lit(0)}),
        projected.distinct().withColumn(WEIGHT_COLUMN, lit(1)),
        SNAPSHOT_FEATURES,
        detect_user_skew(payments_in_range),
    ).select("user_id", event_time.alias("snapshot_time"), *SNAPSHOT_FEATURES)


def build_training_set(
    payments: DataFrame, snapshots: DataFrame, labels: DataFrame
) -> DataFrame:
    """Join each payment to its label and its user's latest snapshot from strictly before it.

    This as-of join unions payments and snapshots into one timeline and forward-fills the latest
    snapshot, avoiding a pairwise join. Ties on snapshot time go to the greatest `snapshot_id`.
    """
    snapshot_rows = snapshots.filter(isnotnull("snapshot_time")).select(
        col("snapshot_id").cast("string").alias("transaction_id"),
        "user_id",
        col("snapshot_time").alias("event_time"),
        struct("snapshot_time", "snapshot_id", *SNAPSHOT_MEASURES_SCHEMA.names).alias(
            "snapshot"
        ),
    )
    labelled = with_fraud_label(
        distinct_payments(payments, "user_id", "event_time"), labels
    )
    skew = detect_user_skew(
        payments.select(*IDENTITY_COLUMNS).union(
            snapshot_rows.select(*IDENTITY_COLUMNS)
        )
    )
    timeline = Timeline(
        labelled.unionByName(snapshot_rows, allowMissingColumns=True), skew
    )
    snapshot_cols = [
        f"known.{name}" for name in ("snapshot_time", *SNAPSHOT_MEASURES_SCHEMA.names)
    ]
    return (
        timeline.with_columns(known=timeline.max("snapshot", BEFORE_CURRENT))
        .filter(isnull("snapshot"))
        .select(*IDENTITY_COLUMNS, *snapshot_cols, "is_fraud")
    )


def compute_training_serving_skew(
    records: DataFrame,
    payments: DataFrame,
    feature_names: Sequence[str] = (
        "txn_count_1h",
        "unique_merchants_24h",
        "time_since_last_txn_sec",
    ),
) -> DataFrame:
    """Compare served values with recomputed offline ones, per model version and integer feature."""
    offline = features.with_history(
        payments, features.features(*feature_names), keep=()
    )
    null_defaults = {"time_since_last_txn_sec": NO_PREVIOUS_PAYMENT}
    abs_errors = [
        F.abs(
            col(f"features.{name}").cast("long")
            - coalesce(name, lit(null_defaults.get(name, 0)))
        )
        for name in feature_names
    ]
    scores = records.filter(~is_alert())
    transaction_skew = measure_skew(
        scores, KeyOrdering(("transaction_id",), "record_id")
    )
    return (
        salted_lookup_join(
            scores,
            offline.select("transaction_id", *feature_names),
            transaction_skew,
            "inner",
        )
        .select(
            "model_version",
            *(error.alias(name) for name, error in zip(feature_names, abs_errors)),
        )
        .unpivot("model_version", list(feature_names), "feature", "error")
        .filter(isnotnull("error"))
        .groupBy("model_version", "feature")
        .agg(
            count("*").alias("compared"),
            count_if(col("error") > 0).alias("mismatches"),
            avg("error").alias("mean_abs_error"),
            F.max("error").alias("max_abs_error"),
        )
    )
