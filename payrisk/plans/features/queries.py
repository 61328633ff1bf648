"""Historical features over the archive, and the offline tables derived from them."""

from pyspark.sql import DataFrame, SparkSession

from payrisk.functions.clock import DAY, utc
from payrisk.functions.money import UNITS_PER_USD, Rates, units_per_usd, with_amount_usd
from payrisk.jobs import snapshots
from payrisk.operators import detectors, offline_features
from payrisk.operators.features import distinct_payments, features, with_history
from payrisk.schemas import SNAPSHOT_SCHEMA, SNAPSHOT_MEASURES_SCHEMA, SNAPSHOT_TABLE
from payrisk.session import work_folder
from payrisk.sources.feature_store import open_snapshot_store
from payrisk.sources.tables import read_table, read_tables

SNAPSHOT_TIMES = tuple(utc("2025-04-08") + day * DAY for day in range(7))


def _compute_archive_features(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    enriched = with_history(
        read_table(spark, data_dir, "payments"), features(*names), keep=()
    )
    return enriched.select("transaction_id", "user_id", *names)


def amount_in_usd(
    spark: SparkSession, data_dir: str, rates: Rates = UNITS_PER_USD
) -> DataFrame:
    """Convert each payment to USD and flag whether its currency has an exchange rate."""
    payments = distinct_payments(
        read_table(spark, data_dir, "payments"), "amount", "currency"
    )
    rate_known = units_per_usd("currency", rates).isNotNull()
    return with_amount_usd(payments, rates).withColumn("rate_known", rate_known)


def trailing_txn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's payments in the trailing hour, day and week as of each payment."""
    return _compute_archive_features(
        spark, data_dir, "txn_count_1h", "txn_count_24h", "txn_count_7d"
    )


def trailing_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's trailing mean amount, max amount and cross-border ratio per payment."""
    feature_names = (
        "txn_amount_avg_7d",
        "txn_amount_max_30d",
        "cross_border_ratio_30d",
    )
    return _compute_archive_features(spark, data_dir, *feature_names)


def trailing_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's distinct merchants (24 hours) and devices (30 days) as of each payment."""
    return _compute_archive_features(
        spark, data_dir, "unique_merchants_24h", "unique_devices_30d"
    )


def time_since_last_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's payments and compute the seconds since the previous payment."""
    return _compute_archive_features(
        spark, data_dir, "payment_no", "time_since_last_txn_sec"
    )


def device_first_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive device age and first use from history, and compare with the sender's flag."""
    return detectors.device_first_use(read_table(spark, data_dir, "payments"))


def training_set_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to its label and latest prior feature snapshot (point-in-time join)."""
    table_names = ("payments", "user_features_snapshot", "fraud_labels")
    return offline_features.build_training_set(
        *read_tables(spark, data_dir, *table_names)
    )


def served_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew between score record features and archive-derived features."""
    records, payments = read_tables(spark, data_dir, "score_records", "payments")
    return offline_features.compute_training_serving_skew(records, payments)


def feature_store_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty online feature store with each user's latest snapshot."""
    store = open_snapshot_store(spark, work_folder(spark, "feature-store"))
    snapshots.rebuild_store(
        read_table(spark, data_dir, "user_features_snapshot"), store
    )
    return store.read().select(
        "user_id", "snapshot_id", "snapshot_time", *SNAPSHOT_MEASURES_SCHEMA.names
    )
