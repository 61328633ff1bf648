"""Fraud patterns, velocity limits and linked accounts."""

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import detectors, lateness, network, rate_limit, velocity
from payrisk.sources.tables import read_table, read_tables


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per user and hourly tumbling window with more than ten payments."""
    return velocity.detect_velocity_alerts(
        read_table(spark, data_dir, "payments")
    ).drop("last_event_time")


def velocity_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment bursts that avoid hourly alerts by spanning a window boundary."""
    return velocity.find_velocity_blind_spots(read_table(spark, data_dir, "payments"))


def late_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find velocity alerts that a stream misses or undercounts due to late-arriving payments."""
    return lateness.late_event_corrections(read_table(spark, data_dir, "payments"))


def velocity_limit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments that a rate limit of ten per sliding hour would have blocked."""
    return rate_limit.find_blocked_payments(read_table(spark, data_dir, "payments"))


def amount_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments above three times the user's mean amount over the previous week."""
    return detectors.amount_anomalies(read_table(spark, data_dir, "payments"))


def geo_impossible(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments whose user paid from two countries within 30 minutes."""
    return detectors.country_jumps(read_table(spark, data_dir, "payments"))


def impossible_travel_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments that imply an impossible travel speed since the user's previous payment."""
    return detectors.impossible_travel(read_table(spark, data_dir, "payments"))


def small_then_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card testing: payments over $500 within five minutes after one under $10."""
    return detectors.card_testing_payments(read_table(spark, data_dir, "payments"))


def new_device_high_value_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments over $200 that are a user's first on a device, based on payment history."""
    return detectors.high_value_first_uses(read_table(spark, data_dir, "payments"))


def account_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments of $500 or more from a new device outside the user's home country."""
    return detectors.account_takeovers(
        *read_tables(spark, data_dir, "payments", "user_accounts")
    )


def shared_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared phones or browsers."""
    return network.find_shared_device_rings(read_table(spark, data_dir, "payments"))


def stolen_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds from reported fraud through transfers made within a day of each other."""
    return network.trace_stolen_funds(
        *read_tables(spark, data_dir, "payments", "fraud_labels")
    )


def recipient_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from recipients of reported fraud along transfers to rank mule accounts."""
    return network.compute_recipient_risk(
        *read_tables(spark, data_dir, "payments", "fraud_labels")
    )
