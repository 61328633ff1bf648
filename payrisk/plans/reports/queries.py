"""Reports over the audit trail, the trigger log and the archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from payrisk.functions.clock import utc
from payrisk.operators import lateness, reports, rule_reports, sketches, traffic, views
from payrisk.sources.tables import read_table, read_tables

REPORT_TIME = utc("2025-04-10")
BASELINE_END = utc("2025-03-08")


def _audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_transactions")


def hourly_fraud_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORT_TIME
) -> DataFrame:
    """Register and return a same-named view of the last seven days by hour, rail and country."""
    return views.register_hourly_fraud_summary(_audit(spark, data_dir), as_of)


def rule_effectiveness(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORT_TIME
) -> DataFrame:
    """Register and return a same-named view summarising the last 30 days of triggers per rule."""
    triggers = read_table(spark, data_dir, "rule_triggers")
    return views.register_rule_effectiveness(triggers, _audit(spark, data_dir), as_of)


def trigger_details_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the margin by which triggers exceed the threshold for each rule version."""
    return rule_reports.summarise_trigger_details(
        read_table(spark, data_dir, "rule_triggers")
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule co-occurrence to identify redundant rules."""
    return rule_reports.compute_rule_overlap(_audit(spark, data_dir))


def latency_target_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check exact daily latency percentiles per model version against the 200 ms target."""
    return reports.build_latency_target_report(_audit(spark, data_dir))


def daily_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and declines by day, country and rail, with subtotals."""
    return reports.build_daily_risk_rollup(_audit(spark, data_dir))


def newest_scores_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's five latest audited payments."""
    return reports.get_latest_records(
        _audit(spark, data_dir), ["user_id"], "transaction_time", 5
    ).select(
        "user_id",
        "recency_rank",
        "transaction_id",
        "transaction_time",
        "fraud_score",
        "decision",
    )


def newest_audit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 latest audit entries overall and per risk level, rail, country and rule."""
    audit, triggers = read_tables(
        spark, data_dir, "scored_transactions", "rule_triggers"
    )
    return reports.get_latest_audit_entries(audit, triggers)


def review_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's high-risk payments into review cases using a one-hour gap."""
    return reports.build_review_cases(_audit(spark, data_dir))


def score_drift(
    spark: SparkSession, data_dir: str, baseline_end: datetime = BASELINE_END
) -> DataFrame:
    """Measure daily score drift against a baseline period."""
    return reports.compute_score_drift(_audit(spark, data_dir), baseline_end)


def peak_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily volume and peak throughput to size the scoring job."""
    return traffic.peak_throughput(read_table(spark, data_dir, "payments"))


def watermark_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments that would be late or dropped under each candidate watermark delay."""
    return lateness.profile_watermark_delays(read_table(spark, data_dir, "payments"))


def cross_border_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile traffic per country pair to distinguish remittances from risky activity."""
    return traffic.cross_border_corridors(
        *read_tables(spark, data_dir, "payments", "fraud_labels")
    )


def micro_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume, low-value merchants whose traffic can cause false positives."""
    return traffic.micro_merchants(read_table(spark, data_dir, "payments"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and p99 latency per day and rail."""
    return sketches.approx_latency_percentiles(_audit(spark, data_dir))


def approx_amount_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the upper amount quantiles per rail and payment type."""
    return sketches.approx_amount_cutoffs(read_table(spark, data_dir, "payments"))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day distinct users, devices and merchants per country and day."""
    return sketches.approx_rolling_reach(read_table(spark, data_dir, "payments"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, merchants and devices that account for at least 1% of delivered records."""
    return sketches.approx_hot_keys(read_table(spark, data_dir, "payments"))
