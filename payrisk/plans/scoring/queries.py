"""Batch scoring with built-in and custom rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payrisk.functions.clock import utc_hour_of_day
from payrisk.jobs import backfill
from payrisk.operators import rules, scoring, traffic, velocity
from payrisk.operators.features import ONLINE_FEATURES
from payrisk.session import cut_lineage, work_folder
from payrisk.sources.stores import append_load
from payrisk.sources.tables import read_table, read_tables

_OUTCOME_COLUMNS = ("transaction_id", "rules_triggered", "fraud_score")


def hourly_risk_from_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw payments and count the high-risk ones per hour, rail and country."""
    return traffic.compute_hourly_risk(read_table(spark, data_dir, "payments"))


def all_rules_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment with all eight rules, using home countries from the accounts table."""
    payments, accounts = read_tables(spark, data_dir, "payments", "user_accounts")
    rule_set = rules.all_rules(home_column="home_country")
    return scoring.score_archive(payments, rule_set, keep=(), accounts=accounts).select(
        *_OUTCOME_COLUMNS
    )


def custom_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score payments with one built-in and three custom rules, and log each rule trigger."""
    hour = utc_hour_of_day("event_time")
    rule_set = [
        rules.cross_border(),
        rules.custom_rule(
            "NIGHT_WITHDRAWAL",
            (col("transaction_type") == "WITHDRAWAL") & hour.between(15, 22),
            weight="0.35",
            details={"utc_hour": hour},
        ),
        rules.custom_rule(
            "RISKY_CATEGORY",
            "merchant_category_code = '7995'",
            weight="0.6",
            details={"category": "merchant_category_code"},
        ),
        rules.custom_rule(
            "NO_ORIGIN", "ip_address IS NULL AND latitude IS NULL", weight="0.5"
        ),
    ]
    input_columns = [
        "transaction_type",
        "merchant_category_code",
        "ip_address",
        "latitude",
    ]
    payments = read_table(spark, data_dir, "payments")
    scored = cut_lineage(scoring.score_archive(payments, rule_set, keep=input_columns))
    append_load(
        scoring.rule_triggers(scored, rule_set),
        work_folder(spark, "triggers"),
        "archive",
    )
    return scored.select(*_OUTCOME_COLUMNS)


def rule_trigger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each trigger of the three weighted rules, with its rule version and JSON context."""
    rule_set = rules.base_rules()
    scored = scoring.score_archive(
        read_table(spark, data_dir, "payments"), rule_set, keep=()
    )
    return scoring.rule_triggers(scored, rule_set, triggered_at=col("event_time"))


def risk_bands_and_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default risk policy to the audit trail and report which outcomes would change."""
    return scoring.compare_policy(read_table(spark, data_dir, "scored_transactions"))
