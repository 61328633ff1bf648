"""Detection and false positive metrics for rules, thresholds and scorers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from payrisk.functions.money import with_amount_usd
from payrisk.operators import attacks, evaluation, rules, scoring, velocity
from payrisk.sources.tables import read_tables


def _read_audit_and_labels(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "scored_transactions", "fraud_labels")


def plant_attack_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject labelled attacks anchored on 2% of archived payments and return the injected rows."""
    augmented = attacks.inject_scenarios(
        *read_tables(spark, data_dir, "payments", "user_accounts")
    )
    return with_amount_usd(augmented.filter(isnotnull("scenario"))).select(
        "transaction_id",
        "anchor_transaction_id",
        "scenario",
        "user_id",
        "event_time",
        "amount_usd",
        "country_code",
        "device_id",
        "is_first_device_txn",
    )


def planted_attack_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject attacks and count the attacks and real payments flagged by the full rule set."""
    payments, accounts = read_tables(spark, data_dir, "payments", "user_accounts")
    return attacks.backtest_injected_attacks(payments, accounts)


def all_rules_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reported incidents and false positives flagged by the full rule set."""
    payments, labels = read_tables(spark, data_dir, "payments", "fraud_labels")
    return evaluation.backtest(
        scoring.score_archive(payments, rules.all_rules(), keep=()), labels
    )


def detection_rate_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the deployed scorer against its target of detecting over 80% of incidents."""
    return evaluation.detection_rate(
        *read_tables(spark, data_dir, "score_records", "fraud_labels")
    )


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and uniquely detected fraud for each audited rule."""
    return evaluation.rule_precision_recall(*_read_audit_and_labels(spark, data_dir))


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraud caught and the cost of declining at or above each score threshold."""
    return evaluation.score_threshold_sweep(*_read_audit_and_labels(spark, data_dir))


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the audited model versions by ROC AUC and Brier score."""
    return evaluation.model_version_comparison(*_read_audit_and_labels(spark, data_dir))


def velocity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert volume and fraud coverage across window lengths and thresholds."""
    payments, labels = read_tables(spark, data_dir, "payments", "fraud_labels")
    return velocity.sweep_velocity_thresholds(payments, labels)


def thin_file_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether legitimate payments from new accounts are blocked more often."""
    table_names = ("scored_transactions", "payments", "fraud_labels")
    return evaluation.thin_file_impact(*read_tables(spark, data_dir, *table_names))
