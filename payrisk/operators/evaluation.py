"""Evaluate rules, scores and decisions against fraud labels.

A payment is fraud if its id appears in the labels at least once, and legitimate otherwise. Audit
scores are decimal(5,4), so grouping by score gives a small table regardless of audit trail size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    size,
    try_divide,
    when,
)

from payrisk.functions.clock import seconds_between, utc_date
from payrisk.functions.money import Number, to_decimal
from payrisk.functions.records import fired_rules, is_alert, is_declined
from payrisk.operators.accounts import reported_fraud_ids, with_fraud_label
from payrisk.operators.features import distinct_payments
from payrisk.scale.skew import KeyOrdering, salted_lookup_join, measure_skew
from payrisk.session import cut_lineage


def _join_fraud_reports(labels: DataFrame, per_payment: DataFrame) -> DataFrame:
    """Left join distinct fraud reports to `per_payment`. A payment may be in many incidents."""
    skew = measure_skew(labels, KeyOrdering(("transaction_id",), "incident_id"))
    return salted_lookup_join(labels.distinct(), per_payment, skew)


def detection_rate(
    records: DataFrame, labels: DataFrame, target: Number = "0.8"
) -> DataFrame:
    """Compute the share of scored incidents that fired a rule, and time to detect, per scenario."""
    per_payment = records.groupBy("transaction_id").agg(
        F.min("scored_at").alias("scored"),
        F.min(when(size("rules_triggered") > 0, col("scored_at"))).alias("detected"),
    )
    incidents = (
        _join_fraud_reports(labels, per_payment)
        .groupBy("scenario", "incident_id")
        .agg(F.min("scored").alias("scored"), F.min("detected").alias("detected"))
    )
    scored_count = count("scored")
    detected_count = count("detected")
    return incidents.groupBy("scenario").agg(
        count("*").alias("incidents"),
        scored_count.alias("scored_incidents"),
        detected_count.alias("detected_incidents"),
        try_divide(detected_count, scored_count).alias("detection_rate"),
        when(
            scored_count > 0, detected_count > scored_count * to_decimal(target)
        ).alias("meets_target"),
        avg(seconds_between("scored", "detected")).alias("avg_seconds_to_detect"),
    )


def backtest(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Count incidents with a flagged payment per scenario, given one scored row per payment.

    The row with a null scenario counts unlabelled payments instead, to measure false positives.
    """
    flags = cut_lineage(
        scored.selectExpr("transaction_id", "size(rules_triggered) > 0 AS flagged")
    )
    count_aggs = [count("*").alias("cases"), count_if("flagged").alias("flagged_cases")]
    incident_counts = (
        _join_fraud_reports(labels, flags)
        .groupBy("scenario", "incident_id")
        .agg(bool_or("flagged").alias("flagged"))
        .groupBy("scenario")
        .agg(*count_aggs)
    )
    legitimate_counts = flags.join(
        reported_fraud_ids(labels), "transaction_id", "left_anti"
    ).agg(*count_aggs)
    combined = incident_counts.unionByName(legitimate_counts, allowMissingColumns=True)
    return combined.withColumn("flag_rate", try_divide("flagged_cases", "cases"))


def rule_precision_recall(audit: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each audited rule's precision and recall, and count fraud no other rule caught."""
    rule_set_counts = cut_lineage(
        with_fraud_label(audit, labels)
        .groupBy(fired_rules().alias("rules"))
        .agg(count("*").alias("payments"), count_if("is_fraud").alias("fraud"))
    )
    per_rule = (
        rule_set_counts.withColumn("rule_name", explode("rules"))
        .groupBy("rule_name")
        .agg(
            F.sum("payments").alias("fired_count"),
            F.sum("fraud").alias("fraud_count"),
            expr("sum(if(size(rules) = 1, fraud, 0)) AS sole_catch_count"),
        )
    )
    return per_rule.withColumns(
        {
            "rule_precision": try_divide("fraud_count", "fired_count"),
            "rule_recall": try_divide(
                "fraud_count", rule_set_counts.agg(F.sum("fraud")).scalar()
            ),
        }
    )


def outcomes_by_score(
    audit: DataFrame, labels: DataFrame, *group_cols: str
) -> DataFrame:
    """Return `payment_count` and `fraud_count` grouped by `group_cols` and `fraud_score`."""
    return (
        with_fraud_label(audit, labels)
        .groupBy(*group_cols, "fraud_score")
        .agg(
            count("*").alias("payment_count"), count_if("is_fraud").alias("fraud_count")
        )
    )


def score_threshold_sweep(audit: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute classification metrics using each distinct score as an inclusive threshold."""
    # These windows run over one row per distinct score, which the column type caps below 200,000.
    cumulative_window = Window.orderBy(desc("fraud_score"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("fraud_count").over(cumulative_window)
    flagged_count = F.sum("payment_count").over(cumulative_window)
    total_fraud = F.sum("fraud_count").over(full_window)
    return outcomes_by_score(audit, labels).select(
        col("fraud_score").alias("threshold"),
        true_positives.alias("true_positives"),
        (flagged_count - true_positives).alias("false_positives"),
        (total_fraud - true_positives).alias("false_negatives"),
        (true_positives / flagged_count).alias("flag_precision"),
        try_divide(true_positives, total_fraud).alias("flag_recall"),
    )


def model_version_comparison(audit: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and the Brier score of each model version in the audit trail."""
    score = col("fraud_score").cast("double")
    positives = col("fraud_count").cast("double")
    negatives = col("payment_count") - positives
    cumulative_window = Window.partitionBy("model_version").orderBy("fraud_score")
    squared_error = positives * F.pow(1 - score, 2) + negatives * F.pow(score, 2)
    pair_count = F.sum(positives) * F.sum(negatives)
    return (
        outcomes_by_score(audit, labels, "model_version")
        .withColumn(
            "outranked", F.sum(negatives).over(cumulative_window) - negatives / 2
        )
        .groupBy("model_version")
        .agg(
            F.sum("payment_count").alias("total_transactions"),
            F.sum("fraud_count").alias("fraud_count"),
            try_divide(F.sum(positives * col("outranked")), pair_count).alias(
                "roc_auc"
            ),
            (F.sum(squared_error) / F.sum("payment_count")).alias("brier_score"),
        )
    )


def thin_file_impact(
    audit: DataFrame, payments: DataFrame, labels: DataFrame
) -> DataFrame:
    """Measure how often legitimate payments were declined or held, by account age and country."""
    age = col("account_age_days")
    age_band = (
        when(age >= 180, "180_plus")
        .when(age >= 30, "30_to_179")
        .when(age >= 7, "7_to_29")
        .when(age >= 0, "under_7")
        .otherwise("unknown")
    )
    audit_with_age = audit.join(
        distinct_payments(payments, "account_age_days"), "transaction_id", "left"
    )
    is_legitimate = ~col("is_fraud")
    is_held = col("decision").isin("REVIEW", "CHALLENGE")
    return (
        with_fraud_label(audit_with_age, labels)
        .groupBy(age_band.alias("age_band"), "country_code")
        .agg(
            count("*").alias("total_transactions"),
            count_if(is_legitimate).alias("legitimate"),
            count_if(is_legitimate & is_declined()).alias("legitimate_declined"),
            count_if(is_legitimate & is_held).alias("legitimate_held"),
        )
        .withColumn(
            "false_decline_rate", try_divide("legitimate_declined", "legitimate")
        )
    )


def scoring_completeness(payments: DataFrame, records: DataFrame) -> DataFrame:
    """Count payments scored zero, one or multiple times, and scores without a payment, per day."""
    payment_times = payments.select("transaction_id", "event_time")
    score_times = records.filter(~is_alert()).select("transaction_id", "scored_at")
    status = (
        when(count("event_time") == 0, "unknown_payment")
        .when(count("scored_at") == 0, "unscored")
        .when(count("scored_at") == 1, "once")
        .when(F.min("scored_at") == F.max("scored_at"), "redelivered")
        .otherwise("rescored")
    )
    return (
        payment_times.unionByName(score_times, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(
            utc_date(coalesce(F.min("event_time"), F.min("scored_at"))).alias(
                "txn_date"
            ),
            status.alias("status"),
            count("scored_at").alias("records"),
        )
        .groupBy("txn_date", "status")
        .agg(
            count("*").alias("transaction_count"),
            F.sum("records").alias("record_count"),
        )
    )
