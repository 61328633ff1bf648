"""Reports on rule behaviour in production: trigger counts, threshold ratios and co-occurrence."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    posexplode,
    when,
)

from payrisk.functions.clock import DAY
from payrisk.functions.records import fired_rules, is_declined
from payrisk.functions.wire import parse_object
from payrisk.operators.audit import triggers_with_scores
from payrisk.operators.reports import mean_score, filter_recent
from payrisk.schemas import DOUBLE, TRIGGER_TABLE, struct


def rule_effectiveness(
    triggers: DataFrame,
    audit: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = 30 * DAY,
) -> DataFrame:
    """Aggregate trigger count, subsequent declines and mean score per rule over `lookback`."""
    recent = filter_recent(
        triggers, TRIGGER_TABLE.time_column, lookback, as_of, TRIGGER_TABLE.date_column
    )
    return (
        triggers_with_scores(recent, audit)
        .groupBy("rule_name")
        .agg(
            count("*").alias("trigger_count"),
            count_if(is_declined()).alias("decline_after_trigger"),
            mean_score().alias("avg_score_when_triggered"),
        )
    )


def summarise_trigger_details(triggers: DataFrame) -> DataFrame:
    """Summarise the ratio of `observed` to `threshold` in trigger details, per rule and version.

    A trigger counts as measured if both are top-level JSON numbers and the threshold is positive.
    """
    details = parse_object("trigger_details", struct(observed=DOUBLE, threshold=DOUBLE))
    observed = col("fields.observed")
    threshold = col("fields.threshold")
    ratio = when(col("is_object") & (threshold > 0), observed / threshold)
    return (
        triggers.select("rule_name", "rule_version", inline(array(details)))
        .groupBy("rule_name", "rule_version")
        .agg(
            count("*").alias("trigger_count"),
            count(ratio).alias("measured_count"),
            avg(ratio).alias("avg_ratio"),
            F.max(ratio).alias("max_ratio"),
        )
    )


def compute_rule_overlap(audit: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and Jaccard similarity for rule pairs that fire together.

    Payments are pre-aggregated by rule set, so pairs are generated once per set, not per payment.
    Pairing a rule with itself gives that rule's total count.
    """
    rule_sets = audit.groupBy(fired_rules().alias("rules")).agg(
        count("*").alias("payments"), count_if(is_declined()).alias("declined")
    )
    pairs = (
        rule_sets.select("*", posexplode("rules").alias("place", "rule_a"))
        .withColumn("rule_b", expr("explode(slice(rules, place + 1, size(rules)))"))
        .groupBy("rule_a", "rule_b")
        .agg(
            F.sum("payments").alias("both_count"),
            F.sum("declined").alias("declined_count"),
        )
    )
    rule_total = F.max(expr("if(rule_a = rule_b, both_count, NULL)"))
    return (
        pairs.withColumn("a_count", rule_total.over(Window.partitionBy("rule_a")))
        .withColumn("b_count", rule_total.over(Window.partitionBy("rule_b")))
        .filter("rule_a != rule_b")
        .selectExpr(
            "rule_a",
            "rule_b",
            "both_count",
            "a_count",
            "b_count",
            "both_count / (a_count + b_count - both_count) AS jaccard",
            "declined_count",
        )
    )
