"""Predicates and derived columns for payment, score and audit records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    equal_null,
    expr,
    lit,
    timestamp_millis,
    unix_millis,
)

ALERT_RULE = "VELOCITY"
HIGH_RISK_LEVELS = ("HIGH", "CRITICAL")
CROSS_BORDER_SQL = (
    "recipient_country IS NOT NULL AND NOT recipient_country <=> country_code"
)


def is_cross_border() -> Column:
    """Check whether `recipient_country` is set and differs from `country_code`. Never null."""
    return expr(CROSS_BORDER_SQL)


def is_alert() -> Column:
    """Check whether a record is a velocity alert rather than a score. Alerts reuse a payment id."""
    return equal_null("rules_triggered", lit([ALERT_RULE]))


def is_high_risk() -> Column:
    """Check whether the risk level is HIGH or CRITICAL, the levels that analysts review."""
    return col("risk_level").isin(*HIGH_RISK_LEVELS)


def is_declined() -> Column:
    """Check whether the payment was declined."""
    return col("decision") == "DECLINE"


def fired_rules() -> Column:
    """Return the sorted, distinct, non-null `rules_triggered`, or an empty array if it is null."""
    return expr(
        "sort_array(array_distinct(array_compact(coalesce(rules_triggered, array()))))"
    )


def payment_time() -> Column:
    """Derive the payment's event time, to the millisecond, as `scored_at` minus the latency."""
    return timestamp_millis(unix_millis("scored_at") - col("processing_latency_ms"))
