"""Turn fired rules into scores, risk levels, decisions, score records and trigger rows."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    create_map,
    inline,
    least,
    lit,
    struct,
    to_json,
    try_element_at,
    unix_millis,
    when,
)

from payrisk.functions.clock import instant
from payrisk.functions.money import Number, to_decimal, ensure_amount_usd
from payrisk.functions.records import ALERT_RULE, is_high_risk
from payrisk.functions.wire import KEEP_NULLS
from payrisk.operators.accounts import with_home_country
from payrisk.operators.features import Measures, detect_user_skew, with_history
from payrisk.operators.rules import Rule, base_rules, get_required_measures
from payrisk.schemas import SCORE_FEATURES_SCHEMA, RATIO, STRING_ARRAY

RULES_VERSION = "rules-1"

# The columns that scoring adds to a payment.
OUTCOME_COLUMNS = ("rules_triggered", "fraud_score", "risk_level", "decision")

# The payment columns that the built-in rules read, besides ids and time.
RULE_INPUT_COLUMNS = (
    "amount_usd",
    "country_code",
    "recipient_country",
    "is_first_device_txn",
    "account_age_days",
)

# Sentinel for `time_since_last_txn_sec` on a user's first payment, as score records allow no nulls.
NO_PREVIOUS_PAYMENT = -1


@dataclass(frozen=True)
class RiskPolicy:
    """The score threshold for each risk level above LOW, and the decision for each level."""

    cuts: Mapping[str, Number] = field(
        default_factory=lambda: {"MEDIUM": "0.3", "HIGH": "0.5", "CRITICAL": "0.8"}
    )
    decisions: Mapping[str, str] = field(
        default_factory=lambda: {
            "LOW": "APPROVE",
            "MEDIUM": "CHALLENGE",
            "HIGH": "REVIEW",
            "CRITICAL": "DECLINE",
        }
    )

    def __post_init__(self):
        missing_levels = {"LOW", *self.cuts} - set(self.decisions)
        if missing_levels:
            raise ValueError(f"The policy has no decision for {sorted(missing_levels)}")

    def risk_level(self, score: Column) -> Column:
        """Map `score` to a risk level. A score equal to a threshold gets the higher level."""
        level = lit("LOW")
        for name, threshold in sorted(
            self.cuts.items(), key=lambda item: to_decimal(item[1])
        ):
            level = when(score >= to_decimal(threshold), name).otherwise(level)
        return level

    def decision(self, risk_level: Column) -> Column:
        """Return the recommended action for a risk level."""
        entries = [lit(text) for pair in self.decisions.items() for text in pair]
        return try_element_at(create_map(*entries), risk_level)

    def apply(self, scored: DataFrame) -> DataFrame:
        """Set `risk_level` and `decision` from `fraud_score`."""
        classified = scored.withColumn(
            "risk_level", self.risk_level(col("fraud_score"))
        )
        return classified.withColumn("decision", self.decision(col("risk_level")))


DEFAULT_POLICY = RiskPolicy()


def rules_triggered(rules: Sequence[Rule]) -> Column:
    """Return the names of the fired rules in the order of `rules`, or an empty array if none."""
    # Unlike `array_compact`, `concat` lets Spark use code generation for the conditions.
    names = [
        when(rule.condition, lit([rule.name])).otherwise(array()) for rule in rules
    ]
    return concat(array(), *names).cast(STRING_ARRAY)


def fraud_score(rules: Sequence[Rule]) -> Column:
    """Return the exact sum of the fired rules' weights, capped at 1."""
    weights = (
        when(rule.condition, to_decimal(rule.weight)).otherwise(0) for rule in rules
    )
    return least(reduce(operator.add, weights, lit(0)), lit(1)).cast(RATIO)


def score_transactions(
    payments: DataFrame,
    rules: Sequence[Rule] | None = None,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Add `rules_triggered`, `fraud_score`, `risk_level` and `decision` to each row.

    There is no shuffle, so `payments` may be a streaming DataFrame. Any history columns that the
    rules read must already be present; `score_archive` computes them for batch input.
    """
    rules = base_rules() if rules is None else rules
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("Each rule needs a name of its own")
    score_columns = {
        "rules_triggered": rules_triggered(rules),
        "fraud_score": fraud_score(rules),
    }
    return policy.apply(ensure_amount_usd(payments).withColumns(score_columns))


def score_archive(
    payments: DataFrame,
    rules: Sequence[Rule] | None = None,
    features: Measures | None = None,
    policy: RiskPolicy = DEFAULT_POLICY,
    keep: Sequence[str] | None = None,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate and score a payment table, computing the rules' history and extra `features`.

    `keep` lists the columns to retain besides `RULE_INPUT_COLUMNS`, and defaults to all columns.
    If `accounts` is given, rules may also read the user's `home_country`.
    """
    rules = base_rules() if rules is None else rules
    retained_columns = [
        *RULE_INPUT_COLUMNS,
        *(payments.columns if keep is None else keep),
    ]
    measures = {**get_required_measures(rules), **(features or {})}
    skew = None if accounts is None else detect_user_skew(payments)
    enriched = with_history(payments, measures, retained_columns, skew)
    if accounts is not None:
        enriched = with_home_country(enriched, accounts, skew)
    return score_transactions(enriched, rules, policy)


def to_score_records(
    scored: DataFrame,
    model_version: str = RULES_VERSION,
    scored_at: datetime | Column | None = None,
) -> DataFrame:
    """Convert scored payments and their six features to ten-field score records.

    Null features default to 0, or -1 for `time_since_last_txn_sec`. Latency is measured from the
    payment's `event_time` to `scored_at`, which defaults to now.
    """
    scored_ts = instant(scored_at)
    defaults = {"time_since_last_txn_sec": NO_PREVIOUS_PAYMENT}
    feature_columns = [
        coalesce(f.name, lit(defaults.get(f.name, 0))).cast(f.dataType).alias(f.name)
        for f in SCORE_FEATURES_SCHEMA
    ]
    return scored.select(
        "transaction_id",
        "user_id",
        col("fraud_score").cast("double"),
        "risk_level",
        "decision",
        "rules_triggered",
        struct(*feature_columns).alias("features"),
        (unix_millis(scored_ts) - unix_millis("event_time")).alias(
            "processing_latency_ms"
        ),
        lit(model_version).alias("model_version"),
        scored_ts.alias("scored_at"),
    )


def to_alert_records(
    alerts: DataFrame,
    score: Number = "0.4",
    policy: RiskPolicy = DEFAULT_POLICY,
    model_version: str = RULES_VERSION,
    scored_at: datetime | Column | None = None,
) -> DataFrame:
    """Convert velocity alerts to score records, so that both can be written to the same sink.

    Each alert uses the id of its window's last payment and reports the count as `txn_count_1h`.
    """
    columns = {
        **{name: lit(None) for name in SCORE_FEATURES_SCHEMA.names},
        "txn_count_1h": col("txn_count"),
        "transaction_id": col("last_transaction_id"),
        "event_time": col("last_event_time"),
        "rules_triggered": lit([ALERT_RULE]),
        "fraud_score": lit(to_decimal(score)),
    }
    return to_score_records(
        policy.apply(alerts.withColumns(columns)), model_version, scored_at
    )


def union_scores_and_alerts(scores: DataFrame, alerts: DataFrame) -> DataFrame:
    """Union score and alert records, batch or streaming, without sorting or deduplicating."""
    return scores.unionByName(alerts)


def high_risk(scores: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Select the columns in `also`, then the id, score and rules, of each HIGH or CRITICAL row."""
    output_columns = [*also, "transaction_id", "fraud_score", "rules_triggered"]
    return scores.filter(is_high_risk()).select(*output_columns)


def rule_triggers(
    scored: DataFrame,
    rules: Sequence[Rule],
    triggered_at: datetime | Column | None = None,
) -> DataFrame:
    """Build a trigger-log row per scored payment and fired rule, with version and JSON details."""

    def build_trigger_entry(rule: Rule) -> Column:
        details = struct(*(value.alias(key) for key, value in rule.details.items()))
        row = struct(
            lit(rule.name).alias("rule_name"),
            lit(rule.version).alias("rule_version"),
            to_json(details, KEEP_NULLS).alias("trigger_details"),
        )
        return when(array_contains("rules_triggered", rule.name), row)

    return scored.select(
        "transaction_id",
        inline(array_compact(array(*map(build_trigger_entry, rules)))),
        instant(triggered_at).alias("triggered_at"),
    )


def compare_policy(audit: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Apply `policy` to audited scores and flag changes from the stored risk level and decision."""
    level = policy.risk_level(col("fraud_score"))
    decision = policy.decision(level)
    return audit.select(
        "transaction_id",
        "fraud_score",
        level.alias("new_risk_level"),
        decision.alias("new_decision"),
        (level != col("risk_level")).alias("level_changed"),
        (decision != col("decision")).alias("decision_changed"),
    )
