"""Test rules, scores and features against hand-computed cases."""

import json
from datetime import timedelta
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat_ws, lit

from payrisk.functions.clock import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from payrisk.operators import rules, scoring
from payrisk.operators.features import (
    FEATURES,
    ONLINE_FEATURES,
    txn_count,
    with_history,
)
from payrisk.operators.reports import get_latest_records, filter_recent
from payrisk.operators.velocity import find_unreported_alerts, detect_velocity_alerts
from payrisk.schemas import SCORE_SCHEMA
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import generate_edge_case_payments
from tests.rows import START, collect_by_id, make_df, make_payment

NOW = timedelta(0)
NEW_DEVICE = {"is_first_device_txn": True}
FOREIGN_COUNTRY = {"country_code": "SG"}

# Rule name -> [(whether the user's last payment triggers it, [(offset, amount, fields), ...])].
BOUNDARY_CASES = {
    "NEW_DEVICE_HIGH_VALUE": [
        (False, [(NOW, "7000.00", {"currency": "THB", **NEW_DEVICE})]),
        (True, [(NOW, "7000.35", {"currency": "THB", **NEW_DEVICE})]),
    ],
    "NEW_ACCOUNT_HIGH_VALUE": [
        (False, [(NOW, "100.01", {"account_age_days": 7})]),
        (False, [(NOW, "100.00", {"account_age_days": 6})]),
        (False, [(NOW, "900", {"account_age_days": None})]),
        (True, [(NOW, "100.01", {"account_age_days": 6})]),
    ],
    "CROSS_BORDER": [
        (False, [(NOW, "1", {})]),
        (False, [(NOW, "1", {"recipient_country": "KH"})]),
        (True, [(NOW, "1", {"recipient_country": "kh"})]),
        (True, [(NOW, "1", {"recipient_country": "SG", "country_code": None})]),
    ],
    "VELOCITY_1H": [
        (False, [(6 * MINUTE * step, "1", {}) for step in range(11)]),
        (True, [(5 * MINUTE * step, "1", {}) for step in range(11)]),
    ],
    "AMOUNT_ANOMALY": [
        (False, [(NOW, "900", {})]),
        (False, [(NOW, "10", {}), (HOUR, "30.00", {})]),
        (False, [(NOW, "10", {}), (7 * DAY, "900", {})]),
        (True, [(NOW, "10", {}), (HOUR, "30.01", {})]),
    ],
    "GEO_IMPOSSIBLE": [
        (False, [(NOW, "1", {}), (30 * MINUTE + MILLISECOND, "1", FOREIGN_COUNTRY)]),
        (True, [(NOW, "1", {}), (30 * MINUTE, "1", FOREIGN_COUNTRY)]),
    ],
    "SMALL_THEN_LARGE": [
        (False, [(NOW, "10.00", {}), (MINUTE, "600", {})]),
        (False, [(NOW, "5", {}), (MINUTE, "500.00", {})]),
        (False, [(MINUTE, "5", {}), (NOW, "600", {})]),
        (False, [(NOW, "5", {}), (NOW, "600", {})]),
        (True, [(NOW, "9.99", {}), (MINUTE, "50", {}), (5 * MINUTE, "500.01", {})]),
    ],
    "ACCOUNT_TAKEOVER": [
        (False, [(NOW, "1", {}), (DAY, "499.99", NEW_DEVICE | FOREIGN_COUNTRY)]),
        (False, [(NOW, "1", {}), (DAY, "900", NEW_DEVICE)]),
        (True, [(NOW, "1", {}), (DAY, "500.00", NEW_DEVICE | FOREIGN_COUNTRY)]),
    ],
}


@pytest.mark.parametrize("name", BOUNDARY_CASES)
def test_rule_boundaries(spark, name):
    rows, expected = [], {}
    for user, (should_trigger, payments) in enumerate(BOUNDARY_CASES[name]):
        for index, (offset, amount, fields) in enumerate(payments):
            rows.append(
                make_payment(
                    f"{user}-{index}", offset, amount, user_id=str(user), **fields
                )
            )
        expected[rows[-1]["transaction_id"]] = [name] if should_trigger else []
    rule_set = [rule for rule in rules.all_rules() if rule.name == name]
    triggered = collect_by_id(
        scoring.score_archive(make_df(spark, rows), rule_set), "rules_triggered"
    )
    assert {txn_id: triggered[txn_id] for txn_id in expected} == expected


def test_all_weighted_rule_combinations(spark):
    rows = [
        make_payment(
            f"{new_device}{new_account}{cross_border}",
            amount="300",
            is_first_device_txn=bool(new_device),
            account_age_days=1 if new_account else 99,
            recipient_country="SG" if cross_border else None,
        )
        for new_device, new_account, cross_border in product((0, 1), repeat=3)
    ]
    scored_df = scoring.score_transactions(make_df(spark, rows)).withColumn(
        "outcome", concat_ws(" ", "fraud_score", "risk_level", "decision")
    )
    assert collect_by_id(scored_df, "outcome") == {
        "000": "0.0000 LOW APPROVE",
        "001": "0.1000 LOW APPROVE",
        "010": "0.2000 LOW APPROVE",
        "011": "0.3000 MEDIUM CHALLENGE",
        "100": "0.3000 MEDIUM CHALLENGE",
        "101": "0.4000 MEDIUM CHALLENGE",
        "110": "0.5000 HIGH REVIEW",
        "111": "0.6000 HIGH REVIEW",
    }
    assert set(collect_by_id(scoring.high_risk(scored_df), "fraud_score")) == {
        "110",
        "111",
    }


def test_online_features_for_single_user(spark):
    rows = [
        make_payment("a", NOW, "10", merchant_id="m1"),
        make_payment("b", 30 * MINUTE, "20", merchant_id="m2"),
        make_payment("c", HOUR, "30", recipient_country="SG"),
        make_payment("d", DAY, "100", merchant_id="m2", device_id="laptop"),
        make_payment("e", 7 * DAY, "40", merchant_id="m1"),
    ]
    enriched_df = with_history(make_df(spark, rows + rows[:2]), ONLINE_FEATURES).sort(
        "transaction_id"
    )
    assert list(map(tuple, enriched_df.select(*ONLINE_FEATURES).collect())) == [
        (1, 10, 1, None, 0, 0),
        (2, 15, 2, 1800, 0, 0),
        (2, 20, 2, 1800, 0, 1 / 3),
        (1, 40, 1, 82800, 0, 0.25),
        (1, 47.5, 1, 518400, 7, 0.2),
    ]


@settings(max_examples=3, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_scores_are_independent_of_row_order_and_later_payments(spark, rng):
    def compute_scores(rows, num_partitions):
        payments_df = make_df(spark, rows).repartition(num_partitions)
        scored_df = scoring.score_archive(
            payments_df, rules.all_rules(), FEATURES, keep=()
        )
        return collect_rows(
            scored_df.select(
                "transaction_id", "event_time", *FEATURES, *scoring.OUTCOME_COLUMNS
            )
        )

    rows = generate_edge_case_payments(rng, 120)
    cutoff = START + 30 * DAY
    all_scores = compute_scores(rows, 1)
    assert len(all_scores) == len({row["transaction_id"] for row in rows})
    assert all(0 <= row["fraud_score"] <= 1 for row in all_scores)
    early_rows = [row for row in reversed(rows) if row["event_time"] <= cutoff]
    assert_same_rows(
        compute_scores(early_rows, 5),
        [row for row in all_scores if row["event_time"] <= cutoff],
    )


def test_first_device_use_can_be_derived_from_history(spark):
    rows = [
        make_payment("first", NOW, "300"),
        make_payment("claimed", HOUR, "300", **NEW_DEVICE),
    ]
    rule = rules.new_device_high_value(from_history=True)
    scores = collect_by_id(
        scoring.score_archive(make_df(spark, rows), [rule]), "fraud_score"
    )
    assert scores == {"first": Decimal("0.3"), "claimed": 0}


def test_custom_rule_updates_score_triggered_rules_and_trigger_log(spark):
    rule_set = [
        rules.cross_border(weight=0.7),
        rules.custom_rule(
            "TWICE",
            "recent > 1",
            0.6,
            "2b",
            {"seen": "recent"},
            {"recent": txn_count(MINUTE)},
        ),
        rules.custom_rule("UNDECIDED", "latitude > 0", 1),
    ]
    rows = [make_payment("a"), make_payment("b", SECOND, recipient_country="SG")]
    scored_df = scoring.score_archive(make_df(spark, rows), rule_set)
    assert collect_by_id(scored_df, "fraud_score") == {"a": 0, "b": 1}
    assert collect_by_id(scored_df, "rules_triggered") == {
        "a": [],
        "b": ["CROSS_BORDER", "TWICE"],
    }
    triggers = collect_rows(scoring.rule_triggers(scored_df, rule_set, START))
    assert [
        (row["rule_version"], json.loads(row["trigger_details"])) for row in triggers
    ] == [
        ("1", {"from": "KH", "to": "SG"}),
        ("2b", {"seen": 2}),
    ]


def test_rejects_invalid_rules_and_policies(spark):
    with pytest.raises(ValueError, match="negative"):
        rules.cross_border(weight=-0.1)
    with pytest.raises(ValueError, match="name"):
        rules.custom_rule("N" * 65, "true", 0.1)
    with pytest.raises(ValueError, match="name of its own"):
        scoring.score_transactions(make_df(spark, []), [rules.cross_border()] * 2)
    with pytest.raises(ValueError, match="no decision"):
        scoring.RiskPolicy(decisions={"LOW": "APPROVE"})


def test_custom_policy_sets_risk_thresholds_and_decisions(spark):
    strict_policy = scoring.RiskPolicy(
        {"CRITICAL": 0.1}, {"LOW": "REVIEW", "CRITICAL": "DECLINE"}
    )
    payments_df = make_df(
        spark, [make_payment("a"), make_payment("b", recipient_country="SG")]
    )
    decisions = collect_by_id(
        scoring.score_transactions(payments_df, policy=strict_policy), "decision"
    )
    assert decisions == {"a": "REVIEW", "b": "DECLINE"}


def test_score_records_match_schema_and_fill_null_features(spark):
    payments_df = make_df(spark, [make_payment("a", device_id=None)])
    scored_df = scoring.score_archive(payments_df, features=ONLINE_FEATURES)
    records_df = scoring.to_score_records(scored_df, "v9", START + 45 * MILLISECOND)
    assert records_df.schema.simpleString() == SCORE_SCHEMA.simpleString()
    (record,) = collect_rows(records_df)
    assert list(record["features"].values()) == [1, 20, 0, -1, 0, 0]
    assert (record["processing_latency_ms"], record["model_version"]) == (45, "v9")


def test_velocity_alerts_use_tumbling_windows(spark):
    def make_burst(user_id, offset, count):
        return [
            make_payment(f"{user_id}{n:02}", offset + n * MINUTE, user_id=user_id)
            for n in range(count)
        ]

    rows = (
        make_burst("ten", NOW, 10) * 2
        + make_burst("split", 54 * MINUTE, 12)
        + make_burst("eleven", NOW, 11)
    )
    payments_df = make_df(spark, rows)
    alerts_df = detect_velocity_alerts(payments_df)
    assert collect_by_id(alerts_df, "last_transaction_id", "user_id") == {
        "eleven": "eleven10"
    }
    assert collect_by_id(
        detect_velocity_alerts(payments_df, 11, 2 * HOUR), "txn_count", "user_id"
    ) == {"split": 12}
    assert find_unreported_alerts(payments_df, alerts_df).count() == 0
    assert (
        find_unreported_alerts(
            payments_df, alerts_df.withColumn("txn_count", lit(9))
        ).count()
        == 1
    )


def test_filter_recent_has_exclusive_lower_bound_and_no_upper_bound(spark):
    rows = [
        make_payment("edge"),
        make_payment("inside", MILLISECOND),
        make_payment("ahead", 9 * DAY),
    ]
    recent_df = filter_recent(
        make_df(spark, rows), "event_time", 7 * DAY, START + 7 * DAY
    )
    ranks = collect_by_id(
        get_latest_records(recent_df, [], "event_time", 5), "recency_rank"
    )
    assert ranks == {"ahead": 1, "inside": 2}
