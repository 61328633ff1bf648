"""Test queries on small boundary-case inputs against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from payrisk.functions.clock import DAY, HOUR, MINUTE, SECOND, MICROSECOND, utc
from payrisk.plans.catalog import get_all_queries
from tests.compare import collect_rows
from tests.odd_tables import write_tables
from tests.rows import START, make_payment


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, columns="*", **tables):
        result_df = get_all_queries()[name](spark, write_tables(tmp_path, tables))
        rows = [
            tuple(row.values())
            for row in collect_rows(result_df.selectExpr(*columns.split()))
        ]
        return sorted(rows, key=repr)

    return run_query


def make_audit_row(transaction_id, score="0.5", decision="REVIEW", rules=None):
    return {
        "transaction_id": transaction_id,
        "fraud_score": Decimal(score),
        "decision": decision,
        "rules_triggered": rules,
    }


def triggers(*rows):
    columns = ("trigger_id", "transaction_id", "rule_name", "triggered_at")
    return [
        dict(zip(columns, (trigger_id, *row))) for trigger_id, row in enumerate(rows)
    ]


def records(*row_overrides):
    defaults = {
        "transaction_id": "a",
        "user_id": "ann",
        "fraud_score": 0.1,
        "risk_level": "LOW",
        "decision": "APPROVE",
        "rules_triggered": [],
        "scored_at": START,
    }
    return [
        {"record_id": record_id, **defaults, **overrides}
        for record_id, overrides in enumerate(row_overrides)
    ]


def snapshots(*rows):
    columns = ("snapshot_id", "user_id", "snapshot_time", "txn_count_1h")
    return [
        dict(zip(columns, (snapshot_id, *row))) for snapshot_id, row in enumerate(rows)
    ]


def labels(*rows):
    return [
        dict(zip(("transaction_id", "incident_id", "scenario"), row)) for row in rows
    ]


def test_rule_effectiveness(run):
    cutoff = utc("2025-03-11")
    trigger_rows = triggers(
        ("a", "R", cutoff),
        ("a", "R", cutoff + MICROSECOND),
        ("a", "R", cutoff + 99 * DAY),
        ("b", "R", cutoff + DAY),
        ("b", "r", cutoff + DAY),
        ("b", "R", None),
        ("orphan", "R", cutoff + DAY),
    )
    audit_rows = [make_audit_row("a", "1", "DECLINE"), make_audit_row("b", "0.25")]
    actual = run(
        "rule_effectiveness", rule_triggers=trigger_rows, scored_transactions=audit_rows
    )
    assert actual == [("R", 3, 2, 0.75), ("r", 1, 0, 0.25)]


def test_training_set_as_of(run):
    snapshot_rows = snapshots(
        ("ann", START, 1),
        ("ann", START, 2),
        ("ann", None, 3),
        ("ann", START + DAY, None),
    )
    payments = [
        make_payment("a"),
        make_payment("b", MICROSECOND),
        make_payment("b", MICROSECOND),
        make_payment("c", 900 * DAY),
    ]
    assert run(
        "training_set_as_of",
        "transaction_id snapshot_time txn_count_1h is_fraud",
        payments=[*payments, make_payment("d", DAY, user_id="bob")],
        user_features_snapshot=snapshot_rows,
        fraud_labels=labels(("b", 1, "small_large"), ("b", 2, "small_large")),
    ) == [
        ("a", None, None, False),
        ("b", START, 2, True),
        ("c", START + DAY, None, False),
        ("d", None, None, False),
    ]


def test_rail_profile_check(run):
    profile = {
        "payment_rail": "KHQR",
        "country_code": "KH",
        "currency": "USD",
        "min_amount": Decimal(1),
        "max_amount": Decimal(500),
        "typical_mccs": ["5411"],
        "min_latitude": 10.0,
        "max_latitude": 14.0,
        "min_longitude": 100.0,
        "max_longitude": 105.0,
    }
    payments = [
        make_payment(
            "a",
            amount="500",
            merchant_category_code="5411",
            latitude=10.0,
            longitude=105.0,
        ),
        make_payment(
            "b",
            amount="0.99",
            merchant_category_code="7995",
            latitude=9.9,
            longitude=101.0,
        ),
        make_payment(
            "c", amount="900", currency="KHR", country_code="kh", latitude=0.0
        ),
        make_payment("d", payment_rail="CARD"),
    ]
    flag_columns = (
        "wrong_country wrong_currency outside_limits unusual_category outside_area"
    )
    tables = {"payments": payments, "rail_profiles": [profile]}
    assert run("rail_profile_check", f"transaction_id {flag_columns}", **tables) == [
        ("a", False, False, False, False, False),
        ("b", False, False, True, True, True),
        ("c", True, True, None, None, None),
        ("d", None, None, None, None, None),
    ]


def test_detection_rate_by_scenario(run):
    rule_hits = [
        {"transaction_id": txn_id, "rules_triggered": ["R"]} for txn_id in "bcd"
    ]
    rescored_hit = {"rules_triggered": ["R"], "scored_at": START + 10 * SECOND}
    label_rows = [
        (txn_id, incident_id, "small_large")
        for incident_id, txn_id in enumerate("abcde")
    ]
    assert run(
        "detection_rate_by_scenario",
        score_records=records({}, rescored_hit, *rule_hits, {"transaction_id": "e"}),
        fraud_labels=labels(
            *label_rows, label_rows[0], ("unscored", 9, "geo_impossible")
        ),
    ) == [
        ("geo_impossible", 1, 0, 0, None, None, None),
        ("small_large", 5, 5, 4, 0.8, False, 2.5),
    ]


def test_rule_precision_recall(run):
    rules_by_txn = {"a": ["R", "R"], "b": ["R", "S"], "c": ["S"], "d": None, "e": []}
    assert run(
        "rule_precision_recall",
        scored_transactions=[
            make_audit_row(txn_id, rules=rules)
            for txn_id, rules in rules_by_txn.items()
        ],
        fraud_labels=labels(*((txn_id, 1, "small_large") for txn_id in "aabdez")),
    ) == [("R", 2, 2, 1, 1.0, 0.5), ("S", 2, 1, 0, 0.5, 0.25)]


def test_late_event_corrections(run):
    deadline = START + HOUR + 5 * SECOND
    counts_by_user = {"ann": (10, 1), "bob": (11, 1), "cy": (11, 0), "di": (0, 10)}
    payments = [
        make_payment(
            f"{user}{n}",
            user_id=user,
            sent_at=deadline + MICROSECOND * (n >= on_time_count),
        )
        for user, (on_time_count, late_count) in counts_by_user.items()
        for n in range(on_time_count + late_count)
    ]
    assert run("late_event_corrections", payments=payments * 2) == [
        ("ann", START, 10, 11, "missed"),
        ("bob", START, 11, 12, "undercounted"),
    ]


def test_peak_throughput(run):
    time_offsets = {
        "a": 59 * SECOND,
        "b": MINUTE,
        "c": MINUTE + SECOND,
        "d": 9 * MINUTE,
    }
    payments = [make_payment(txn_id, offset) for txn_id, offset in time_offsets.items()]
    assert run("peak_throughput", payments=[*payments, payments[3]]) == [
        (date(2025, 3, 1), 5, 4, 2, 2, START + MINUTE, 5 / 86400)
    ]


def fraud(*transaction_ids):
    return labels(*((txn_id, 1, "small_large") for txn_id in transaction_ids))


def test_score_threshold_sweep(run):
    scores = {"a": "0.9", "b": "0.5", "c": "0.5", "d": "0.5", "e": "0"}
    assert run(
        "score_threshold_sweep",
        scored_transactions=[make_audit_row(*row) for row in scores.items()],
        fraud_labels=fraud("a", "a", "b", "unaudited"),
    ) == [
        (Decimal("0"), 2, 3, 0, 0.4, 1.0),
        (Decimal("0.5"), 2, 2, 0, 0.5, 1.0),
        (Decimal("0.9"), 1, 0, 1, 1.0, 0.5),
    ]


def test_model_version_comparison(run):
    scores = {"a": "1", "b": "0.5", "c": "0.5", "d": "0"}
    versioned_rows = [
        make_audit_row(*row) | {"model_version": "v1"} for row in scores.items()
    ]
    assert run(
        "model_version_comparison",
        scored_transactions=[*versioned_rows, make_audit_row("e", "0.25")],
        fraud_labels=fraud("a", "b", "b"),
    ) == [("v1", 4, 2, 0.875, 0.125), (None, 1, 0, None, 0.0625)]


def test_thin_file_impact(run):
    account_ages = {
        "a": 0,
        "b": 6,
        "c": 7,
        "d": 29,
        "e": 30,
        "f": 179,
        "g": 180,
        "h": -1,
        "i": None,
    }
    decisions = {
        "a": "DECLINE",
        "c": "CHALLENGE",
        "d": "REVIEW",
        "e": "decline",
        "g": "DECLINE",
    }
    assert run(
        "thin_file_impact",
        scored_transactions=[
            make_audit_row(txn_id, "0", decisions.get(txn_id, "APPROVE"))
            for txn_id in [*account_ages, "z"]
        ],
        payments=[
            make_payment(txn_id, account_age_days=age)
            for txn_id, age in account_ages.items()
        ]
        * 2,
        fraud_labels=fraud("g", "g"),
    ) == [
        ("180_plus", None, 1, 0, 0, 0, None),
        ("30_to_179", None, 2, 2, 0, 0, 0.0),
        ("7_to_29", None, 2, 2, 0, 2, 0.0),
        ("under_7", None, 2, 2, 1, 0, 0.5),
        ("unknown", None, 3, 3, 0, 0, 0.0),
    ]


def test_scoring_completeness(run):
    scoring_days = [
        ("b", 5),
        ("c", 0),
        ("c", 0),
        ("d", 0),
        ("d", 0),
        ("d", 1),
        ("z", 2),
        ("z", 1),
    ]
    scores = [
        {"transaction_id": txn_id, "scored_at": START + day * DAY}
        for txn_id, day in scoring_days
    ]
    non_alert_record = {"transaction_id": "e", "rules_triggered": ["VELOCITY", "R"]}
    assert run(
        "scoring_completeness",
        payments=[make_payment(txn_id) for txn_id in "aabcde"],
        score_records=records(
            {"rules_triggered": ["VELOCITY"]}, non_alert_record, *scores
        ),
    ) == [
        (date(2025, 3, 1), "once", 2, 2),
        (date(2025, 3, 1), "redelivered", 1, 2),
        (date(2025, 3, 1), "rescored", 1, 3),
        (date(2025, 3, 1), "unscored", 1, 0),
        (date(2025, 3, 2), "unknown_payment", 1, 2),
    ]


def test_hourly_risk_from_payments(run):
    risky_fields = {"is_first_device_txn": True, "account_age_days": 6}
    boundary_payment = make_payment("a", HOUR - MICROSECOND, "200.01", **risky_fields)
    payments = [
        boundary_payment,
        boundary_payment,
        make_payment("b"),
        make_payment("c", HOUR, "200", **risky_fields),
    ]
    assert run("hourly_risk_from_payments", payments=payments) == [
        (START, "KHQR", "KH", 2, 1, Decimal("200.01"), 0.25),
        (START + HOUR, "KHQR", "KH", 1, 0, 0, 0.2),
    ]


def test_cross_border_corridors(run):
    payments = [
        make_payment(
            "a",
            DAY - MICROSECOND,
            "1",
            recipient_country="TH",
            transaction_type="REMITTANCE",
        ),
        make_payment("b", DAY, "70", recipient_country="TH", currency="THB"),
        make_payment("c", HOUR, "3", recipient_country="TH", user_id="bob"),
        make_payment(
            "d", DAY - MICROSECOND, "100", recipient_country="TH", user_id="bob"
        ),
        make_payment("back", country_code="TH", recipient_country="KH"),
        make_payment("nowhere", country_code=None, recipient_country="KH"),
        make_payment("domestic", recipient_country="KH"),
    ]
    assert run(
        "cross_border_corridors", payments=payments * 2, fraud_labels=fraud("d", "d")
    ) == [
        ("KH", "TH", 4, 1, 1, 2, 1, 106, 2.5),
        ("TH", "KH", 1, 0, 0, 1, 0, 20, 20.0),
        (None, "KH", 1, 0, 0, 1, 0, 20, 20.0),
    ]


def test_micro_merchants(run):
    amounts_by_merchant = {
        "": ["-1", "10"] * 10,
        "at the limit": ["4", "6"] * 10,
        "too few": ["1"] * 19,
    }
    payments = [
        make_payment(
            f"{merchant_id}{n}",
            2 * n * HOUR,
            amount,
            merchant_id=merchant_id,
            user_id=f"user {n % 3}",
        )
        for merchant_id, amounts in {**amounts_by_merchant, None: ["1"] * 20}.items()
        for n, amount in enumerate(amounts)
    ]
    assert run("micro_merchants", payments=payments * 2) == [("", 20, 3, 2, 90, 4.5)]


def test_all_rules_backtest(run):
    cross_border_payments = [
        make_payment(txn_id, user_id=txn_id, recipient_country="TH") for txn_id in "ad"
    ]
    payments = [
        *cross_border_payments,
        *(make_payment(txn_id, user_id=txn_id) for txn_id in "bcefg"),
    ]
    label_rows = [
        ("a", 1, "small_large"),
        ("b", 1, "small_large"),
        ("c", 2, "small_large"),
    ]
    assert run(
        "all_rules_backtest",
        payments=payments * 2,
        fraud_labels=labels(*label_rows * 2),
    ) == [
        ("small_large", 2, 1, 0.5),
        (None, 4, 1, 0.25),
    ]
