"""Generate a small synthetic dataset consisting mostly of edge cases and dirty values.

Timestamps are exact intervals apart, plus or minus a microsecond. Amounts fall on rule thresholds
and at the limits of their data type. IDs sort differently by code point than by UTF-16 code unit.
The malformed payloads are intentional.
"""

import random
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from payrisk.functions.clock import DAY, HOUR, MINUTE, SECOND, MICROSECOND
from payrisk.schemas import DECISIONS, RISK_LEVELS, SCORE_FEATURES_SCHEMA
from payrisk.sources.tables import TABLE_SCHEMAS
from tests.rows import START, make_arrow_table, make_message, payload, make_payment

NAN, INF = float("nan"), float("inf")
ZERO_DURATION = timedelta(0)
USERS = ["hot"] * 9 + ["ann", "Ann", "", "o'hara", "～", "😀", "u" * 65]
DAYS = [0, 1, 7, 10, 22, 30, 33, 37, 38, 44]
OFFSETS = [
    ZERO_DURATION,
    5 * MINUTE,
    30 * MINUTE,
    55 * MINUTE,
    HOUR,
    750 * MINUTE,
    15 * HOUR,
]
JITTERS = [ZERO_DURATION, ZERO_DURATION, ZERO_DURATION, MICROSECOND, -MICROSECOND]
DELAYS = [
    ZERO_DURATION,
    ZERO_DURATION,
    5 * SECOND,
    HOUR + 5 * SECOND,
    2 * DAY,
    -10 * MINUTE,
    -3 * DAY,
]
AMOUNTS = "0 -7.5 0.01 2 3 9.99 10 30 100 100.01 200 200.01 499.99 500 500.01 675 7000.35".split()
COUNTRIES = ["TH"] * 8 + ["SG", "th", "", "IDN", None]
RULES = ["CROSS_BORDER", "VELOCITY", "cross_border", "～", "😀", "R" * 65, None]
DETAILS = [
    '{"observed": 3, "threshold": 2}',
    '{"threshold": 0.5, "observed": -1e3, "note": {"observed": 9}}',
    '{"observed": "3", "threshold": 2}',
    '{"observed": 3, "threshold": 0}',
    '{"observed": 3, "threshold": 2} and more',
    '[{"observed": 3, "threshold": 2}]',
    '{"observed": 3',
    "null",
    None,
]


def write_tables(data_dir, tables):
    """Write each table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    payments = generate_edge_case_payments(rng)
    payment_ids = sorted({row["transaction_id"] for row in payments})
    transaction_ids = [*payment_ids, "unknown"]
    return {
        "payments": payments,
        "payment_messages": _random_messages(rng, payments),
        "score_records": [
            _random_score_record(rng, n, rng.choice(payments)) for n in range(400)
        ],
        "scored_transactions": [
            _random_audit_row(rng, n, id_)
            for n, id_ in enumerate(transaction_ids[::-2])
        ],
        "rule_triggers": [
            _random_trigger(rng, n, rng.choice(transaction_ids[-90:]))
            for n in range(200)
        ],
        "user_features_snapshot": [_random_snapshot(rng, n) for n in range(90)],
        "fraud_labels": [
            _random_label(rng, rng.choice(transaction_ids)) for _ in range(50)
        ]
        * 2,
        "user_accounts": [
            {"user_id": user_id, "home_country": rng.choice(["TH", "SG", None])}
            for user_id in ["hot", "ann", "", "😀", "never pays"]
        ],
        "rail_profiles": [_make_profile()],
    }


def _random_time_offset(rng):
    return rng.choice(DAYS) * DAY + rng.choice(OFFSETS) + rng.choice(JITTERS)


def generate_edge_case_payments(rng, count=320):
    """Generate random payments, bursts within and across hour boundaries, and duplicate deliveries."""
    time_offsets = [_random_time_offset(rng) for _ in range(count)]
    rows = [
        _random_payment(rng, index, time_offset)
        for index, time_offset in enumerate(time_offsets)
    ]
    for user_id, start_offset, interval in (
        ("burst", 3 * DAY, MINUTE),
        ("across", 4 * DAY - 7 * MINUTE, MINUTE),
    ):
        for index in range(14):
            row = make_payment(
                f"{user_id}{index}",
                start_offset + index * interval,
                "2",
                user_id=user_id,
            )
            delay = 2 * HOUR if index == 3 else ZERO_DURATION
            rows.append(
                {**row, "merchant_id": "stall", "sent_at": row["sent_at"] + delay}
            )
    rows += [
        make_payment(f"giant{n}", n * HOUR, "9999999999999999.99", user_id="rich")
        for n in (1, 2)
    ]
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def _random_payment(rng, index, time_offset):
    return make_payment(
        f"{rng.choice(['a', 'Z', '😀', chr(0xFF5E)])}{index}",
        time_offset,
        rng.choice(AMOUNTS),
        user_id=rng.choice(USERS),
        currency=rng.choice(["USD"] * 6 + ["SGD", "THB", "MYR", "thb", "EURO", None]),
        payment_rail=rng.choice(["KHQR", "KHQR", "CARD", " CARD", None]),
        transaction_type=rng.choice(["PAYMENT", "WITHDRAWAL", "REMITTANCE", "", None]),
        merchant_id=rng.choice(["m1", "m2", "M1", "", 'say "hi"\n', None]),
        merchant_category_code=rng.choice(["7995", "5411", None]),
        device_id=rng.choice([f"d{rng.randrange(150)}", "d" * 1200, "", None]),
        device_type=rng.choice(["MOBILE_APP", "WEB", "POS", "POS", "POS", None]),
        ip_address=rng.choice(["10.0.0.0", None]),
        latitude=rng.choice([13.5, -13.5, 10.0, 90.0, 91.0, NAN, None]),
        longitude=rng.choice([100.5, -79.5, 105.0, -180.0, INF, None]),
        country_code=rng.choice(COUNTRIES),
        recipient_id=rng.choice([*USERS[7:], "outside", None, None, None]),
        recipient_country=rng.choice(["TH", "SG", None]),
        is_first_device_txn=rng.random() < 0.3,
        account_age_days=rng.choice([-1, 0, 6, 7, 29, 30, 179, 180, None]),
        txn_time=rng.choice([START + time_offset, START + time_offset, None]),
        sent_at=START + time_offset + rng.choice(DELAYS),
    )


def _random_messages(rng, payments):
    messages = []
    for row in sorted(payments, key=lambda row: row["sent_at"]):
        base_payload = payload(row)
        edge_case_payloads = [
            None,
            " \t\n",
            "null",
            "{}",
            f"[{base_payload}]",
            base_payload[:70],
            base_payload + base_payload,
            base_payload.replace('"', "'"),
            payload(row, amount="n/a"),
            payload(row, amount=1e17),
            payload(row, amount=1.005, memo={"amount": "hidden"}),
            payload(row, latitude={"deg": 3}),
            payload(row, without=["user_id"]),
            payload(row, without=["is_first_device_txn"]),
            payload(row, transaction_id=f"shared{rng.randrange(3)}"),
        ]
        is_edge_case = rng.random() < 0.3 and row["user_id"] != "burst"
        text = rng.choice(edge_case_payloads) if is_edge_case else base_payload
        messages.append(
            make_message(3 * len(messages), text, row["sent_at"], row["user_id"])
        )
    return messages


def _random_score_record(rng, index, payment):
    features = {
        **{
            name: rng.choice([0, 1, 2, 2, 2, 2, -1, None])
            for name in SCORE_FEATURES_SCHEMA.names
        },
        "txn_amount_avg_7d": rng.choice([1.005, 2.675, 25.5, 25.5, 1e16, NAN, None]),
        "cross_border_ratio_30d": rng.choice(
            [0.0, 0.00005, 0.5, 9.99994, 9.99995, -INF]
        ),
    }
    delay = rng.choice([-15 * MINUTE, ZERO_DURATION, SECOND, HOUR]) + rng.choice(
        JITTERS
    )
    return {
        "record_id": 1000 - index,
        "transaction_id": rng.choice(
            [payment["transaction_id"]] * 9 + ["unknown", "t" * 65]
        ),
        "user_id": payment["user_id"],
        "fraud_score": rng.choice(
            [0.0, 0.12345, 0.5, 1.00004, 1.00005, -0.00004, 37.5, NAN]
        ),
        "risk_level": rng.choice([*RISK_LEVELS * 3, "high", "H" * 17, None]),
        "decision": rng.choice([*DECISIONS * 3, "APPROVE ", None]),
        "rules_triggered": rng.choices(RULES, k=rng.choice([0, 0, 1, 1, 3])),
        "features": rng.choice([features] * 9 + [None]),
        "processing_latency_ms": rng.choice([45, 45, -1, 2**31 - 1, 2**31, None]),
        "model_version": rng.choice(["v1", "v2", "😀" * 32, "v" * 33, None]),
        "scored_at": payment["event_time"] + delay,
    }


def _random_audit_row(rng, index, transaction_id):
    transaction_time = START + _random_time_offset(rng)
    return {
        "audit_id": index,
        "transaction_id": transaction_id,
        "user_id": rng.choice(USERS),
        "amount": Decimal(rng.choice(AMOUNTS)),
        "currency": rng.choice(["USD", "SGD", ""]),
        "payment_rail": rng.choice(["KHQR", "KHQR", "khqr"]),
        "country_code": rng.choice(["TH", "TH", ""]),
        "fraud_score": Decimal(
            rng.choice("-0.1 0 0.2999 0.3 0.5 0.7999 0.8 1 9.9999".split())
        ),
        "risk_level": rng.choice([*RISK_LEVELS, "high"]),
        "decision": rng.choice([*DECISIONS, "decline"]),
        "rules_triggered": rng.choice(
            [rng.choices(RULES, k=rng.randrange(5))] * 5 + [None]
        ),
        "txn_count_1h": rng.choice([3, -2, 2**31 - 1, None]),
        "txn_amount_avg_7d": rng.choice([Decimal("125.50"), Decimal("-1"), None]),
        "time_since_last_txn_sec": rng.choice([-1, 3600, None]),
        "cross_border_ratio_30d": rng.choice([Decimal("0.05"), Decimal("-0.5"), None]),
        "model_version": rng.choice(["v1", "v2", None]),
        "processing_latency_ms": rng.choice(
            [-5, 0, 10, 20, 199, 200, 2**31 - 1, None, None]
        ),
        "transaction_time": transaction_time,
        "scored_at": rng.choice([transaction_time, transaction_time + 9 * DAY, None]),
    }


def _random_trigger(rng, index, transaction_id):
    return {
        "trigger_id": index - 20,
        "transaction_id": transaction_id,
        "rule_name": rng.choice(RULES[:-1]),
        "rule_version": rng.choice(["1", None]),
        "trigger_details": rng.choice(DETAILS),
        "triggered_at": rng.choice([START + _random_time_offset(rng)] * 5 + [None]),
    }


def _random_snapshot(rng, index):
    return {
        "snapshot_id": index * 37 % 101,
        "user_id": rng.choice(USERS),
        "snapshot_time": rng.choice([START + rng.choice(DAYS) * DAY] * 5 + [None]),
        "txn_count_1h": rng.choice([index, None]),
        "txn_amount_max_30d": rng.choice([Decimal(index), None]),
    }


def _random_label(rng, transaction_id):
    return {
        "transaction_id": transaction_id,
        "incident_id": rng.randrange(15),
        "scenario": rng.choice(["velocity_burst", "small_large"]),
    }


def _make_profile():
    return {
        "payment_rail": "KHQR",
        "country_code": "TH",
        "currency": "USD",
        "min_amount": Decimal("0.01"),
        "max_amount": Decimal("500"),
        "typical_mccs": ["5411", None],
        "min_latitude": 10.0,
        "max_latitude": 14.0,
        "min_longitude": 100.0,
        "max_longitude": 105.0,
    }
