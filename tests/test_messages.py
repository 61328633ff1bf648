"""Tests for parsing, serialisation, topics and record files. Malformed payloads are intentional."""

import json
import math
import time
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from payrisk.functions.clock import EPOCH, MILLISECOND
from payrisk.jobs.ingest import export_records, ingest_messages, publish_payments
from payrisk.operators.messages import parse_payments
from payrisk.plans.ingest.queries import replay_payments_as_messages
from payrisk.plans.streams.queries import publish_score_messages
from payrisk.schemas import (
    CURRENCIES,
    MESSAGE_SCHEMA,
    PAYMENT,
    SCORE_SCHEMA,
    WIRE_FIELD_NAMES,
)
from payrisk.sources.records import PAYMENT_RECORD, read_records
from payrisk.sources.tables import read_table
from payrisk.sources.topics import KafkaTopic, ParquetTopic, TextTopic, open_topic
from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    START,
    collect_by_id,
    make_df,
    make_messages_df,
    payload,
    make_payment,
)

VALID_PAYLOAD = payload(make_payment("a"))
REJECTION_REASONS = {
    None: "empty",
    " \t\r\n": "empty",
    "{bad": "not_an_object",
    "null": "not_an_object",
    "[]": "not_an_object",
    '"text"': "not_an_object",
    f"[{VALID_PAYLOAD}]": "not_an_object",
    f"{VALID_PAYLOAD} trailing": "not_an_object",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": "not_an_object",
    VALID_PAYLOAD + ',{"_seal":1}]}': "not_an_object",
    VALID_PAYLOAD[:-1]: "not_an_object",
    "{'amount': 1}": "not_an_object",
    '{"amount": 1,}': "not_an_object",
    '{"latitude": NaN}': "not_an_object",
    '{"amount": "zz", "user_id": ': "not_an_object",
    '{"amount": "zz"}': "bad_value",
    '{"amount": 9999999999999999.995}': "bad_value",
    '{"account_age_days": 2147483648}': "bad_value",
    '{"latitude": [1]}': "bad_value",
    '{"is_first_device_txn": "maybe"}': "bad_value",
    '{"event_time": "just now"}': "bad_value",
    '{"event_time": 9223372036854775807}': "bad_value",
    '{"timestamp": 99999999999999999999}': "bad_value",
    '{"user_id": {"id": 1}}': "bad_value",
    '{"user_id": ["a"]}': "bad_value",
    '{"user_id": {"a": 1}, "x": 1, "x": 2}': "bad_value",
    '{"user_id": "a", "user_id": []}': "bad_value",
    '{"amount": "12,50"}': "bad_value",
    '{"\\u0061mount" : "1,2,3"}': "bad_value",
    '{"amount": "12.50", "user_id": "\\u005B", "x": 1, "x": 2}': None,
    "{}": None,
    f"\n {VALID_PAYLOAD}\n": None,
    '{"user_id": "{\\"id\\": [1]}", "extra": {"amount": "zz"}}': None,
    '{"AMOUNT": "zz", "damage": "x", "_corrupt_record": 5, "_seal": "x"}': None,
    '{"currency": "EUR", "amount": 9999999999999999.99}': None,
}


def test_assigns_expected_rejection_reasons(spark):
    assert (
        collect_by_id(
            parse_payments(make_messages_df(spark, REJECTION_REASONS)),
            "reason",
            "payload",
        )
        == REJECTION_REASONS
    )


def test_amounts_round_exactly_and_huge_exponents_parse_quickly(spark):
    amounts = {
        "0.005": Decimal("0.01"),
        "0.00499999999999999999999": 0,
        "1e000001": 10,
        "1e-20000000": 0,
        "0e20000000": 0,
        "1e20000000": None,
        '"-1.5E+20000000"': None,
        f'"{"9" * 2_000_000}"': None,
    }
    expected = {f'{{"amount":{text}}}': amount for text, amount in amounts.items()}
    parsed = parse_payments(make_messages_df(spark, expected))
    start = time.perf_counter()
    assert collect_by_id(parsed, "amount", "payload") == expected
    assert time.perf_counter() - start < 10


def test_fields_are_cast_to_schema_types(spark):
    text = '{"amount":1.005,"timestamp":-1,"user_id":" \\u00e9\\n","is_first_device_txn":null}'
    (row,) = collect_rows(parse_payments(make_messages_df(spark, [text])))
    assert (row["amount"], row["user_id"], row["event_time"]) == (
        Decimal("1.01"),
        " é\n",
        None,
    )
    assert (row["txn_time"], row["is_first_device_txn"]) == (EPOCH - MILLISECOND, False)


def test_ingest_counts_quarantines_and_is_idempotent(spark, folder):
    messages = make_messages_df(spark, [VALID_PAYLOAD, VALID_PAYLOAD, "{}", "{bad"])
    for _ in range(2):
        counts = ingest_messages(messages, f"{folder}/out", f"{folder}/bad", "monday")
    assert counts == {
        "total_messages": 4,
        "accepted": 3,
        "rejected": 1,
        "incomplete": 1,
    }
    assert spark.read.parquet(f"{folder}/out").count() == 3
    assert collect_by_id(
        spark.read.parquet(f"{folder}/bad"), "payload", "message_id"
    ) == {3: "{bad"}


def wire_form(value):
    """Convert a stored value to its expected parsed JSON representation."""
    if isinstance(value, dict):
        return [
            (WIRE_FIELD_NAMES.get(name, name), wire_form(item))
            for name, item in value.items()
        ]
    if isinstance(value, datetime):
        return (value - EPOCH) // MILLISECOND
    if isinstance(value, float):
        return Decimal(repr(value)) if math.isfinite(value) else None
    return value


def parse_json(text):
    assert "\n" not in text
    return json.loads(text, object_pairs_hook=list, parse_float=Decimal)


def test_published_payments_preserve_all_fields(spark, odd_dir):
    stored = collect_rows(read_table(spark, odd_dir, "payments").select(*PAYMENT.names))
    expected = {row["transaction_id"]: wire_form(row) for row in stored}
    published = collect_rows(replay_payments_as_messages(spark, odd_dir))
    assert len(published) == len(expected)
    for row in published:
        assert parse_json(row["payload"]) == expected[row["transaction_id"]]
        fields = dict(expected[row["transaction_id"]])
        assert (row["message_key"], row["amount"]) == (
            fields["user_id"],
            fields["amount"],
        )
        assert (row["field_count"], row["event_time_ms"]) == (20, fields["event_time"])
        assert row["null_fields"] == sum(value is None for value in fields.values())


def test_published_scores_preserve_all_fields(spark, odd_dir):
    stored = collect_rows(
        read_table(spark, odd_dir, "score_records").select(*SCORE_SCHEMA.names)
    )
    remaining = list(map(wire_form, stored))
    for row in collect_rows(publish_score_messages(spark, odd_dir)):
        fields = parse_json(row["payload"])
        remaining.remove(fields)
        assert (row["field_count"], row["scored_at_ms"]) == (
            10,
            dict(fields)["scored_at"],
        )
        assert row["txn_count_1h"] == dict(dict(fields)["features"] or []).get(
            "txn_count_1h"
        )
    assert not remaining


@pytest.mark.parametrize("kind", [ParquetTopic, TextTopic])
def test_payments_round_trip_through_topic(spark, folder, kind):
    rows = [
        make_payment("a", amount="9999999999999999.99"),
        make_payment('😀 "b"\n', latitude=1e-7),
    ]
    payments = make_df(spark, rows)
    topic = kind(folder)
    for _ in range(2):
        publish_payments(payments.union(payments), topic, "monday")
    parsed = parse_payments(topic.read(spark)).select(*PAYMENT.names)
    assert_same_rows(
        collect_rows(parsed), collect_rows(payments.select(*PAYMENT.names))
    )


@pytest.mark.parametrize("kind", [ParquetTopic, TextTopic])
def test_message_ids_increase_in_publish_order(spark, folder, kind):
    topic = kind(folder)
    for load_id, (start, end) in {"z": (0, 50), "empty": (0, 0), "a": (50, 90)}.items():
        numbers = spark.range(start, end, numPartitions=4)
        topic.publish(numbers.selectExpr("'' AS key", "string(id) AS value"), load_id)
    payloads = collect_by_id(topic.read(spark), "payload", "message_id")
    assert [int(payloads[message_id]) for message_id in sorted(payloads)] == list(
        range(90)
    )


def test_open_topic_parses_addresses():
    assert open_topic("kafka://a:1,b:2", "usual") == KafkaTopic("a:1,b:2", "usual")
    assert open_topic("kafka://a:1/own", "usual").name == "own"
    assert open_topic("text:/lines", "usual") == TextTopic("/lines")
    assert open_topic("/messages", "usual") == ParquetTopic("/messages")


def test_kafka_stream_starts_from_latest_offsets(spark):
    records = spark.createDataFrame(
        [(b"ann", "é".encode(), 1, 7, START), (None, None, 2, 7, START)],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    session = MagicMock()
    reader = session.readStream.format.return_value
    reader.options.return_value.load.return_value = records
    messages = KafkaTopic("broker:1", "payments").read_stream(session)
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:1",
        "subscribe": "payments",
        "startingOffsets": "latest",
    }
    assert messages.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert list(collect_by_id(messages, "payload", "message_id").values()) == [
        "é",
        None,
    ]


def test_avro_export_embeds_schema_and_quarantines_invalid_records(spark, tmp_path):
    rows = [make_payment("good"), make_payment("euro", currency="EUR")]
    export_records(make_df(spark, rows), PAYMENT_RECORD, str(tmp_path), ["avro"])
    header = next(Path(tmp_path, "avro").glob("*.avro")).read_bytes().decode("latin-1")
    avro_schema, _ = json.JSONDecoder().raw_decode(
        header, header.index('{"type":"record"')
    )
    types = {field["name"]: field["type"] for field in avro_schema["fields"]}
    assert types["currency"]["symbols"] == list(CURRENCIES)
    assert types["amount"]["logicalType"] == "decimal"
    assert types["timestamp"]["logicalType"] == "timestamp-millis"
    assert types["merchant_id"] == ["null", "string"]
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/invalid"), "violations") == {
        "euro": [
            {"field_name": "currency", "problem": "unknown_value", "found_value": "EUR"}
        ]
    }
    with pytest.raises(ValueError, match="Unknown format"):
        read_records(spark, str(tmp_path), PAYMENT_RECORD, "csv")
