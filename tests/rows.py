"""Builders for small test inputs. All IDs, accounts and messages are synthetic."""

import json
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from payrisk.functions.clock import EPOCH, MILLISECOND, utc
from payrisk.schemas import ARCHIVED_PAYMENT_SCHEMA, MESSAGE_SCHEMA

START = utc("2025-03-01")


def make_payment(transaction_id, after=timedelta(0), amount="20", **overrides):
    """Build a default USD payment at `START + after`, applying any field overrides."""
    event_time = START + after
    return {
        "transaction_id": transaction_id,
        "user_id": "ann",
        "amount": Decimal(amount),
        "currency": "USD",
        "payment_rail": "KHQR",
        "transaction_type": "PAYMENT",
        "merchant_id": None,
        "merchant_category_code": None,
        "device_id": "phone",
        "device_type": "MOBILE_APP",
        "ip_address": None,
        "latitude": None,
        "longitude": None,
        "country_code": "KH",
        "recipient_id": None,
        "recipient_country": None,
        "is_first_device_txn": False,
        "account_age_days": 400,
        "txn_time": event_time,
        "event_time": event_time,
        "sent_at": event_time,
        **overrides,
    }


def payload(row, without=(), **overrides):
    """Serialize a payment as a JSON message payload."""
    fields = {
        name: value
        for name, value in row.items()
        if name not in ("txn_time", "sent_at")
    }
    timestamps = {"timestamp": row["txn_time"], "event_time": row["event_time"]}
    fields |= {
        name: ts and (ts - EPOCH) // MILLISECOND for name, ts in timestamps.items()
    }
    fields |= {"amount": float(row["amount"]), **overrides}
    return json.dumps(
        {name: value for name, value in fields.items() if name not in without}
    )


def make_message(message_id, text, received_at=START, key=None):
    return {
        "message_id": message_id,
        "topic_partition": message_id % 4,
        "message_key": key,
        "payload": text,
        "received_at": received_at,
    }


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=ARCHIVED_PAYMENT_SCHEMA):
    """Create a DataFrame from dicts, using the archived payment schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        [make_message(message_id, text) for message_id, text in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def collect_by_id(df, column, key="transaction_id"):
    """Collect `column` into a dict indexed by `key`, asserting that the keys are unique."""
    pairs = [(row[key], row[column]) for row in df.toArrow().to_pylist()]
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)
