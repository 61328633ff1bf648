"""Parse raw JSON messages into payments, and serialise records back into messages.

Everything except the counts and `deduplicate_payments` works row by row, in batch or streaming.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exists,
    expr,
    from_json,
    get_json_object,
    inline,
    isnull,
    lit,
    regexp_replace,
    substring,
    when,
)
from pyspark.sql.types import StructType

from payrisk.functions.arrays import evaluate_once
from payrisk.functions.clock import from_epoch_millis, period_start
from payrisk.functions.numbers import holds
from payrisk.functions.wire import (
    from_wire,
    parse_object,
    to_payload,
    wire_name,
    wire_schema,
)
from payrisk.scale.ranking import first_per_key
from payrisk.schemas import (
    ESSENTIAL_PAYMENT_FIELDS,
    MESSAGE_SCHEMA,
    PAYMENT,
    STRING,
    TIMESTAMP,
)


def parse_payments(messages: DataFrame) -> DataFrame:
    """Parse each `payload` into payment columns, adding a `reason` if the message is rejected.

    The reason is 'empty', 'not_an_object' (anything but one valid JSON object) or 'bad_value' (a
    field can't be parsed as its type). Missing fields become null, a missing first-device flag
    becomes false, and unknown fields and codes are tolerated.
    """
    # Filters can't be pushed down past a generator, so they don't parse the payload a second time.
    parsed = messages.select(
        "*", inline(array(parse_object("payload", wire_schema(PAYMENT))))
    )
    reason = (
        when(isnull("payload") | ~col("payload").rlike(r"[^ \t\r\n]"), "empty")
        .when(~col("is_object"), "not_an_object")
        .when(
            ~col("fits")
            | _has_invalid_timestamp()
            | _has_nested_json_in_string_field(),
            "bad_value",
        )
    )
    typed = parsed.select(
        *messages.columns, reason.alias("reason"), *from_wire(PAYMENT, "fields.")
    )
    return typed.fillna(False, ["is_first_device_txn"])


def _has_invalid_timestamp() -> Column:
    timestamp_cols = [
        f"fields.{wire_name(field.name)}"
        for field in PAYMENT
        if field.dataType == TIMESTAMP
    ]
    return exists(
        array(*timestamp_cols),
        lambda ms: ms.isNotNull() & from_epoch_millis(ms).isNull(),
    )


def _has_nested_json_in_string_field() -> Column:
    """Check whether a string field holds an object or array, which Spark returns as JSON text.

    A valid string can also start with a bracket. To tell them apart, such a field is read again
    from a copy of the payload where those strings are prefixed with a sentinel character.
    """
    string_fields = [field.name for field in PAYMENT if field.dataType == STRING]
    marked_payload = regexp_replace(
        "payload", r'"(?=[{\[]|\\u00[57][bB])', '"\\\\u0001'
    )

    def is_nested_json(fields: Column, name: str) -> Column:
        is_string = holds(
            get_json_object(marked_payload, f"$.{name}").startswith("\x01")
        )
        return when(substring(fields[name], 1, 1).isin("{", "["), ~is_string)

    # Evaluate inside a lambda, or Spark would infer a constraint for every subset of these fields.
    return evaluate_once(
        col("fields"),
        lambda fields: reduce(
            or_, (is_nested_json(fields, name) for name in string_fields)
        ),
    )


def is_accepted() -> Column:
    """Check whether the message was successfully parsed as a payment record."""
    return isnull("reason")


def is_usable() -> Column:
    """Check whether the message is accepted and has all fields required for scoring and storage."""
    required_fields_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in ESSENTIAL_PAYMENT_FIELDS
    )
    return is_accepted() & expr(required_fields_sql)


def split_malformed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed messages into accepted payments and rejected messages with their reasons."""
    return _split_by_condition(parsed, is_accepted())


def split_unusable(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split like `split_malformed`, also rejecting rows missing a required field as 'incomplete'."""
    return _split_by_condition(parsed, is_usable())


def _split_by_condition(
    parsed: DataFrame, is_valid: Column
) -> tuple[DataFrame, DataFrame]:
    reason = coalesce("reason", lit("incomplete")).alias("reason")
    envelope_cols = [name for name in MESSAGE_SCHEMA.names if name in parsed.columns]
    rejected = parsed.filter(~is_valid).select(*envelope_cols, reason)
    return parsed.filter(is_valid).drop("payload", "reason"), rejected


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Of the messages that carry one `transaction_id`, the one that was published first."""
    return first_per_key(payments, ["transaction_id"], ["message_id"])


def select_trace_columns(payments: DataFrame) -> DataFrame:
    """Select the columns needed to trace a payment through the system."""
    return payments.select("transaction_id", "user_id", "amount", "currency")


def message_count_aggregates() -> list[Column]:
    """Return message counts for `agg` or `observe`. Incomplete messages also count as accepted."""
    return [
        count("*").alias("total_messages"),
        count_if(is_accepted()).alias("accepted"),
        count_if(~is_accepted()).alias("rejected"),
        count_if(is_accepted() & ~is_usable()).alias("incomplete"),
    ]


def count_messages(parsed: DataFrame) -> DataFrame:
    """Return one row of message counts for a whole table or micro-batch."""
    return parsed.agg(*message_count_aggregates())


def count_messages_by_hour(parsed: DataFrame) -> DataFrame:
    """Count messages per arrival hour and topic partition."""
    hour = period_start("received_at").alias("hour_start")
    return parsed.groupBy(hour, "topic_partition").agg(*message_count_aggregates())


def to_messages(
    records: DataFrame, schema: StructType, key: str | None = None
) -> DataFrame:
    """Serialise records as `key` and JSON `value`. The key is null unless `key` names a column."""
    message_key = col(key) if key else lit(None).cast(STRING)
    return records.select(message_key.alias("key"), to_payload(schema).alias("value"))


def from_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Deserialise each `payload` written by `to_messages` and add its fields as columns."""
    parsed = messages.withColumn("record", from_json("payload", wire_schema(schema)))
    return parsed.select(*messages.columns, *from_wire(schema, "record."))
