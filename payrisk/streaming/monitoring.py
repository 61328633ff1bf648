"""Streaming metrics for the input topic and the audit trail.

Each micro-batch adds its aggregates to a persisted table. The queries are stateless, so late rows
are always counted and no state accumulates in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType
from pyspark.sql.streaming import StreamingQuery

from payrisk.operators.messages import (
    count_messages_by_hour,
    message_count_aggregates,
    parse_payments,
)
from payrisk.operators.reports import (
    HOURLY_GROUP_KEYS,
    hourly_metrics,
    hourly_aggregates,
    with_hour_start,
)
from payrisk.schemas import (
    ESSENTIAL_PAYMENT_FIELDS,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    struct,
)
from payrisk.sources.stores import UpsertTable, open_summed_table
from payrisk.streaming.sinks import Trigger, start_foreach_batch

BATCH_METRICS_NAME = "messages"

_COUNTER_SCHEMA = struct(
    hour_start=TIMESTAMP,
    topic_partition=INT,
    total_messages=LONG,
    accepted=LONG,
    rejected=LONG,
    incomplete=LONG,
)

_DASHBOARD_SCHEMA = struct(
    hour_start=TIMESTAMP,
    payment_rail=STRING,
    country_code=STRING,
    total_transactions=LONG,
    high_risk_count=LONG,
    declined_count=LONG,
    score_sum=DecimalType(38, 4),
    latency_sum=LONG,
    latency_count=LONG,
)


def _open_counter_table(spark: SparkSession, path: str) -> UpsertTable:
    return open_summed_table(
        spark, path, ["hour_start", "topic_partition"], schema=_COUNTER_SCHEMA
    )


def _open_dashboard_table(spark: SparkSession, path: str) -> UpsertTable:
    return open_summed_table(spark, path, HOURLY_GROUP_KEYS, schema=_DASHBOARD_SCHEMA)


def start_ingest_counters(
    messages: DataFrame, path: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Count total, accepted, rejected and incomplete messages per hour and partition.

    Per-batch counts are reported in the query progress as observed metrics under `BATCH_METRICS_NAME`.
    """
    table = _open_counter_table(messages.sparkSession, path)
    parsed_df = parse_payments(messages).select(
        "received_at", "topic_partition", "reason", *ESSENTIAL_PAYMENT_FIELDS
    )
    return start_foreach_batch(
        parsed_df.observe(BATCH_METRICS_NAME, *message_count_aggregates()),
        lambda batch_df, load_id: table.upsert(
            count_messages_by_hour(batch_df), load_id
        ),
        checkpoint,
        trigger,
    )


def read_ingest_counters(spark: SparkSession, path: str) -> DataFrame:
    """Return the current message counts per hour and partition."""
    return _open_counter_table(spark, path).read()


def start_hourly_dashboard(
    audit: DataFrame, path: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Incrementally update the hourly risk metrics per payment rail and country."""
    table = _open_dashboard_table(audit.sparkSession, path)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        aggregates = [expr.alias(name) for name, expr in hourly_aggregates().items()]
        table.upsert(batch_df.groupBy(*HOURLY_GROUP_KEYS).agg(*aggregates), load_id)

    outcomes_df = with_hour_start(audit).select(
        *HOURLY_GROUP_KEYS,
        "fraud_score",
        "risk_level",
        "decision",
        "processing_latency_ms"
    )
    return start_foreach_batch(outcomes_df, process_batch, checkpoint, trigger)


def read_hourly_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """Return the current hourly risk metrics per payment rail and country."""
    return _open_dashboard_table(spark, path).read().select(*hourly_metrics())
