"""Message ingestion, topic publishing and file format round trips."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

from payrisk.functions.money import money_sum
from payrisk.jobs import ingest
from payrisk.operators import messages
from payrisk.schemas import ARCHIVE_TABLE, PAYMENT
from payrisk.session import work_folder
from payrisk.sources.records import (
    FILE_FORMATS,
    PAYMENT_RECORD,
    SCORE_RECORD,
    RecordType,
    read_records,
)
from payrisk.sources.stores import append_load
from payrisk.sources.tables import read_table, read_tables
from payrisk.sources.topics import ParquetTopic


def _read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_payments(read_table(spark, data_dir, "payment_messages"))


def ingest_payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw topic into a typed table, with one row per well-formed message."""
    work_dir = work_folder(spark, "ingest")
    topic = read_table(spark, data_dir, "payment_messages")
    ingest.ingest_messages(
        topic, f"{work_dir}/payments", f"{work_dir}/quarantine", "topic"
    )
    return spark.read.parquet(f"{work_dir}/payments").select(
        "message_id", *PAYMENT.names
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each malformed message with its rejection reason so it can be repaired."""
    quarantine_dir = work_folder(spark, "quarantine")
    _, rejected = messages.split_malformed(_read_parsed_messages(spark, data_dir))
    append_load(rejected, quarantine_dir, "topic")
    return spark.read.parquet(quarantine_dir).select(
        "message_id", "topic_partition", "received_at", "payload", "reason"
    )


def message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's total, accepted, rejected and incomplete messages."""
    return messages.count_messages(_read_parsed_messages(spark, data_dir))


def transaction_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ID, user, amount and currency of every well-formed message."""
    accepted, _ = messages.split_malformed(_read_parsed_messages(spark, data_dir))
    return messages.select_trace_columns(accepted)


def replay_payments_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive as JSON messages keyed by user and return them with payload details."""
    topic = ParquetTopic(work_folder(spark, "payment-topic"))
    ingest.publish_payments(read_table(spark, data_dir, "payments"), topic, "archive")
    return (
        topic.read(spark)
        .withColumn("fields", from_json("payload", "map<string, string>"))
        .selectExpr(
            "fields.transaction_id",
            "message_key",
            "payload",
            "size(fields) AS field_count",
            "size(map_filter(fields, (name, value) -> value IS NULL)) AS null_fields",
            "from_json(payload, 'amount decimal(18,2)').amount AS amount",
            "bigint(fields.event_time) AS event_time_ms",
        )
    )


def _round_trip(records: DataFrame, record_type: RecordType) -> DataFrame:
    spark = records.sparkSession
    work_dir = work_folder(spark, "record-files")
    ingest.export_records(records, record_type, work_dir)
    reloaded_dfs = [
        read_records(
            spark, f"{work_dir}/{file_format}", record_type, file_format
        ).select(lit(file_format).alias("file_format"), "*")
        for file_format in FILE_FORMATS
    ]
    return reduce(DataFrame.unionByName, reloaded_dfs)


def payment_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid payments as Avro, JSON and Parquet files, and read all three back."""
    return _round_trip(
        read_table(spark, data_dir, "payments").distinct(), PAYMENT_RECORD
    )
