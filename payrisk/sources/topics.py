"""JSON message topics backed by Kafka or by a directory of files.

Every topic is read as `schemas.MESSAGE_SCHEMA` and publishes rows with `key` and `value` columns.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    shiftleft,
    split,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamReader

from payrisk.schemas import MESSAGE_SCHEMA, STRING
from payrisk.sources.folders import AtomicDirectory

PAYMENT_TOPIC = "transactions"
SCORE_TOPIC = "fraud-scores"

_MAX_PARTITIONS = 1 << 16
_LINE_BITS = 21
_LINES_PER_FILE = 50_000


class Topic(Protocol):
    """Interface for reading and publishing messages."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read messages as a stream."""

    def publish(self, messages: DataFrame, load_id: str) -> None:
        """Publish messages, skipping an already published `load_id` if the backend can detect it."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which `options` are passed.

    A new stream starts at the latest offsets. Publishing is at-least-once: Kafka can't detect
    a load that is retried after a failure.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read, "earliest")

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.readStream, "latest")

    def publish(self, messages: DataFrame, load_id: str) -> None:
        kafka_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        messages.select("key", "value").write.format("kafka").options(
            **kafka_options
        ).save()

    def _load(
        self, reader: DataFrameReader | DataStreamReader, starting_offsets: str
    ) -> DataFrame:
        kafka_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            **self.options,
        }
        return from_kafka_records(
            reader.format("kafka").options(**kafka_options).load()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with unique ids that increase within each partition."""
    message_id = col("offset") * _MAX_PARTITIONS + col("partition")
    return _to_message_schema(
        records, message_id, col("partition"), col("key"), col("timestamp")
    )


@dataclass(frozen=True)
class ParquetTopic:
    """A directory of Parquet files in the message schema. `options` are passed to the file source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.readStream)

    def publish(self, messages: DataFrame, load_id: str) -> None:
        """Publish messages with unique ids greater than those of the previous load."""
        spark = messages.sparkSession
        topic_dir = AtomicDirectory(spark, self.path)
        mtimes = topic_dir.change_times()
        latest_mtime = max(mtimes.values(), default=None)
        latest_paths = [
            topic_dir / name for name, mtime in mtimes.items() if mtime == latest_mtime
        ]
        reader = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
        max_id = reader.parquet(*latest_paths).agg(F.max("message_id")).first()[0]
        if max_id is None and mtimes:
            max_id = self.read(spark).agg(F.max("message_id")).first()[0]
        message_id = monotonically_increasing_id() + (max_id or 0) + 1
        records = _to_message_schema(
            messages, message_id, lit(0), col("key"), current_timestamp()
        )
        topic_dir.create_once(f"load={load_id}", records.write.parquet)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.schema(MESSAGE_SCHEMA).options(
            recursiveFileLookup="true", **self.options
        )
        return reader.parquet(self.path)


@dataclass(frozen=True)
class TextTopic:
    """A directory of text files with one unkeyed message per line.

    A message's arrival time is its file's modification time. Its id combines that time in
    milliseconds with its line number, which requires reading each file whole. `publish` gives each
    file a distinct modification time. Other producers should do the same, and should keep files
    small enough to fit in a task's memory.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.readStream)

    def publish(self, messages: DataFrame, load_id: str) -> None:
        topic_dir = AtomicDirectory(messages.sparkSession, self.path)

        def write_files(path: str) -> None:
            messages.select("value").write.option(
                "maxRecordsPerFile", _LINES_PER_FILE
            ).text(path)
            load_dir = AtomicDirectory(messages.sparkSession, path)
            mtime = max(topic_dir.change_times().values(), default=0)
            for name, written_at in sorted(load_dir.change_times().items()):
                mtime = max(mtime + 1, written_at)
                load_dir.set_change_time(name, mtime)
            load_dir.set_change_time("", mtime)

        topic_dir.create_once(f"load={load_id}", write_files)

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        reader = reader.options(recursiveFileLookup="true", **self.options)
        files = reader.text(
            AtomicDirectory(spark, self.path).path, wholetext=True
        ).filter("value != ''")
        line_array = split(regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
        lines = files.select(
            col("_metadata.file_modification_time").alias("written"),
            posexplode(line_array).alias("line", "value"),
        )
        message_id = shiftleft(unix_millis("written"), _LINE_BITS) + col("line")
        return _to_message_schema(lines, message_id, lit(0), lit(None), col("written"))


def _to_message_schema(
    df: DataFrame,
    message_id: Column,
    partition: Column,
    key: Column,
    arrival_time: Column,
) -> DataFrame:
    columns = [
        message_id,
        partition,
        key.cast(STRING),
        col("value").cast(STRING),
        arrival_time,
    ]
    return df.select(
        *(column.alias(name) for column, name in zip(columns, MESSAGE_SCHEMA.names))
    )


def open_topic(
    address: str, default_name: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Return the topic for `kafka://<servers>[/<name>]`, `text:<path>` or a Parquet directory."""
    options = options or {}
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, name or default_name, options)
    if address.startswith("text:"):
        return TextTopic(address.removeprefix("text:"), options)
    return ParquetTopic(address, options)
