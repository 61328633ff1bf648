"""Streaming velocity alerts, each emitted once when its window closes."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from payrisk.functions.clock import (
    HOUR,
    MINUTE,
    to_micros,
    period_start,
    shift_timestamp,
)
from payrisk.functions.numbers import holds
from payrisk.operators.lateness import OUT_OF_ORDER_TOLERANCE, is_on_time
from payrisk.operators.velocity import VELOCITY_LIMIT
from payrisk.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, struct
from payrisk.session import run_concurrently
from payrisk.sources.folders import AtomicDirectory
from payrisk.sources.stores import CompactedLog, append_load
from payrisk.streaming.sinks import Trigger, start_foreach_batch
from payrisk.streaming.watermark import Backlog, PartitionWatermark

ALERT_SCHEMA = struct(
    user_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    txn_count=LONG,
    last_transaction_id=STRING,
    last_event_time=TIMESTAMP,
)

# A partial count for one user and window, identified by the latest payment it includes.
_WINDOW_STATE_SCHEMA = struct(
    user_id=STRING,
    event_time=TIMESTAMP,
    transaction_id=STRING,
    txn_count=LONG,
    alerted=BOOLEAN,
)


@dataclass(frozen=True)
class AlertSettings:
    """Alert on each user and tumbling window with more than `threshold` on-time payments.

    A payment is on time if it arrives at most `tolerance` after its window ends. This is evaluated
    per row, so alerts don't depend on micro-batch boundaries, and a future-dated payment doesn't
    close any window. `idle_after` and `backlog` are passed to `PartitionWatermark`.
    """

    threshold: int = VELOCITY_LIMIT
    length: timedelta = HOUR
    tolerance: timedelta = OUT_OF_ORDER_TOLERANCE
    idle_after: timedelta = MINUTE
    backlog: Backlog | None = None


class VelocityAlerts:
    """Counts payments in open windows and calls `write(alerts, load_id)` as the windows close.

    Payments excluded from their window are written to the `late_output` table. Their `reason` is
    'late', or 'closed' if they were on time but came from a partition that was considered idle.
    """

    def __init__(
        self,
        spark: SparkSession,
        write: Callable[[DataFrame, str], None],
        late_output: str,
        checkpoint: str,
        settings: AlertSettings = AlertSettings(),
        count_repeats: bool = False,
    ):
        self._write = write
        self._late_output = late_output
        self._checkpoint = checkpoint
        self._settings = settings
        self._count_repeats = count_repeats
        self._tallies = CompactedLog(spark, f"{checkpoint}/open", _WINDOW_STATE_SCHEMA)
        watermark_dir = AtomicDirectory(spark, f"{checkpoint}/watermark")
        self._watermark = PartitionWatermark(
            watermark_dir, settings.idle_after, settings.backlog
        )

    def start(
        self, payments: DataFrame, arrival_col: str = "sent_at", trigger: Trigger = None
    ) -> StreamingQuery:
        """Start the query. A stream without `topic_partition` is treated as a single partition.

        Rows with a null `transaction_id` aren't counted, but still advance the watermark.
        """
        partition = (
            col("topic_partition") if "topic_partition" in payments.columns else lit(0)
        )

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            arrivals = batch_df.filter(isnotnull(arrival_col)).withColumn(
                "partition", partition
            )
            max_arrivals = arrivals.groupBy("partition").agg(
                F.max(unix_micros(arrival_col))
            )
            watermarks = self._watermark.advance(load_id, dict(max_arrivals.collect()))
            old_cutoff, new_cutoff = map(self._first_open, watermarks)
            on_time = holds(
                is_on_time(self._settings.length, self._settings.tolerance, arrival_col)
            )
            reason = when(~on_time, "late").when(~_is_at_or_after(old_cutoff), "closed")
            classified = batch_df.filter(isnotnull("transaction_id")).withColumn(
                "reason", reason
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: append_load(
                    classified.filter("reason IS NOT NULL"), self._late_output, load_id
                ),
                lambda: self._count(
                    classified.filter("reason IS NULL"), load_id, old_cutoff, new_cutoff
                ),
            )

        return start_foreach_batch(
            payments, process_batch, f"{self._checkpoint}/progress", trigger
        )

    def flush(self) -> None:
        """Emit alerts for open windows that exceed the threshold, after a bounded run has stopped.

        The windows stay open and the watermark doesn't advance, so a resumed job keeps counting
        and emits every alert except those already written here.
        """
        watermark_state = self._watermark.latest()
        load_id = f"{watermark_state['load']}-flush"
        if watermark_state["load"] and load_id not in self._tallies:
            is_open = _is_at_or_after(self._first_open(watermark_state["after"]))
            alerts = self._alerts(self._tallies.read().filter(is_open))
            self._write(alerts, load_id)
            alerted_markers = alerts.selectExpr(
                "user_id", "last_event_time", "last_transaction_id", "0L", "true"
            )
            self._tallies.append(
                alerted_markers.toDF(*_WINDOW_STATE_SCHEMA.names), load_id
            )

    def _first_open(self, watermark: int) -> int:
        """Return the start of the earliest window that accepts a payment arriving at `watermark`."""
        epoch_micros = watermark - to_micros(self._settings.tolerance) - 1
        return epoch_micros - epoch_micros % to_micros(self._settings.length)

    def _count(
        self, payments: DataFrame, load_id: str, old_cutoff: int, new_cutoff: int
    ) -> None:
        if load_id not in self._tallies:
            self._tallies.compact_if_due(
                lambda df: self._merged(df.filter(_is_at_or_after(old_cutoff)))
            )
            unit_counts = payments.withColumns(
                {"txn_count": lit(1).cast(LONG), "alerted": lit(False)}
            )
            self._tallies.append(self._merged(unit_counts), load_id)
        if new_cutoff > old_cutoff:
            closed_counts = self._tallies.read().filter(
                _is_at_or_after(old_cutoff) & ~_is_at_or_after(new_cutoff)
            )
            self._write(self._alerts(closed_counts), load_id)

    def _merged(self, counts: DataFrame) -> DataFrame:
        """Merge counts to one row per distinct payment, or per user and window if duplicates count."""
        if self._count_repeats:
            return self._by_window(counts)
        by_payment = counts.groupBy("user_id", "event_time", "transaction_id")
        return by_payment.agg(
            F.max("txn_count").alias("txn_count"), F.max("alerted").alias("alerted")
        )

    def _by_window(self, counts: DataFrame) -> DataFrame:
        windows = counts.groupBy(
            "user_id", period_start("event_time", self._settings.length)
        ).agg(
            F.max(F.struct("event_time", "transaction_id")).alias("last"),
            F.sum("txn_count").alias("txn_count"),
            F.max("alerted").alias("alerted"),
        )
        return windows.select("user_id", "last.*", "txn_count", "alerted")

    def _alerts(self, counts: DataFrame) -> DataFrame:
        windows = self._by_window(
            counts if self._count_repeats else self._merged(counts)
        )
        start = period_start("event_time", self._settings.length)
        end = shift_timestamp(start, self._settings.length)
        breaches = windows.filter(
            (col("txn_count") > self._settings.threshold) & ~col("alerted")
        )
        alerts = breaches.select(
            "user_id", start, end, "txn_count", "transaction_id", "event_time"
        )
        return alerts.toDF(*ALERT_SCHEMA.names)


def _is_at_or_after(epoch_micros: int) -> Column:
    return col("event_time") >= timestamp_micros(lit(epoch_micros))
