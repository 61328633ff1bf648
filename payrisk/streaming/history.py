"""Per-user payment history, persisted across the micro-batches of a stream.

History is stored as Parquet alongside the checkpoint, in one layout regardless of a user's volume.
The most recent batches are stored uncompacted. Compaction produces two kinds of records:

- Totals, the working set. They pre-aggregate a user's payments per period: hourly while a window
  can still start or end in the period, and roughly monthly afterwards. The first use of each device
  is stored with them as a zero-weight row.
- Individual payments, partitioned by date and otherwise unchanged.

A batch reads its users' totals, and replaces them with individual payments for periods where it
needs row-level detail or where one of its windows starts. Every other period lies entirely inside
or outside each window, so features and duplicate detection are exact however late a payment is.
A bulk batch replaces whole dates instead, which avoids shuffling the history.

Jobs receive history as rows and compute measures with the batch operators. Streams and backfills
therefore share one definition of every feature and rule, and the same skew handling for hot users.
"""

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    isnull,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from payrisk.functions.clock import DAY, EPOCH, HOUR, floor_div, period_index
from payrisk.operators.features import (
    IDENTITY_COLUMNS,
    USER_TIME,
    WEIGHT_COLUMN,
    Lookback,
    Measures,
    compute_measures_with_history,
    select_payment_columns,
    detect_user_skew,
)
from payrisk.scale.ranking import first_per_key
from payrisk.scale.skew import measure_skew
from payrisk.schemas import LONG
from payrisk.session import cached
from payrisk.sources.folders import AtomicDirectory
from payrisk.sources.stores import (
    BUCKET_COLUMN,
    COMPACTION_INTERVAL,
    PARTITION_COLUMN,
    CompactedLog,
)
from payrisk.streaming.sinks import Trigger, start_foreach_batch

RECORD_TYPE_COLUMN = "form"
RECENT = "recent"
SINGLE = "single"
TOTAL = "total"
FIRST_USE = "first use"

# Sort a payment's messages right after it, so that many duplicates can be split across partitions.
_MESSAGE_ORDERING = replace(
    USER_TIME, tie="concat_ws(char(0), transaction_id, message_id)"
)
# Totals are also grouped by these columns, for measures that need a first country or a share.
_ATTRIBUTE_COLUMNS = ("country_code", "recipient_country")
_TOTAL_AMOUNT_TYPE = "decimal(27,2)"
# A bulk batch matches its users by hash bucket, which bounds the size of the broadcast.
_NUM_USER_HASH_BUCKETS = 1 << 20


@dataclass(frozen=True)
class HistorySettings:
    """Tuning options for history storage. None of them affects results.

    lateness: Totals stay hourly long enough to serve payments up to this far behind the
        stream. Later payments read more date partitions of individual payments.
    fold_days: The rollup period for older totals, in days. Fixed for the life of a checkpoint.
    compact_every: The number of batches compacted into one, at each compaction level.
    bulk_rows: Batches with more payments than this, as during catch-up, read history by whole dates.
    """

    lateness: timedelta = 4 * DAY
    fold_days: int = 32
    compact_every: int = COMPACTION_INTERVAL
    bulk_rows: int = 10_000


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with its history.

    `delivered` holds the input rows. `unseen` holds the deduplicated payments that are new to the
    stream, and `earlier` holds their users' prior history. Both use the history columns.
    In a bulk batch, `earlier` may also include other users' history.
    """

    load: str
    delivered: DataFrame
    unseen: DataFrame
    earlier: DataFrame

    def new_payments(self, measures: Measures) -> DataFrame:
        """Return the previously unseen payments with their measures."""
        return compute_measures_with_history(self.unseen, self.earlier, measures)

    def measure(self, messages: DataFrame, measures: Measures) -> DataFrame:
        """Add measures to input messages, including duplicates, counting each payment only once."""
        query_rows = messages.withColumn(WEIGHT_COLUMN, lit(0))
        history = self.earlier.unionByName(self.unseen)
        skew = measure_skew(
            query_rows.unionByName(history, allowMissingColumns=True), _MESSAGE_ORDERING
        )
        return compute_measures_with_history(query_rows, history, measures, skew)


class UserHistory:
    """Persists `columns` of the stream's payments at the granularity that `lookback` requires.

    Rows that don't satisfy `is_payment` are passed through but not stored. A duplicate is a row
    with the same transaction id, user and event time as an earlier one.
    """

    def __init__(
        self,
        stream: DataFrame,
        columns: Sequence[str],
        lookback: Lookback,
        checkpoint: str,
        settings: HistorySettings,
        is_payment: Column | None = None,
    ):
        spark = stream.sparkSession
        self._stream = select_payment_columns(
            stream, list(dict.fromkeys([*stream.columns, *columns]))
        )
        self._lookback = lookback
        self._checkpoint = checkpoint
        self._settings = settings
        self._is_payment = lit(True) if is_payment is None else is_payment
        value_columns = [name for name in columns if name not in IDENTITY_COLUMNS]
        self._columns = [
            "event_time",
            "transaction_id",
            "user_id",
            WEIGHT_COLUMN,
            *value_columns,
        ]
        schema = (
            self._weighed(self._stream)
            .withColumn(RECORD_TYPE_COLUMN, lit(RECENT))
            .schema
        )
        self._claim(
            AtomicDirectory(spark, f"{checkpoint}/layout"), schema.simpleString()
        )
        self._horizons = AtomicDirectory(spark, f"{checkpoint}/horizon")
        self._log = CompactedLog(
            spark,
            f"{checkpoint}/history",
            schema,
            settings.compact_every,
            key="user_id",
        )

    def start(
        self, handler: Callable[[MicroBatch], None], trigger: Trigger = None
    ) -> StreamingQuery:
        """Start the query, calling `handler` with each micro-batch."""

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            with self.advanced(batch_df, load_id) as batch:
                handler(batch)

        return start_foreach_batch(
            self._stream, process_batch, f"{self._checkpoint}/progress", trigger
        )

    def seed(self, archive: DataFrame) -> None:
        """Initialize history from archived payments. Does nothing if history already exists."""
        if not self._log.is_empty():
            return
        log = self._log
        partition = self._date_part()
        entries = self._weighed(archive)
        self._move_horizon(entries)
        is_hot = detect_user_skew(entries).is_hot()
        regular_rows = entries.filter(~is_hot)
        hot_rows = self._once_each(entries.filter(is_hot))
        # Deduplication and aggregation reuse the shuffles that cluster rows for storage.
        # Only hot users, whose rows don't fit in a single task, are reduced beforehand.
        detail_rows = regular_rows.union(hot_rows).withColumn(
            RECORD_TYPE_COLUMN, lit(SINGLE)
        )
        by_user = self._once_each(log.clustered(regular_rows), BUCKET_COLUMN)
        history_dfs = [
            self._once_each(
                log.clustered(detail_rows, "transaction_id", part=partition),
                PARTITION_COLUMN,
                BUCKET_COLUMN,
            ),
            self._summed(by_user, by_user, BUCKET_COLUMN),
            log.clustered(self._summed(hot_rows, hot_rows)),
        ]
        log.seed(_union_by_name(history_dfs), partition)

    @contextmanager
    def advanced(self, batch_df: DataFrame, load_id: str) -> Iterator[MicroBatch]:
        """Append a cached micro-batch to the log, unless it is a retry, and yield it with history."""
        if load_id not in self._log:
            self._log.compact_if_due(self._fold, self._date_part())
        payments = batch_df.filter(self._is_payment)
        with cached(self._earlier(payments, load_id)) as history:
            hour = period_index("event_time", HOUR)
            batch_hours = broadcast(payments.select(hour.alias("hour")).distinct())
            same_hour_history = history.join(
                batch_hours, hour == col("hour"), "left_semi"
            )
            unseen = self._entries(payments).join(
                same_hour_history, list(IDENTITY_COLUMNS), "left_anti"
            )
            self._log.append(
                unseen.withColumn(RECORD_TYPE_COLUMN, lit(RECENT)), load_id
            )
            yield MicroBatch(
                load_id,
                batch_df,
                self._log.read_load(load_id).drop(RECORD_TYPE_COLUMN),
                history,
            )

    def _claim(self, layout_dir: AtomicDirectory, schema_string: str) -> None:
        """Record the history layout and reject a mismatch, which would silently change results."""
        fingerprint = (
            f"{self._settings.fold_days}-{zlib.crc32(schema_string.encode()):x}"
        )
        if set(layout_dir.names()) - {fingerprint}:
            raise ValueError(
                "This checkpoint keeps other history columns or other periods"
            )
        layout_dir.mark(fingerprint)

    def _entries(self, payments: DataFrame) -> DataFrame:
        return self._once_each(self._weighed(payments))

    def _once_each(self, entries: DataFrame, *cluster_columns: str) -> DataFrame:
        return first_per_key(
            entries, [*cluster_columns, *IDENTITY_COLUMNS], self._columns
        )

    def _weighed(self, payments: DataFrame) -> DataFrame:
        entries = select_payment_columns(
            payments.withColumn(WEIGHT_COLUMN, lit(1).cast(LONG)), self._columns
        )
        if "amount_usd" in self._columns:
            entries = entries.withColumn(
                "amount_usd", col("amount_usd").cast(_TOTAL_AMOUNT_TYPE)
            )
        return entries

    def _earlier(self, payments: DataFrame, load_id: str) -> DataFrame:
        """Return history rows that give `payments` the same measures as their users' full history."""

        def join_on_keys(
            df: DataFrame, keys_df: DataFrame, join_key: Column, how: str
        ) -> DataFrame:
            # Joining on a struct gives each side its own shuffle, which Spark can split if skewed.
            distinct_keys = keys_df.distinct().select(struct("*").alias("wanted"))
            return df.join(distinct_keys, join_key == col("wanted"), how)

        users = payments.select("user_id")
        user_key = struct("user_id")
        if not self._log.is_compacted():
            return join_on_keys(
                self._log.read(without=load_id), users, user_key, "left_semi"
            ).drop(RECORD_TYPE_COLUMN)

        record_type = col(RECORD_TYPE_COLUMN)
        hour = period_index("event_time", HOUR)

        def get_detail_periods(*key_columns: str) -> DataFrame:
            return (
                payments.select(*key_columns, hour.alias("hour"))
                .distinct()
                .withColumn("back", explode(lit(self._hours_back())))
                .select(
                    *key_columns,
                    self._period(col("hour") - col("back")).alias("period"),
                )
            )

        days_df = (
            get_detail_periods()
            .select(explode(self._days_of(col("period"))))
            .distinct()
        )
        days = [day for (day,) in days_df.collect()]
        history = self._log.read(load_id, near=users, parts=[TOTAL, *days])
        if payments.count() > self._settings.bulk_rows:
            is_replaced = (record_type == TOTAL) & period_index("event_time", DAY).isin(
                days
            )
            user_bucket = pmod(xxhash64("user_id"), lit(_NUM_USER_HASH_BUCKETS))
            batch_buckets = broadcast(
                users.select(user_bucket.alias("wanted")).distinct()
            )
            user_rows = history.filter(~is_replaced).join(
                batch_buckets, user_bucket == col("wanted"), "left_semi"
            )
            return user_rows.select(*self._columns)

        user_rows = join_on_keys(history, users, user_key, "left_semi")
        required_keys = get_detail_periods("user_id")
        lookup_key = self._period(hour)
        if "device_id" in self._columns:
            required_keys = required_keys.union(
                payments.select("user_id", xxhash64("device_id"))
            )
            lookup_key = when(
                record_type == FIRST_USE, xxhash64("device_id")
            ).otherwise(lookup_key)
        joined = join_on_keys(
            user_rows,
            required_keys,
            struct("user_id", lookup_key.alias("period")),
            "left",
        )
        is_required = (record_type == RECENT) | (
            (record_type == TOTAL) == isnull("wanted")
        )
        return joined.filter(is_required).select(*self._columns)

    def _hours_back(self) -> list[int]:
        """Return the offsets, in hours before a payment's hour, that require individual payments."""
        detail_offsets = range(math.ceil(self._lookback.payments / HOUR) + 1)
        window_hours = [length / HOUR for length in self._lookback.totals]
        return sorted(
            {
                *detail_offsets,
                *map(math.floor, window_hours),
                *map(math.ceil, window_hours),
            }
        )

    def _horizon(self) -> int:
        """Return the first hour with hourly totals. It never decreases, so periods only merge."""
        return max(map(int, self._horizons.names()))

    def _period(self, hour: Column) -> Column:
        """Return the first hour of the period that contains `hour`."""
        rollup_start = hour - pmod(hour, lit(24 * self._settings.fold_days))
        return when(hour >= self._horizon(), hour).otherwise(rollup_start)

    def _days_of(self, period: Column) -> Column:
        extra_days = when(period >= self._horizon(), 0).otherwise(
            self._settings.fold_days - 1
        )
        return sequence(floor_div(period, 24), floor_div(period, 24) + extra_days)

    @staticmethod
    def _date_part() -> Column:
        day = period_index("event_time", DAY).cast("string")
        return when(col(RECORD_TYPE_COLUMN) == SINGLE, day).otherwise(TOTAL)

    def _fold(self, history: DataFrame) -> DataFrame:
        """Compact recent rows into individual payments and totals, and merge each period's totals."""

        def select_with_recent(record_type: str) -> DataFrame:
            return history.filter(
                col(RECORD_TYPE_COLUMN).isin(RECENT, record_type)
            ).select(*self._columns)

        self._move_horizon(select_with_recent(TOTAL))
        detail_rows = select_with_recent(SINGLE).withColumn(
            RECORD_TYPE_COLUMN, lit(SINGLE)
        )
        return _union_by_name(
            [
                detail_rows,
                self._summed(select_with_recent(TOTAL), select_with_recent(FIRST_USE)),
            ]
        )

    def _move_horizon(self, entries: DataFrame) -> None:
        hour = period_index("event_time", HOUR)
        # Use a percentile, not the maximum, so a few future-dated payments can't force an early rollup.
        p98_hour = entries.select(percentile_approx(hour, 0.98, 1000)).first()[0] or 0
        stream_hour = min(p98_hour, (datetime.now(UTC) - EPOCH) // HOUR)
        horizon = stream_hour - math.ceil(
            (self._lookback.longest + self._settings.lateness) / HOUR
        )
        self._horizons.mark(str(horizon - horizon % (24 * self._settings.fold_days)))

    def _summed(
        self, amounts: DataFrame, device_uses: DataFrame, *cluster_columns: str
    ) -> DataFrame:
        """Return per-period totals of `amounts` and each device's first row in `device_uses`, by user."""
        user_keys = [*cluster_columns, "user_id"]
        period = self._period(period_index("event_time", HOUR))
        attribute_columns = [
            name for name in _ATTRIBUTE_COLUMNS if name in self._columns
        ]
        dfs_by_type = {TOTAL: _ends(amounts, [*user_keys, period, *attribute_columns])}
        if "device_id" in self._columns:
            device_uses = device_uses.select(
                *cluster_columns,
                *IDENTITY_COLUMNS,
                "device_id",
                lit(0).alias(WEIGHT_COLUMN),
            )
            dfs_by_type[FIRST_USE] = first_per_key(
                device_uses, [*user_keys, "device_id"], self._columns[:2]
            )
        return _union_by_name(
            [
                df.withColumn(RECORD_TYPE_COLUMN, lit(record_type))
                for record_type, df in dfs_by_type.items()
            ]
        )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _ends(history: DataFrame, group_keys: list[Column | str]) -> DataFrame:
    """Return each group's first and last payment, adding intermediate counts and amounts to the first."""
    sum_columns = [
        name for name in (WEIGHT_COLUMN, "amount_usd") if name in history.columns
    ]
    payment = struct(*history.columns)
    aggregated = history.groupBy(*group_keys).agg(
        F.min(payment).alias("first"),
        F.max(payment).alias("last"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    first = col("first")
    for name in sum_columns:
        sum_without_last = col(name) - col("last")[name]
        first = first.withField(
            name, sum_without_last.cast(history.schema[name].dataType)
        )
    return aggregated.select(inline(array(first, "last"))).filter(
        col(WEIGHT_COLUMN) > 0
    )
