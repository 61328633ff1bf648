"""Per-user history features, shared by batch and streaming jobs.

Unless stated otherwise, a measure covers the user's payments in (t - duration, t], where t is the
row's `event_time`. The window includes the payment itself and others with the same timestamp, and
later payments never change a row's result.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.types import DecimalType

from payrisk.functions.clock import DAY, HOUR, SECOND, floor_div, to_micros
from payrisk.functions.money import ensure_amount_usd, rounded_mean
from payrisk.functions.records import is_cross_border
from payrisk.scale.skew import KeyOrdering, SkewProfile, measure_skew
from payrisk.scale.timeline import (
    BEFORE_CURRENT,
    UP_TO_CURRENT,
    RangeFrame,
    Timeline,
    trailing,
)
from payrisk.schemas import MONEY, SCORE_FEATURES_SCHEMA

IDENTITY_COLUMNS = ("transaction_id", "user_id", "event_time")
USER_TIME = KeyOrdering(("user_id",), "unix_micros(event_time)", "transaction_id")

# Number of payments a row represents: 0 for a row that only queries the history, and more than 1
# for a row that a stream has pre-aggregated from several payments.
WEIGHT_COLUMN = "_payments"


@dataclass(frozen=True)
class Measure:
    """A value derived from a user's history.

    `inputs` lists the columns it reads besides `IDENTITY_COLUMNS`. `lookback` is how far back it
    reads, which determines streaming state retention. If `adds_up` is true, it only sums
    `WEIGHT_COLUMN` or `amount_usd` over that window, so a stream may pass it pre-aggregated rows.
    """

    compute: Callable[[Timeline], Column]
    inputs: tuple[str, ...] = ()
    lookback: timedelta = timedelta(0)
    adds_up: bool = False


Measures = Mapping[str, Measure]


@dataclass(frozen=True)
class Lookback:
    """The lookback for individual `payments`, and the window durations for aggregated `totals`."""

    payments: timedelta
    totals: tuple[timedelta, ...] = ()

    @classmethod
    def of(cls, measures: Measures) -> "Lookback":
        """Return the combined lookback requirements of `measures`."""
        non_additive = [
            measure.lookback for measure in measures.values() if not measure.adds_up
        ]
        additive = [
            measure.lookback for measure in measures.values() if measure.adds_up
        ]
        return cls(max(non_additive, default=timedelta(0)), tuple(additive))

    @property
    def longest(self) -> timedelta:
        """The maximum lookback across `payments` and `totals`."""
        return max([self.payments, *self.totals])


def _counted_amount_usd() -> Column:
    return when(col(WEIGHT_COLUMN) > 0, col("amount_usd"))


def _mean(
    history: Timeline, value: Column, frame: RangeFrame, rounded_to: DecimalType | None
) -> Column:
    total = history.sum(value, frame)
    count = history.sum(WEIGHT_COLUMN, frame)
    if rounded_to:
        return rounded_mean(total, count, rounded_to)
    return try_divide(total.cast("double"), count)


def txn_count(duration: timedelta) -> Measure:
    """Count the payments in the trailing window."""

    def compute(history: Timeline) -> Column:
        return history.sum(WEIGHT_COLUMN, trailing(duration)).cast("int")

    return Measure(compute, (), duration, adds_up=True)


def txn_amount_avg(
    duration: timedelta, rounded_to: DecimalType | None = None
) -> Measure:
    """Compute the mean USD amount as a double, or as the decimal type `rounded_to` if given."""

    def compute(history: Timeline) -> Column:
        return _mean(history, _counted_amount_usd(), trailing(duration), rounded_to)

    return Measure(compute, ("amount_usd",), duration, adds_up=True)


def txn_amount_max(duration: timedelta) -> Measure:
    """Compute the maximum USD amount in the trailing window."""

    def compute(history: Timeline) -> Column:
        return history.max("amount_usd", trailing(duration)).cast(MONEY)

    return Measure(compute, ("amount_usd",), duration)


def cross_border_ratio(
    duration: timedelta, rounded_to: DecimalType | None = None
) -> Measure:
    """Compute the share of cross-border payments in the trailing window."""

    def compute(history: Timeline) -> Column:
        cross_border_weight = when(is_cross_border(), col(WEIGHT_COLUMN))
        return _mean(history, cross_border_weight, trailing(duration), rounded_to)

    return Measure(
        compute, ("country_code", "recipient_country"), duration, adds_up=True
    )


def distinct_count(
    column: str, duration: timedelta, with_start: bool = False
) -> Measure:
    """Count distinct non-null values of `column` exactly; `with_start` includes t - duration."""

    def compute(history: Timeline) -> Column:
        return history.count_distinct(
            column, trailing(duration, with_start=with_start)
        ).cast("int")

    return Measure(compute, (column,), duration)


def prior_spending(duration: timedelta) -> Measure:
    """Compute the `count` and USD `total` of payments strictly between t - duration and t."""
    frame = trailing(duration, with_end=False)

    def compute(history: Timeline) -> Column:
        total = history.sum(_counted_amount_usd(), frame)
        return struct(
            history.sum(WEIGHT_COLUMN, frame).alias("count"), total.alias("total")
        )

    return Measure(compute, ("amount_usd",), duration, adds_up=True)


def time_since_last_txn() -> Measure:
    """Compute whole seconds since the previous payment by time and id; null for the first."""

    def compute(history: Timeline) -> Column:
        recency_key = struct((-history.position).alias("age"), "transaction_id")
        min_id_at_timestamp = history.min(recency_key, UP_TO_CURRENT)["transaction_id"]
        gap_micros = history.position - history.max(history.position, BEFORE_CURRENT)
        has_tied_predecessor = min_id_at_timestamp < col("transaction_id")
        return when(has_tied_predecessor, 0).otherwise(
            floor_div(gap_micros, to_micros(SECOND))
        )

    return Measure(compute)


def payment_number() -> Measure:
    """Compute the payment's 1-based row number per user, ordered by time and id."""
    return Measure(
        lambda history: history.sum_preceding(WEIGHT_COLUMN) + col(WEIGHT_COLUMN)
    )


def first_country() -> Measure:
    """Find the user's earliest non-null `country_code`."""
    return Measure(lambda history: history.earliest("country_code"), ("country_code",))


def device_history() -> Measure:
    """Compute `first_seen`, `age_days` and `is_first_use` for the payment's user and device.

    The result is null if `device_id` is null. Other users of the same device are ignored.
    """

    def compute(history: Timeline) -> Column:
        first_use = history.min_within(
            "device_id", struct("event_time", "transaction_id")
        )
        age_micros = history.position - unix_micros(first_use["event_time"])
        device_stats = struct(
            first_use["event_time"].alias("first_seen"),
            floor_div(age_micros, to_micros(DAY)).cast("int").alias("age_days"),
            (first_use["transaction_id"] == col("transaction_id")).alias(
                "is_first_use"
            ),
        )
        return when(isnotnull("device_id"), device_stats)

    return Measure(compute, ("device_id",))


def select_measure_field(measure: Measure, field: str) -> Measure:
    """Select one field of a struct-valued measure."""
    return replace(measure, compute=lambda history: measure.compute(history)[field])


FEATURES: Measures = {
    "txn_count_1h": txn_count(HOUR),
    "txn_count_24h": txn_count(DAY),
    "txn_count_7d": txn_count(7 * DAY),
    "txn_amount_avg_7d": txn_amount_avg(7 * DAY),
    "txn_amount_max_30d": txn_amount_max(30 * DAY),
    "unique_merchants_24h": distinct_count("merchant_id", DAY),
    "unique_devices_30d": distinct_count("device_id", 30 * DAY),
    "cross_border_ratio_30d": cross_border_ratio(30 * DAY),
    "time_since_last_txn_sec": time_since_last_txn(),
    "device_age_days": select_measure_field(device_history(), "age_days"),
    "first_device_use": select_measure_field(device_history(), "is_first_use"),
    "payment_no": payment_number(),
}


def features(*names: str) -> Measures:
    """Return the named entries of `FEATURES`."""
    return {name: FEATURES[name] for name in names}


# The six features included in every score record.
ONLINE_FEATURES = features(*SCORE_FEATURES_SCHEMA.names)


def history_columns(measures: Measures, extra_columns: Iterable[str] = ()) -> list[str]:
    """Return the payment columns that `measures` read, followed by `extra_columns`."""
    inputs = (name for measure in measures.values() for name in measure.inputs)
    return list(dict.fromkeys([*IDENTITY_COLUMNS, *inputs, *extra_columns]))


def select_payment_columns(
    payments: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Select `columns`, converting amounts first if `amount_usd` is requested but missing."""
    needs_amount_usd = any(
        isinstance(name, str) and name == "amount_usd" for name in columns
    )
    return (ensure_amount_usd(payments) if needs_amount_usd else payments).select(
        *columns
    )


def distinct_payments(payments: DataFrame, *columns: Column | str) -> DataFrame:
    """One row per payment, with `transaction_id` and the given columns.

    Repeated deliveries are equal in every column, so they merge before the shuffle, and only
    the columns asked for are read or moved.
    """
    return select_payment_columns(payments, ["transaction_id", *columns]).distinct()


def detect_user_skew(payments: DataFrame) -> SkewProfile:
    """Find users with too many rows for one task, reading only `IDENTITY_COLUMNS`."""
    return measure_skew(payments, USER_TIME)


def with_history(
    payments: DataFrame,
    measures: Measures,
    keep: Sequence[str] | None = None,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Deduplicate payments and add a column for each measure.

    The result includes `IDENTITY_COLUMNS`, the measures' inputs and the columns in `keep` (all
    columns by default). Pass `skew` from `detect_user_skew` to avoid sampling the payments again.
    """
    columns = history_columns(measures, payments.columns if keep is None else keep)
    deduplicated = select_payment_columns(payments, columns).distinct()
    if not measures:
        return deduplicated
    history = Timeline(
        deduplicated.withColumn(WEIGHT_COLUMN, lit(1)),
        skew or detect_user_skew(payments),
    )
    return _add_measures(history, measures).drop(WEIGHT_COLUMN)


def compute_measures_with_history(
    target_rows: DataFrame,
    history_rows: DataFrame,
    measures: Measures,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Add the measures to `target_rows`, computed over their union with `history_rows`.

    Both inputs must have `WEIGHT_COLUMN`. Unless `skew` is given, they are sampled first, so they
    should be cached or materialised.
    """
    combined = target_rows.withColumn("_asked", lit(True)).unionByName(
        history_rows, allowMissingColumns=True
    )
    history = Timeline(combined, skew or detect_user_skew(combined))
    passthrough_cols = [
        col(f.name).cast(f.dataType)
        for f in target_rows.drop(WEIGHT_COLUMN, *measures).schema
    ]
    return (
        _add_measures(history, measures)
        .filter("_asked")
        .select(*passthrough_cols, *measures)
    )


def _add_measures(history: Timeline, measures: Measures) -> DataFrame:
    return history.with_columns(
        **{name: m.compute(history) for name, m in measures.items()}
    )
