"""Measure how the delay between a payment's `event_time` and arrival (`sent_at`) affects results."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from payrisk.functions.clock import DAY, HOUR, SECOND, period_start, shift_timestamp
from payrisk.functions.numbers import holds
from payrisk.operators.features import USER_TIME, distinct_payments
from payrisk.operators.velocity import VELOCITY_LIMIT
from payrisk.scale.skew import KeyOrdering, measure_skew
from payrisk.scale.timeline import BEFORE_CURRENT, UP_TO_CURRENT, Timeline, trailing
from payrisk.session import cut_lineage

OUT_OF_ORDER_TOLERANCE = 5 * SECOND
SEEN_COUNT_WINDOWS = {"seen_count_1h": HOUR, "seen_count_24h": DAY}

_USER_ARRIVAL_ORDERING = KeyOrdering(
    ("user_id",), "unix_micros(sent_at)", "transaction_id"
)


def is_on_time(
    duration: timedelta = HOUR,
    tolerance: timedelta = OUT_OF_ORDER_TOLERANCE,
    arrival_col: str = "sent_at",
) -> Column:
    """Check whether the payment arrived at most `tolerance` after its tumbling window ended."""
    return col(arrival_col) <= shift_timestamp(
        period_start("event_time", duration), duration + tolerance
    )


def late_event_corrections(
    payments: DataFrame,
    threshold: int = VELOCITY_LIMIT,
    duration: timedelta = HOUR,
    tolerance: timedelta = OUT_OF_ORDER_TOLERANCE,
) -> DataFrame:
    """Find velocity alerts that were 'missed' or 'undercounted' because of late payments."""
    did_alert = col("on_time_count") > threshold
    return (
        distinct_payments(payments, "user_id", "event_time", "sent_at")
        .groupBy("user_id", period_start("event_time", duration).alias("window_start"))
        .agg(
            count_if(is_on_time(duration, tolerance)).alias("on_time_count"),
            count("*").alias("full_count"),
        )
        .filter(col("full_count") > greatest("on_time_count", lit(threshold)))
        .withColumn("correction", when(did_alert, "undercounted").otherwise("missed"))
    )


def profile_watermark_delays(
    payments: DataFrame, delays_seconds: Sequence[int] = (5, 60, 600, 3600, 86400)
) -> DataFrame:
    """Count payments that would be late, or dropped from a closed hourly window, for each delay.

    The watermark for a payment is the maximum event time among earlier arrivals, minus the delay.
    """
    arrival_order = KeyOrdering(
        (), _USER_ARRIVAL_ORDERING.position, _USER_ARRIVAL_ORDERING.tie
    )
    timeline = Timeline(
        distinct_payments(payments, "event_time", "sent_at"),
        measure_skew(payments, arrival_order),
    )
    with_max_event_time = timeline.select(
        "event_time", timeline.max("event_time", BEFORE_CURRENT).alias("high_mark")
    )
    hour_end = shift_timestamp(period_start("event_time"), HOUR)

    def build_delay_stats(delay: int) -> Column:
        watermark = shift_timestamp("high_mark", -delay * SECOND)
        return struct(
            lit(delay).alias("delay_seconds"),
            count("*").alias("payment_count"),
            count_if(col("event_time") < watermark).alias("late_count"),
            count_if(hour_end <= watermark).alias("dropped_count"),
        )

    delay_stats = with_max_event_time.agg(
        array(*map(build_delay_stats, delays_seconds)).alias("outcomes")
    )
    return delay_stats.select(inline("outcomes"))


def compute_counts_as_of_arrival(
    arrivals: DataFrame,
    history_rows: DataFrame,
    windows: Mapping[str, timedelta] = SEEN_COUNT_WINDOWS,
) -> DataFrame:
    """Compute trailing counts for each row of `arrivals`, using only payments sent by its `sent_at`.

    `history_rows` holds the users' other payments. Both inputs must be deduplicated.
    `out_of_order` flags payments for which one with a later event time had already arrived.

    Each count is the regular trailing count minus the payments in the window that were still in
    flight. Only out-of-order payments can have been in flight, so the correction uses few rows.
    """
    columns = ["transaction_id", "user_id", "event_time", "sent_at"]
    combined = arrivals.select(*columns, lit(True).alias("asked")).unionByName(
        history_rows.select(*columns, lit(False).alias("asked"))
    )
    flagged = cut_lineage(_flag_out_of_order(combined))
    timeline = Timeline(flagged, measure_skew(flagged, USER_TIME))
    window_counts = {
        name: timeline.sum(lit(1), trailing(duration))
        for name, duration in windows.items()
    }
    count_terms = (
        timeline.with_columns(**window_counts)
        .filter("asked")
        .unionByName(
            _compute_in_flight_corrections(flagged, windows), allowMissingColumns=True
        )
    )
    return count_terms.groupBy("transaction_id", "user_id").agg(
        *(F.sum(name).cast("int").alias(name) for name in windows),
        bool_or("out_of_order").alias("out_of_order"),
    )


def _flag_out_of_order(payments: DataFrame) -> DataFrame:
    """Flag the later (`overtaken`) and earlier (`overtakes`) arrival of each out-of-order pair.

    `stage` is the running count of `overtaken` rows in arrival order. An `overtaken` payment was
    sent after another payment if and only if its `stage` is greater.
    """
    skew = measure_skew(payments, _USER_ARRIVAL_ORDERING)
    timeline = Timeline(payments, skew)
    event_time = col("event_time")
    is_target = col("asked")
    flagged = timeline.with_columns(
        out_of_order=timeline.max("event_time", UP_TO_CURRENT) > event_time,
        overtaken=holds(
            timeline.max(when(is_target, event_time), BEFORE_CURRENT) >= event_time
        ),
        overtakes=holds(is_target & (timeline.min_later("event_time") <= event_time)),
    )
    timeline = Timeline(flagged, skew)
    return timeline.with_columns(
        stage=timeline.sum(col("overtaken").cast("int"), UP_TO_CURRENT)
    )


def _compute_in_flight_corrections(
    flagged: DataFrame, windows: Mapping[str, timedelta]
) -> DataFrame:
    """Return negative terms that cancel the rows with a greater `stage` in each payment's windows.

    At the highest bit where two stages differ, the greater has a 1. For each bit, payments are
    therefore grouped by their higher bits, and rows with a 0 count the rows with a 1. Every pair
    is counted in exactly one group, without materialising any pairs.
    """
    num_bits = (flagged.agg(F.max("stage")).first()[0] or 1).bit_length()
    exploded = (
        flagged.filter("overtaken OR overtakes")
        .withColumn("bit", explode(lit(list(range(num_bits)))))
        .withColumn("is_later", expr("getbit(stage, bit) = 1"))
        .withColumn("higher_bits", expr("shiftright(stage, bit + 1)"))
        .filter("if(is_later, overtaken, overtakes)")
    )
    prefix_ordering = KeyOrdering(
        ("user_id", "bit", "higher_bits"), USER_TIME.position, USER_TIME.tie
    )
    timeline = Timeline(exploded, measure_skew(exploded, prefix_ordering))
    in_flight_delta = when(col("is_later"), -1)
    correction_cols = {
        name: timeline.sum(in_flight_delta, trailing(duration))
        for name, duration in windows.items()
    }
    corrections = timeline.with_columns(**correction_cols).filter("NOT is_later")
    return corrections.select("transaction_id", "user_id", *windows)
