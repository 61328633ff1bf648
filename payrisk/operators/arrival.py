"""Compute the six features as of each payment's arrival, ignoring anything that arrived later.

This makes streaming output independent of micro-batch boundaries. A user's new payments are split
into runs of increasing event time, so arrival order matches event-time order within a run. Runs are
then grouped so that any two share exactly one group: that of the highest bit in which their run
numbers differ. In that group the earlier run contributes to the aggregates (`gives`) and the later
run queries them (`asks`). Each group is an ordinary timeline, so payment pairs are never
materialised, and hot users get the usual skew handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    unix_micros,
    when,
)

from payrisk.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    floor_div,
    to_micros,
    period_index,
)
from payrisk.functions.records import is_cross_border
from payrisk.operators.features import IDENTITY_COLUMNS, WEIGHT_COLUMN
from payrisk.scale.skew import KeyOrdering, measure_skew
from payrisk.scale.timeline import UP_TO_CURRENT, Timeline, trailing
from payrisk.session import cut_lineage

_GROUP_KEYS = ("user_id", "level", "branch")
_CONTRIBUTORS_FIRST_SQL = "concat(if(gives, '0', '1'), lot)"
_OWN_RUN, _HISTORY = -1, -2
# Payments with the same timestamp can be split across this many hash buckets.
_NUM_BUCKETS = 1000


def features_on_arrival(arrived: DataFrame, known: DataFrame, order: str) -> DataFrame:
    """Compute each `arrived` payment's features from itself, `known` and rows of lower `order`.

    Both inputs must have the features' history columns and `WEIGHT_COLUMN`, with no duplicate
    payments. They are read several times, so they should be cached or materialised.
    """
    memberships = cut_lineage(_explode_group_memberships(arrived, order))
    history = known.select(
        "transaction_id", "event_time", *_feature_input_columns()
    ).selectExpr(
        "*", f"{_HISTORY} AS level", "0L AS branch", "true AS gives", "false AS asks"
    )
    without_ids = memberships.drop("transaction_id")
    day_index = period_index("event_time", DAY)
    days = [
        day - lag
        for (day,) in arrived.select(day_index).distinct().collect()
        for lag in (0, 1)
    ]
    deltas = cut_lineage(
        _merchant_count_deltas(
            _union_by_name(without_ids, history.filter(day_index.isin(days)))
        )
    )
    events = _union_by_name(_union_by_name(without_ids, history), deltas).drop(
        "transaction_id", "event_time", "merchant_id"
    )

    timeline = Timeline(
        events,
        measure_skew(events, KeyOrdering(_GROUP_KEYS, "at", _CONTRIBUTORS_FIRST_SQL)),
    )
    is_contributor = col("gives") & isnull("mark")
    weight = when(is_contributor, col(WEIGHT_COLUMN))
    time = when(is_contributor, timeline.position)
    sum_cols = {
        "hour": timeline.sum(weight, trailing(HOUR)),
        "week": timeline.sum(weight, trailing(7 * DAY)),
        "spent": timeline.sum(
            when(is_contributor, col("amount_usd")), trailing(7 * DAY)
        ),
        "month": timeline.sum(weight, trailing(30 * DAY)),
        "crossing": timeline.sum(when(col("crosses"), weight), trailing(30 * DAY)),
        "merchants": timeline.sum("mark", UP_TO_CURRENT),
    }
    time_cols = {
        "previous": timeline.previous(time),
        "first_use": timeline.min_within("device_id", time),
    }
    totals = (
        timeline.with_columns(**sum_cols, **time_cols)
        .filter("asks")
        .groupBy("number")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.max("previous").alias("previous"),
            F.min("first_use").alias("first_use"),
        )
        .join(memberships.filter(col("level") == _OWN_RUN), "number")
    )
    device_age = floor_div(col("at") - col("first_use"), to_micros(DAY)).cast("int")
    return totals.select(
        *IDENTITY_COLUMNS,
        col("hour").cast("int").alias("txn_count_1h"),
        (col("spent").cast("double") / col("week")).alias("txn_amount_avg_7d"),
        col("merchants").cast("int").alias("unique_merchants_24h"),
        floor_div(col("at") - col("previous"), to_micros(SECOND)).alias(
            "time_since_last_txn_sec"
        ),
        when(isnotnull("device_id"), device_age).alias("device_age_days"),
        (col("crossing") / col("month")).alias("cross_border_ratio_30d"),
    )


def _feature_input_columns() -> list[Column | str]:
    """Return the payment columns needed to compute the features."""
    event_micros = unix_micros("event_time").alias("at")
    cross_border = is_cross_border().alias("crosses")
    bucket = pmod(F.hash("transaction_id"), lit(_NUM_BUCKETS)).alias("lot")
    return [
        "user_id",
        event_micros,
        bucket,
        WEIGHT_COLUMN,
        cross_border,
        "amount_usd",
        "merchant_id",
        "device_id",
    ]


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def _explode_group_memberships(arrived: DataFrame, order: str) -> DataFrame:
    """Explode each payment into one row per group it contributes to (`gives`) or queries (`asks`).

    Ids are long and don't compress, so the copies share the surrogate key `number` and only one
    keeps the id.
    """
    skew = measure_skew(arrived, KeyOrdering(("user_id",), order, "transaction_id"))
    timeline = Timeline(arrived, skew)
    starts_new_run = coalesce(
        timeline.previous("event_time") >= col("event_time"), lit(False)
    )
    flagged = timeline.with_columns(falls=starts_new_run.cast("long"))
    timeline = Timeline(cut_lineage(flagged) if skew.cuts else flagged, skew)
    numbered = timeline.with_columns(
        run=timeline.sum_preceding("falls") + col("falls"),
        last_run=timeline.total("falls"),
    ).withColumn("number", monotonically_increasing_id())
    memberships_sql = f"""inline(transform(
        sequence({_HISTORY}, if(last_run = 0, {_OWN_RUN}, length(bin(last_run)) - 1)),
        level -> struct(
            level AS level,
            if(level = {_HISTORY}, 0, shiftright(run, level + 1)) AS branch,
            if(level < 0, level = {_OWN_RUN}, getbit(run, level) = 0) AS gives,
            if(level < 0, true, getbit(run, level) = 1) AS asks)))"""
    transaction_id = when(col("level") == _OWN_RUN, col("transaction_id")).alias(
        "transaction_id"
    )
    return numbered.selectExpr("*", memberships_sql).select(
        transaction_id,
        "event_time",
        *_feature_input_columns(),
        "number",
        "level",
        "branch",
        "gives",
        "asks",
    )


def _merchant_count_deltas(memberships: DataFrame) -> DataFrame:
    """Return +1/-1 `mark` rows whose running sum is the trailing day's distinct merchant count.

    A payment counts its merchant for one day. To avoid double counting, that interval is trimmed
    to the part not covered by earlier-arriving payments at the same merchant.
    Known payments are identified by their id, and newly arrived ones by their `number`.
    """
    with_merchant = memberships.filter(isnotnull("merchant_id"))
    timeline = Timeline(
        with_merchant,
        measure_skew(
            with_merchant,
            KeyOrdering((*_GROUP_KEYS, "merchant_id"), "at", _CONTRIBUTORS_FIRST_SQL),
        ),
    )
    time = when(col("gives"), timeline.position)
    day_micros = to_micros(DAY)
    needs_previous = col("asks") | (col("level") == _HISTORY)
    neighbours = timeline.with_columns(
        at=timeline.position,
        before=when(needs_previous, timeline.previous(time)),
        after=when(~col("gives"), timeline.min_later(time)),
    )
    intervals = neighbours.groupBy(
        "transaction_id", "number", "user_id", "at", "lot"
    ).agg(
        greatest("at", F.max("before") + day_micros).alias("opens"),
        least(col("at") + day_micros, F.min("after")).alias("closes"),
        expr("collect_list(if(gives, struct(level, branch, gives), NULL)) AS groups"),
    )
    return (
        intervals.filter("opens < closes")
        .select("lot", "user_id", "opens", "closes", inline("groups"))
        .selectExpr(
            "lot", *_GROUP_KEYS, "gives", "stack(2, opens, 1, closes, -1) (at, mark)"
        )
    )
