"""Fraud pattern detectors that return matching payments with supporting evidence for analysts."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    unix_micros,
)

from payrisk.functions.clock import (
    DAY,
    MINUTE,
    MICROSECOND,
    to_micros,
    period_index,
    seconds_between,
)
from payrisk.functions.geo import haversine_km, has_valid_coordinates
from payrisk.functions.money import Number, to_decimal, ensure_amount_usd
from payrisk.operators import rules
from payrisk.operators.accounts import home_countries, with_home_country
from payrisk.operators.features import (
    IDENTITY_COLUMNS,
    USER_TIME,
    device_history,
    distinct_payments,
    detect_user_skew,
    with_history,
)
from payrisk.scale.coverage import compute_block_coverage
from payrisk.scale.ranking import first_per_key
from payrisk.scale.skew import salted_lookup_join, measure_skew
from payrisk.scale.timeline import BEFORE_CURRENT, Timeline


def _filter_by_rule(payments: DataFrame, rule: rules.Rule) -> DataFrame:
    """Return payments that fire `rule`, renaming its single history measure to `evidence`."""
    (measure_name,) = rule.history
    enriched = with_history(payments, rule.history, keep=())
    return enriched.filter(rule.condition).withColumnRenamed(measure_name, "evidence")


def amount_anomalies(
    payments: DataFrame, factor: Number = 3, lookback: timedelta = 7 * DAY
) -> DataFrame:
    """Find payments above `factor` times the user's prior mean, with that mean and its count."""
    return _filter_by_rule(payments, rules.amount_anomaly(factor, lookback)).selectExpr(
        *IDENTITY_COLUMNS,
        "amount_usd",
        "evidence.count AS history_count",
        "double(evidence.total) / evidence.count AS history_avg_usd",
    )


def card_testing_payments(
    payments: DataFrame,
    small_usd: Number = 10,
    large_usd: Number = 500,
    lookback: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Find large payments that closely follow small test payments, with the latest such probe."""
    return _filter_by_rule(
        payments, rules.small_then_large(small_usd, large_usd, lookback)
    ).selectExpr(
        *IDENTITY_COLUMNS,
        "amount_usd",
        "evidence.count AS probe_count",
        "evidence.latest.transaction_id AS probe_transaction_id",
        "evidence.latest.amount_usd AS probe_usd",
    )


def country_jumps(payments: DataFrame, lookback: timedelta = 30 * MINUTE) -> DataFrame:
    """Find payments whose user paid from multiple `countries` in [t - lookback, t].

    Payments are pre-aggregated to one row per user, country and time block. Few blocks
    have more than one country, and only those are joined back.
    """
    block_size = lookback + MICROSECOND
    event_micros = unix_micros("event_time")
    multi_country_blocks = (
        compute_block_coverage(
            payments, ["user_id"], "country_code", event_micros, to_micros(block_size)
        )
        .groupBy("user_id", "block")
        .agg(
            collect_list(struct("country_code", "first_own", "last_before")).alias(
                "seen"
            )
        )
        .filter(size("seen") > 1)
    )
    block = period_index("event_time", block_size).alias("block")
    block_ordering = replace(USER_TIME, keys=("user_id", "block"))
    skew = measure_skew(payments.select(*IDENTITY_COLUMNS, block), block_ordering)
    deduplicated = distinct_payments(
        payments, "user_id", "event_time", "country_code", block
    )
    in_window = F.filter(
        "seen",
        lambda x: (x["first_own"] <= event_micros)
        | (event_micros - x["last_before"] < to_micros(block_size)),
    )
    return (
        salted_lookup_join(deduplicated, multi_country_blocks, skew, "inner")
        .withColumn("countries", sort_array(in_window["country_code"]))
        .filter(size("countries") > 1)
        .select(*IDENTITY_COLUMNS, "country_code", "countries")
    )


def impossible_travel(
    payments: DataFrame, max_speed_kmh: float = 900, min_distance_km: float = 100
) -> DataFrame:
    """Find payments too far from the user's previous geolocated one to reach at `max_speed_kmh`."""
    geolocated = payments.filter(has_valid_coordinates())
    deduplicated = distinct_payments(
        geolocated, "user_id", "event_time", "latitude", "longitude"
    )
    timeline = Timeline(deduplicated, detect_user_skew(geolocated))
    previous = timeline.previous(
        struct("transaction_id", "event_time", "latitude", "longitude")
    )
    distance = haversine_km(
        (previous["latitude"], previous["longitude"]),
        (col("latitude"), col("longitude")),
    )
    consecutive_pairs = timeline.select(
        "transaction_id",
        "user_id",
        previous["transaction_id"].alias("previous_transaction_id"),
        distance.alias("distance_km"),
        seconds_between(previous["event_time"], "event_time").alias("gap_seconds"),
    )
    reachable_km = col("gap_seconds") * max_speed_kmh / 3600
    return consecutive_pairs.filter(
        col("distance_km") > greatest(reachable_km, lit(min_distance_km))
    )


def device_first_use(payments: DataFrame) -> DataFrame:
    """Derive device age and first use for payments with a device, and check the sender's flag."""
    device_payments = payments.filter(isnotnull("device_id"))
    enriched = with_history(
        device_payments, {"device": device_history()}, ["is_first_device_txn"]
    )
    return enriched.selectExpr(
        "transaction_id",
        "user_id",
        "device_id",
        "device.is_first_use AS first_use",
        "device.first_seen",
        "device.age_days AS device_age_days",
        "device.is_first_use != is_first_device_txn AS flag_disagrees",
    )


def high_value_first_uses(payments: DataFrame, min_usd: Number = 200) -> DataFrame:
    """Find payments above `min_usd` that are the earliest for their user and device."""
    device_payments = ensure_amount_usd(payments).filter(isnotnull("device_id"))
    first_uses = first_per_key(
        device_payments, ["user_id", "device_id"], ["event_time", "transaction_id"]
    )
    timeline = Timeline(first_uses, detect_user_skew(device_payments))
    return timeline.select(
        "transaction_id",
        "user_id",
        "device_id",
        "event_time",
        "amount_usd",
        col("is_first_device_txn").alias("sender_flagged"),
        timeline.sum(lit(1), BEFORE_CURRENT).alias("earlier_devices"),
    ).filter(col("amount_usd") > to_decimal(min_usd))


def account_takeovers(
    payments: DataFrame, accounts: DataFrame, min_usd: Number = 500
) -> DataFrame:
    """Find large payments from a new device outside the user's home country."""
    rule = rules.account_takeover(min_usd, home_column="home_country")
    new_device_payments = payments.filter("is_first_device_txn")
    input_cols = [
        "user_id",
        "event_time",
        "country_code",
        "amount_usd",
        "is_first_device_txn",
    ]
    enriched = with_home_country(
        distinct_payments(new_device_payments, *input_cols),
        home_countries(payments, accounts),
        detect_user_skew(new_device_payments),
    )
    evidence_cols = ["country_code", "home_country", "amount_usd"]
    return enriched.filter(rule.condition).select(*IDENTITY_COLUMNS, *evidence_cols)
