"""Weighted fraud rules.

A rule is a row-level condition. It declares the historical measures it needs and the caller
supplies them, so the same rule works in batch and streaming. Thresholds are in US dollars.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, try_divide, when

from payrisk.functions.clock import DAY, HOUR, MINUTE, to_micros
from payrisk.functions.money import Number, to_decimal
from payrisk.functions.records import is_cross_border
from payrisk.operators import features
from payrisk.operators.features import WEIGHT_COLUMN, Measure, Measures
from payrisk.scale.timeline import Timeline, trailing
from payrisk.schemas import MAX_STRING_LENGTHS


@dataclass(frozen=True, eq=False)
class Rule:
    """A named condition and the weight it adds to a payment's score.

    A condition that evaluates to null doesn't fire. `details` become the JSON context in the
    trigger log. `history` lists the measures whose columns the condition or details read.
    """

    name: str
    condition: Column
    weight: Number
    version: str = "1"
    details: Mapping[str, Column] = field(default_factory=dict)
    history: Measures = field(default_factory=dict)

    def __post_init__(self):
        if not 0 < len(self.name) <= MAX_STRING_LENGTHS["rule_name"]:
            raise ValueError(f"The rule name {self.name!r} doesn't fit the trigger log")
        if len(self.version) > MAX_STRING_LENGTHS["rule_version"]:
            raise ValueError(
                f"The rule version {self.version!r} doesn't fit the trigger log"
            )
        if to_decimal(self.weight) < 0:
            raise ValueError(
                f"{self.name} has a negative weight, but no rule may lower a score"
            )


def custom_rule(
    name: str,
    condition: Column | str,
    weight: Number,
    version: str = "1",
    details: Mapping[str, Column | str] | None = None,
    history: Measures | None = None,
) -> Rule:
    """Create a user-defined rule. The condition and details may be columns or SQL expressions."""

    def to_column(value: Column | str) -> Column:
        return expr(value) if isinstance(value, str) else value

    detail_columns = {key: to_column(value) for key, value in (details or {}).items()}
    return Rule(
        name, to_column(condition), weight, version, detail_columns, history or {}
    )


def get_required_measures(rules: Sequence[Rule]) -> Measures:
    """Return all the measures that `rules` depend on."""
    return {name: measure for rule in rules for name, measure in rule.history.items()}


def _build_threshold_details(
    observed: Column, threshold: Column | Number
) -> dict[str, Column]:
    threshold_column = (
        threshold if isinstance(threshold, Column) else lit(to_decimal(threshold))
    )
    return {"observed": observed, "threshold": threshold_column}


def _format_duration(duration: timedelta) -> str:
    for unit, suffix in ((DAY, "d"), (HOUR, "h"), (MINUTE, "m")):
        if not duration % unit:
            return f"{duration // unit}{suffix}"
    return f"{to_micros(duration)}us"


def new_device_high_value(
    min_usd: Number = 200, weight: Number = "0.3", from_history: bool = False
) -> Rule:
    """Flag payments over `min_usd` on a device's first use.

    First use is read from the sender's flag, or derived from history if `from_history` is set.
    """
    usd = col("amount_usd")
    flag_column = "first_device_use" if from_history else "is_first_device_txn"
    return Rule(
        "NEW_DEVICE_HIGH_VALUE",
        col(flag_column) & (usd > to_decimal(min_usd)),
        weight,
        details=_build_threshold_details(usd, min_usd),
        history=features.features(flag_column) if from_history else {},
    )


def new_account_high_value(
    max_age: int = 7, min_usd: Number = 100, weight: Number = "0.2"
) -> Rule:
    """Flag payments over `min_usd` from an account less than `max_age` days old."""
    usd = col("amount_usd")
    age = col("account_age_days")
    return Rule(
        "NEW_ACCOUNT_HIGH_VALUE",
        (age < max_age) & (usd > to_decimal(min_usd)),
        weight,
        details={**_build_threshold_details(usd, min_usd), "account_age_days": age},
    )


def cross_border(weight: Number = "0.1") -> Rule:
    """Flag payments to a recipient in another country."""
    route = {"from": col("country_code"), "to": col("recipient_country")}
    return Rule("CROSS_BORDER", is_cross_border(), weight, details=route)


def sliding_velocity(
    limit: int = 10, lookback: timedelta = HOUR, weight: Number = "0.4"
) -> Rule:
    """Flag payments when the user has made more than `limit` within the trailing `lookback`."""
    measure_name = f"txn_count_{_format_duration(lookback)}"
    return Rule(
        f"VELOCITY_{_format_duration(lookback).upper()}",
        col(measure_name) > limit,
        weight,
        details=_build_threshold_details(col(measure_name), limit),
        history={measure_name: features.txn_count(lookback)},
    )


def amount_anomaly(
    factor: Number = 3, lookback: timedelta = 7 * DAY, weight: Number = "0.3"
) -> Rule:
    """Flag payments over `factor` times the mean of the user's earlier ones within `lookback`.

    The condition multiplies instead of dividing, so it is exact and never fires on empty history.
    """
    measure_name = f"earlier_spending_{_format_duration(lookback)}"
    usd = col("amount_usd")
    count = col(measure_name)["count"]
    scaled_total = col(measure_name)["total"] * to_decimal(factor)
    return Rule(
        "AMOUNT_ANOMALY",
        usd * count > scaled_total,
        weight,
        details=_build_threshold_details(
            usd, F.round(try_divide(scaled_total, count), 2)
        ),
        history={measure_name: features.prior_spending(lookback)},
    )


def geo_impossible(lookback: timedelta = 30 * MINUTE, weight: Number = "0.5") -> Rule:
    """Flag a user paying from multiple countries within `lookback`, both bounds inclusive."""
    measure_name = f"unique_countries_{_format_duration(lookback)}"
    return Rule(
        "GEO_IMPOSSIBLE",
        col(measure_name) > 1,
        weight,
        details=_build_threshold_details(col(measure_name), 1),
        history={
            measure_name: features.distinct_count(
                "country_code", lookback, with_start=True
            )
        },
    )


def small_then_large(
    small_usd: Number = 10,
    large_usd: Number = 500,
    lookback: timedelta = 5 * MINUTE,
    weight: Number = "0.4",
) -> Rule:
    """Flag payments over `large_usd` strictly after a probe under `small_usd` within `lookback`."""
    measure_name = f"probes_under_{small_usd}_{_format_duration(lookback)}".replace(
        ".", "_"
    )
    usd = col("amount_usd")
    frame = trailing(lookback, with_start=True, with_end=False)

    def summarise_probes(history: Timeline) -> Column:
        is_probe = usd < to_decimal(small_usd)
        count = history.sum(when(is_probe, col(WEIGHT_COLUMN)), frame)
        latest = history.latest(
            when(is_probe, struct("transaction_id", "amount_usd")), frame
        )
        return struct(count.alias("count"), latest.alias("latest"))

    return Rule(
        "SMALL_THEN_LARGE",
        (usd > to_decimal(large_usd)) & (col(measure_name)["count"] > 0),
        weight,
        details={
            **_build_threshold_details(usd, large_usd),
            "probe": col(measure_name)["latest"],
        },
        history={measure_name: Measure(summarise_probes, ("amount_usd",), lookback)},
    )


def account_takeover(
    min_usd: Number = 500, weight: Number = "0.5", home_column: str | None = None
) -> Rule:
    """Flag payments of at least `min_usd` from a new device outside the user's home country.

    The home country is read from `home_column` if given, otherwise from the user's first payment.
    """
    usd = col("amount_usd")
    country = col("country_code")
    home_country = col(home_column or "first_country")
    return Rule(
        "ACCOUNT_TAKEOVER",
        col("is_first_device_txn")
        & (usd >= to_decimal(min_usd))
        & (country != home_country),
        weight,
        details={
            **_build_threshold_details(usd, min_usd),
            "country": country,
            "home_country": home_country,
        },
        history={} if home_column else {"first_country": features.first_country()},
    )


def base_rules() -> list[Rule]:
    """Return the three default scoring rules, which need no history."""
    return [new_device_high_value(), new_account_high_value(), cross_border()]


def pattern_rules(home_column: str | None = None) -> list[Rule]:
    """Return the four rules that compare a payment with the user's history."""
    takeover = account_takeover(home_column=home_column)
    return [amount_anomaly(), geo_impossible(), small_then_large(), takeover]


def all_rules(home_column: str | None = None) -> list[Rule]:
    """Return every built-in rule with its default threshold and weight."""
    return [*base_rules(), sliding_velocity(), *pattern_rules(home_column)]
