"""Inject labelled synthetic attacks into a real payment archive to backtest a rule set.

Every random choice is a hash of the seed and the anchor payment's id, so the output is
deterministic for a given seed regardless of row order, partitioning or task retries.
"""

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from payrisk.functions.clock import SECOND, to_micros
from payrisk.functions.money import Number, to_decimal, units_per_usd
from payrisk.operators.accounts import with_home_country
from payrisk.operators.evaluation import backtest
from payrisk.operators.features import features, detect_user_skew, with_history
from payrisk.operators.rules import Rule, all_rules
from payrisk.operators.scoring import score_archive
from payrisk.schemas import ARCHIVED_PAYMENT_SCHEMA, FRAUD_LABEL_SCHEMA, MONEY
from payrisk.session import cut_lineage

# The fraction of incidents assigned to each attack scenario.
SCENARIO_SHARES = {
    "velocity_burst": 0.25,
    "amount_anomaly": 0.20,
    "geo_impossible": 0.15,
    "small_large": 0.15,
    "new_device_high": 0.15,
    "account_takeover": 0.10,
}

# Countries used for synthetic foreign payments.
DISTANT_COUNTRIES = ("AE", "AU", "GB", "HK", "JP", "US")

_MAX_AMOUNT_USD = 9.9e15


class _SeededSampler:
    """Generates a deterministic pseudorandom value per anchor payment and salt."""

    def __init__(self, seed: int):
        self._seed = lit(seed).cast("long")

    def bits(self, salt: str) -> Column:
        return xxhash64(self._seed, lit(salt), "anchor_transaction_id")

    def fraction(self, salt: str) -> Column:
        return shiftrightunsigned(self.bits(salt), 11) / 2**53

    def whole(self, salt: str, low: int, high: int) -> Column:
        return (pmod(self.bits(salt), lit(high - low + 1)) + low).cast("int")

    def dollars(self, salt: str, low: Number, high: Number) -> Column:
        cents = self.whole(
            salt, int(to_decimal(low) * 100), int(to_decimal(high) * 100)
        )
        return cents * Decimal("0.01")

    def name(self, salt: Column) -> Column:
        digest = sha2(concat_ws("/", self._seed, salt, "anchor_transaction_id"), 224)
        return concat(lit("planted-"), digest)

    def country_besides(self, country: Column) -> Column:
        choices = array_except(lit(list(DISTANT_COUNTRIES)), array(country))
        return get(choices, pmod(self.bits("country"), size(choices)).cast("int"))


def _attack_step(
    amount_usd: Column,
    delay_seconds: Column | int = 0,
    country: Column | None = None,
    new_device: bool = False,
) -> Column:
    """Build the struct for one attack payment, made `delay_seconds` after its anchor."""
    return struct(
        amount_usd.cast(MONEY).alias("usd"),
        lit(delay_seconds).alias("after"),
        (col("country_code") if country is None else country).alias("country"),
        lit(new_device).alias("new_device"),
    )


def _scenario_steps(sampler: _SeededSampler) -> dict[str, Column]:
    """Map each scenario to the array of attack steps it generates for an anchor."""
    burst_indices = sequence(lit(0), sampler.whole("burst size", 12, 20) - 1)
    gap_seconds = sampler.whole("burst pace", 30, 180)
    inflated_usd = col("txn_amount_avg_7d") * (4 + 6 * sampler.fraction("factor"))
    anchor_country = coalesce("country_code", "home_country", lit(DISTANT_COUNTRIES[0]))
    home_country = coalesce("home_country", anchor_country)
    typical_usd = sampler.dollars("everyday", 10, 60)
    large_usd = sampler.dollars("large", "500.01", 2000)
    return {
        "velocity_burst": transform(
            burst_indices, lambda i: _attack_step(typical_usd, i * gap_seconds)
        ),
        "amount_anomaly": array(
            _attack_step(
                greatest(
                    least(inflated_usd, lit(_MAX_AMOUNT_USD)), lit(-_MAX_AMOUNT_USD)
                )
            )
        ),
        "geo_impossible": array(
            _attack_step(typical_usd, country=anchor_country),
            _attack_step(
                typical_usd,
                sampler.whole("trip", 5, 25) * 60,
                sampler.country_besides(anchor_country),
            ),
        ),
        "small_large": array(
            _attack_step(sampler.dollars("probe", 1, "9.99")),
            _attack_step(large_usd, sampler.whole("wait", 60, 240)),
        ),
        "new_device_high": array(
            _attack_step(sampler.dollars("high", 250, 1000), new_device=True)
        ),
        "account_takeover": array(
            _attack_step(
                large_usd,
                country=sampler.country_besides(home_country),
                new_device=True,
            )
        ),
    }


def generate_attack_payments(
    payments: DataFrame, accounts: DataFrame, rate: float = 0.02, seed: int = 0
) -> DataFrame:
    """The planted payments alone, with `scenario`, `incident_id` and `anchor_transaction_id`.

    Each distinct payment anchors an incident with chance `rate`. The incident starts at the
    anchor's time, and its payments copy whatever their scenario doesn't change.
    """
    sampler = _SeededSampler(seed)
    skew = detect_user_skew(payments)
    anchors = (
        with_history(payments, features("txn_amount_avg_7d"), skew=skew)
        .withColumn("anchor_transaction_id", col("transaction_id"))
        .filter(sampler.fraction("anchor") < rate)
    )
    bounds = list(accumulate(SCENARIO_SHARES.values()))[:-1]
    scenario_index = size(
        F.filter(lit(bounds), lambda bound: bound <= sampler.fraction("scenario"))
    )
    steps = array(*map(_scenario_steps(sampler).get, SCENARIO_SHARES))
    exploded = with_home_country(anchors, accounts, skew).select(
        "*",
        get(lit(list(SCENARIO_SHARES)), scenario_index).alias("scenario"),
        sampler.bits("incident").alias("incident_id"),
        posexplode(get(steps, scenario_index)).alias("n", "step"),
    )
    return exploded.withColumns(_attack_column_overrides(sampler)).select(
        *ARCHIVED_PAYMENT_SCHEMA.names,
        "scenario",
        "incident_id",
        "anchor_transaction_id"
    )


def _attack_column_overrides(sampler: _SeededSampler) -> dict[str, Column]:
    """Return the columns that override the anchor's values for step `n` of an attack."""
    step = col("step")
    delay_micros = step["after"].cast("long") * to_micros(SECOND)
    event_time = timestamp_micros(unix_micros("event_time") + delay_micros)
    # Fall back to USD if the anchor's currency is unknown or the converted amount overflows.
    local_amount = (step["usd"] * units_per_usd("currency")).try_cast(MONEY)
    new_device_id = when(step["new_device"], sampler.name(lit("device")))
    return {
        "transaction_id": sampler.name(col("n")),
        "amount": coalesce(local_amount, step["usd"]),
        "currency": when(local_amount.isNotNull(), col("currency")).otherwise("USD"),
        "country_code": step["country"],
        "device_id": coalesce(new_device_id, "device_id"),
        "is_first_device_txn": step["new_device"],
        "txn_time": event_time,
        "event_time": event_time,
        "sent_at": event_time,
    }


def inject_scenarios(
    payments: DataFrame, accounts: DataFrame, rate: float = 0.02, seed: int = 0
) -> DataFrame:
    """Union the original archive (null labels) with the labelled `generate_attack_payments` rows."""
    attacks = cut_lineage(generate_attack_payments(payments, accounts, rate, seed))
    return payments.unionByName(attacks, allowMissingColumns=True)


def backtest_injected_attacks(
    payments: DataFrame,
    accounts: DataFrame,
    rules: Sequence[Rule] | None = None,
    rate: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Inject attacks, rescore the archive, and report what `rules` detect (default: all rules).

    The row with a null scenario gives the flag rate on the original payments.
    """
    with_attacks = inject_scenarios(payments, accounts, rate, seed)
    labels = with_attacks.filter(isnotnull("scenario")).select(
        *FRAUD_LABEL_SCHEMA.names
    )
    archive = with_attacks.select(*payments.columns)
    if rules is None:
        scored = score_archive(
            archive, all_rules("home_country"), keep=(), accounts=accounts
        )
    else:
        scored = score_archive(archive, rules, accounts=accounts)
    return backtest(scored, labels)
