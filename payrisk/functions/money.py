"""Exact decimal arithmetic on monetary amounts and ratios."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    create_map,
    lit,
    nullif,
    try_element_at,
    when,
)
from pyspark.sql.types import DecimalType

from payrisk.schemas import MONEY, MONEY_TOTAL

Number = int | float | str | Decimal
Rates = Mapping[str, Number]

# Exchange rates, in currency units per US dollar.
UNITS_PER_USD: Rates = {
    "THB": "35",
    "IDR": "15000",
    "PHP": "56",
    "SGD": "1.35",
    "USD": "1",
    "KHR": "4100",
    "MYR": "4.5",
    "VND": "24000",
}


def to_decimal(number: Number) -> Decimal:
    """Convert `number` to a Decimal via its string form, so that 0.1 + 0.2 equals 0.3."""
    return Decimal(str(number))


def units_per_usd(currency: Column | str, rates: Rates = UNITS_PER_USD) -> Column:
    """Return the exchange rate for `currency`, or null if it is not in `rates`."""
    if not rates or any(to_decimal(rate) <= 0 for rate in rates.values()):
        raise ValueError("Give at least one exchange rate, and only positive ones")
    entries = [
        lit(value) for code, rate in rates.items() for value in (code, to_decimal(rate))
    ]
    return try_element_at(create_map(*entries), currency)


def amount_usd(rates: Rates = UNITS_PER_USD) -> Column:
    """Convert `amount` to USD, rounded to cents. Unknown currencies are treated as USD."""
    rate = coalesce(units_per_usd("currency", rates), lit(1))
    return (col("amount") / rate).cast(MONEY)


def with_amount_usd(payments: DataFrame, rates: Rates = UNITS_PER_USD) -> DataFrame:
    """Add `amount_usd`. All rule thresholds and amount features are in USD."""
    return payments.withColumn("amount_usd", amount_usd(rates))


def ensure_amount_usd(payments: DataFrame) -> DataFrame:
    """Add `amount_usd` at the default rates unless the column already exists."""
    return payments if "amount_usd" in payments.columns else with_amount_usd(payments)


def money_sum(amount: Column | str) -> Column:
    """Sum `amount` as an aggregate, returning 0 if there are no values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def rounded_mean(total: Column, count: Column, result_type: DecimalType) -> Column:
    """Return `total / count` rounded once, half away from zero, or null if `count` is 0.

    Dividing high-precision decimals would round twice, as Spark first reduces the quotient's scale.
    """
    scaled_total = total.cast(DecimalType(28, 2)) * 10**result_type.scale
    bias = when(total < 0, -count).otherwise(count)
    quotient = call_function("div", scaled_total * 2 + bias, nullif(count * 2, lit(0)))
    return (quotient * lit(Decimal(1).scaleb(-result_type.scale))).cast(result_type)
