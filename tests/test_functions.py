"""Tests for money, time and distance expressions."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from payrisk.functions import clock
from payrisk.functions.geo import haversine_km
from payrisk.functions.money import UNITS_PER_USD, rounded_mean, with_amount_usd
from payrisk.scale.percentiles import exact_percentiles
from payrisk.schemas import MONEY
from tests.compare import collect_rows
from tests.rows import collect_by_id, make_df, make_payment

ANY_CENTS = st.integers(1 - 10**18, 10**18 - 1) | st.integers(-50_000, 50_000)


def round_to_cents(dollars):
    """Round a fraction to cents, with halves away from zero."""
    cents = int(abs(dollars) * 100 + Fraction(1, 2))
    return Decimal(-cents if dollars < 0 else cents).scaleb(-2)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(ANY_CENTS, st.sampled_from([*UNITS_PER_USD, "usd", None])),
        min_size=40,
    )
)
def test_usd_conversion_matches_exact_fractions(spark, cases):
    rows = [
        make_payment(str(i), amount=Decimal(cents).scaleb(-2), currency=currency)
        for i, (cents, currency) in enumerate(cases)
    ]
    assert collect_by_id(with_amount_usd(make_df(spark, rows)), "amount_usd") == {
        str(i): round_to_cents(
            Fraction(cents, 100) / Fraction(UNITS_PER_USD.get(currency, 1))
        )
        for i, (cents, currency) in enumerate(cases)
    }


def test_usd_conversion_avoids_floating_point_error(spark):
    cases = {
        "even": ("675", "SGD"),
        "half": ("0.28", "PHP"),
        "refund": ("-0.28", "PHP"),
    }
    rows = [
        make_payment(name, amount=amount, currency=code)
        for name, (amount, code) in cases.items()
    ]
    converted = collect_by_id(with_amount_usd(make_df(spark, rows)), "amount_usd")
    assert converted == {
        "even": 500,
        "half": Decimal("0.01"),
        "refund": Decimal("-0.01"),
    }


def test_exchange_rates_are_configurable(spark):
    payments = make_df(spark, [make_payment("a", amount="9", currency="EUR")])
    assert collect_by_id(with_amount_usd(payments, {"EUR": 0.9}), "amount_usd") == {
        "a": 10
    }
    with pytest.raises(ValueError, match="positive"):
        with_amount_usd(payments, {"EUR": 0})


def test_mean_avoids_double_rounding(spark):
    cases = [("0.01", 2), ("-0.01", 2), ("49999999999.99", 10**13), ("10", 3), ("5", 0)]
    totals = spark.createDataFrame(
        [(Decimal(total), count) for total, count in cases],
        "total decimal(28,2), n bigint",
    )
    means = totals.select(rounded_mean(col("total"), col("n"), MONEY)).collect()
    assert [str(row[0]) for row in means] == ["0.01", "-0.01", "0.00", "3.33", "None"]


def test_hours_and_dates_use_utc_before_epoch(spark):
    timestamp = clock.instant(datetime(1969, 12, 31, 23, 59, 59, 999999))
    parts = spark.range(1).select(
        clock.period_start(timestamp).alias("hour"),
        clock.utc_date(timestamp).alias("date"),
        clock.utc_hour_of_day(timestamp).alias("of_day"),
    )
    expected = {
        "hour": clock.utc("1969-12-31 23:00"),
        "date": date(1969, 12, 31),
        "of_day": 23,
    }
    assert collect_rows(parts) == [expected]


def test_antipodal_distance_is_half_earth_circumference(spark):
    distance = haversine_km((lit(13.5), lit(100.5)), (lit(-13.5), lit(-79.5)))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(20015.087)


def test_percentiles_interpolate_and_skip_nulls(spark, either_path):
    rows = [("a", value) for value in (10, 20, 30, 100, None)] + [
        ("b", None),
        (None, -4),
    ]
    latencies = spark.createDataFrame(rows, "name string, ms int")
    result_df = exact_percentiles(
        latencies, ["name"], "ms", {"low": 0, "mid": 0.5, "p99": 0.99}
    )
    assert set(map(tuple, result_df.collect())) == {
        ("a", 10, 25, 97.9),
        ("b", None, None, None),
        (None, -4, -4, -4),
    }
