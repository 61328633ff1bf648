"""Test sketch-based estimates against exact results."""

from collections import Counter, defaultdict

import pytest

from payrisk.functions.money import with_amount_usd
from payrisk.operators import sketches
from payrisk.operators.sketches import HOT_KEY_COLUMNS
from payrisk.plans.reports import queries
from payrisk.sources.tables import read_table
from tests.compare import collect_rows


@pytest.fixture(scope="module", params=["large", "odd"])
def tables(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def deliveries(spark, tables):
    return collect_rows(with_amount_usd(read_table(spark, tables, "payments")))


def assert_within_rank_error(actual, groups, quantiles):
    assert len(actual) == len(groups)
    for row in actual:
        first_key, second_key, row_count, *estimates = row.values()
        values = groups[first_key, second_key]
        assert row_count == len(values)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            assert estimate in values
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.002) * row_count
            )
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.002) * row_count
            )


def test_latency_percentiles(spark, tables):
    groups = defaultdict(list)
    for row in collect_rows(read_table(spark, tables, "scored_transactions")):
        if (latency := row["processing_latency_ms"]) is not None:
            groups[row["transaction_time"].date(), row["payment_rail"]].append(latency)
    actual = collect_rows(queries.approx_latency_percentiles(spark, tables))
    assert_within_rank_error(actual, groups, [0.5, 0.99])


def test_amount_cutoffs(spark, tables, deliveries):
    groups = defaultdict(list)
    for row in {row["transaction_id"]: row for row in deliveries}.values():
        groups[row["payment_rail"], row["transaction_type"]].append(row["amount_usd"])
    actual = collect_rows(queries.approx_amount_cutoffs(spark, tables))
    assert_within_rank_error(actual, groups, [0.9, 0.99])


def test_rolling_distinct_counts(spark, tables, deliveries):
    daily_ids = defaultdict(set)
    for row in deliveries:
        for column in HOT_KEY_COLUMNS:
            daily_ids[row["event_time"].toordinal(), row["country_code"], column].add(
                row[column]
            )
    actual = collect_rows(queries.approx_rolling_reach(spark, tables))
    assert len(actual) * len(HOT_KEY_COLUMNS) == len(daily_ids)
    within_tolerance = []
    for row in actual:
        for column in HOT_KEY_COLUMNS:
            days = (row["event_date"].toordinal() - days_ago for days_ago in range(30))
            exact = len(
                set().union(*(daily_ids[d, row["country_code"], column] for d in days))
                - {None}
            )
            error = abs(row[column.replace("_id", "s_30d")] - exact)
            assert error <= (max(0.15 * exact, 3) if exact else 0)
            within_tolerance.append(error <= max(0.05 * exact, 1))
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    row_count = 1_500_000
    df = spark.range(row_count, numPartitions=12).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 1000 < 8 THEN 'too few'"
        " ELSE string(id) END AS user_id",
        f"int(id * 7919 % {row_count}) AS processing_latency_ms",
        "timestamp_seconds(0) AS transaction_time",
        "'CARD' AS payment_rail",
    )
    (hot_key,) = sketches.approx_hot_keys(df, kinds=["user_id"]).collect()
    assert hot_key.key_value == "one percent"
    assert hot_key.estimated_rows == pytest.approx(
        0.01 * row_count, abs=0.002 * row_count
    )
    (actual,) = sketches.approx_latency_percentiles(df).collect()
    assert [actual.p50_ms / row_count, actual.p99_ms / row_count] == pytest.approx(
        [0.5, 0.99], abs=0.002
    )


def test_hot_keys(spark, tables, deliveries):
    total_rows = len(deliveries)
    exact_counts = Counter(
        (c, row[c]) for row in deliveries for c in HOT_KEY_COLUMNS if row[c] is not None
    )
    estimates = {
        (column, key): n
        for column, key, n in queries.approx_hot_keys(spark, tables).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total_rows
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.008 * total_rows
        assert abs(estimate - exact_counts[key]) <= 0.002 * total_rows
