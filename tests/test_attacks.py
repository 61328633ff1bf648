"""Injected attacks match their scenario's pattern, are deterministic, and trigger the rules."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from payrisk.functions.clock import DAY
from payrisk.functions.money import with_amount_usd
from payrisk.operators.attacks import (
    SCENARIO_SHARES,
    generate_attack_payments,
    inject_scenarios,
)
from payrisk.plans.backtests.queries import planted_attack_backtest
from payrisk.sources.tables import read_tables
from tests.compare import assert_same_rows, collect_rows
from tests.rows import collect_by_id


def assert_attack_pattern(scenario, steps, anchor, user_payments, home_country):
    offsets = [
        (step["event_time"] - anchor["event_time"]).total_seconds() for step in steps
    ]
    amounts = [step["amount_usd"] for step in steps]
    assert offsets[0] == 0
    assert {step["user_id"] for step in steps} == {anchor["user_id"]}
    if scenario == "velocity_burst":
        assert 12 <= len(steps) <= 20
        assert all(30 * n <= offset <= 180 * n for n, offset in enumerate(offsets))
    elif scenario == "amount_anomaly":
        now = anchor["event_time"]
        amounts_7d = [
            p["amount_usd"]
            for p in user_payments
            if now - 7 * DAY < p["event_time"] <= now
        ]
        low, high = sorted(
            factor * sum(amounts_7d) / len(amounts_7d) for factor in (4, 10)
        )
        (amount,) = amounts
        overflows_decimal = high >= 10**16
        assert overflows_decimal or low - Decimal("0.01") <= amount <= high + Decimal(
            "0.01"
        )
    elif scenario == "geo_impossible":
        assert len({step["country_code"] for step in steps} - {None}) == len(steps) == 2
        assert 300 <= offsets[1] <= 1500
    elif scenario == "small_large":
        small, large = amounts
        assert 1 <= small <= 10 and 500 <= large <= 2000 and 60 <= offsets[1] <= 240
    else:
        (step,) = steps
        assert step["is_first_device_txn"]
        assert step["device_id"] not in {
            None,
            *(row["device_id"] for row in user_payments),
        }
        if scenario == "new_device_high":
            assert 250 <= step["amount_usd"] <= 1000
        else:
            assert 500 <= step["amount_usd"] <= 2000 and step["country_code"] not in (
                home_country,
                None,
            )


@pytest.mark.parametrize(("tables", "rate"), [("sample", 0.02), ("odd", 1.0)])
def test_incidents_match_scenario_patterns_and_shares(
    spark, data_root, odd_dir, tables, rate
):
    data_dir = odd_dir if tables == "odd" else f"{data_root}/sf0.01"
    payments, accounts = read_tables(spark, data_dir, "payments", "user_accounts")
    combined_df = inject_scenarios(payments, accounts, rate)
    original_df = combined_df.filter("scenario IS NULL").select(*payments.columns)
    assert_same_rows(collect_rows(original_df), collect_rows(payments))

    originals = {
        row["transaction_id"]: row for row in collect_rows(with_amount_usd(payments))
    }
    injected = collect_rows(
        with_amount_usd(combined_df).filter("scenario IS NOT NULL").sort("event_time")
    )
    assert len({row["transaction_id"] for row in injected} - set(originals)) == len(
        injected
    )
    incidents = defaultdict(list)
    home_countries = collect_by_id(accounts, "home_country", "user_id")
    for row in injected:
        incidents[row["anchor_transaction_id"], row["scenario"]].append(row)
    for (anchor_id, scenario), steps in incidents.items():
        anchor = originals[anchor_id]
        user_payments = [
            row for row in originals.values() if row["user_id"] == anchor["user_id"]
        ]
        assert_attack_pattern(
            scenario,
            steps,
            anchor,
            user_payments,
            home_countries.get(anchor["user_id"]),
        )

    counts = Counter(scenario for _, scenario in incidents)
    for scenario, share in SCENARIO_SHARES.items():
        expected = len(originals) * rate * share
        assert abs(counts[scenario] - expected) <= 4 * expected**0.5


def test_attacks_depend_on_seed_but_not_partitioning(spark, odd_dir):
    payments, accounts = read_tables(spark, odd_dir, "payments", "user_accounts")
    baseline, repartitioned, reseeded = (
        collect_rows(generate_attack_payments(df, accounts, 0.2, seed))
        for df, seed in ((payments, 1), (payments.repartition(7), 1), (payments, 2))
    )
    assert_same_rows(repartitioned, baseline)
    anchor_ids = [
        {row["anchor_transaction_id"] for row in rows} for rows in (baseline, reseeded)
    ]
    assert anchor_ids[0] != anchor_ids[1]


def test_detection_rate_exceeds_80_percent_for_every_scenario(spark, data_root):
    rates = collect_by_id(
        planted_attack_backtest(spark, f"{data_root}/sf0.01"), "flag_rate", "scenario"
    )
    assert rates.pop(None) < 0.3
    assert set(rates) == set(SCENARIO_SHARES)
    assert min(rates.values()) > 0.8, rates
