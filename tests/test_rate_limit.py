"""Compare velocity limit enforcement with a brute-force reference implementation."""

import random
from collections import defaultdict
from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from payrisk.functions.clock import HOUR, MILLISECOND, MINUTE
from payrisk.operators.admission import RateLimit
from payrisk.operators.rate_limit import find_blocked_payments
from payrisk.plans.detection.queries import velocity_limit_replay
from payrisk.sources.tables import read_table
from tests.compare import collect_rows
from tests.odd_tables import generate_edge_case_payments
from tests.rows import collect_by_id, make_df, make_payment


def brute_force_retry_times(rows, limit=10, span=HOUR):
    """Return the earliest retry time for each blocked payment, keyed by transaction ID."""
    allowed, blocked = defaultdict(list), {}
    distinct = {
        (row["event_time"], row["transaction_id"], row["user_id"]) for row in rows
    }
    for time, txn_id, user_id in sorted(distinct):
        in_window = [
            allowed_time
            for allowed_time in allowed[user_id]
            if allowed_time > time - span
        ]
        if len(in_window) < limit:
            allowed[user_id].append(time)
        else:
            blocked[txn_id] = in_window[0] + span
    return blocked


def test_sample_archive_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = brute_force_retry_times(
        collect_rows(read_table(spark, data_dir, "payments"))
    )
    assert (
        collect_by_id(velocity_limit_replay(spark, data_dir), "retry_at")
        == expected
        != {}
    )


def test_dense_hot_account_matches_brute_force(spark):
    rng = random.Random(8)
    minutes = rng.choices(rng.sample(range(12 * 60), 90), k=60_000)
    offsets = [
        minute * MINUTE + rng.randrange(9000) * MILLISECOND for minute in minutes
    ]
    rows = [make_payment(str(i), offset) for i, offset in enumerate(offsets)]
    assert collect_by_id(
        find_blocked_payments(make_df(spark, rows)), "retry_at"
    ) == brute_force_retry_times(rows)


def test_edge_cases_and_continuously_active_account_match_brute_force(
    spark, either_path
):
    rng = random.Random(3)
    steady = [rng.randrange(5 * 3_600_000) * MILLISECOND for _ in range(900)]
    bursts = [
        hour * HOUR + rng.randrange(2000) * MILLISECOND for hour in list(range(5)) * 60
    ]
    offsets = steady + bursts + [90 * MINUTE] * 40
    rows = generate_edge_case_payments(rng) + [
        make_payment(f"n{n}", t, user_id="busy") for n, t in enumerate(offsets)
    ]
    assert collect_by_id(
        find_blocked_payments(make_df(spark, rows), 3), "retry_at"
    ) == brute_force_retry_times(rows, 3)


def get_allowed_times(times, limit, span):
    rows = [
        {"event_time": t, "transaction_id": n, "user_id": "u"}
        for n, t in enumerate(times)
    ]
    blocked = brute_force_retry_times(rows, limit, span)
    return sorted(time for i, time in enumerate(times) if i not in blocked)


def open_cells(times, width, limit, span):
    groups = [
        (cell, list(cell_times))
        for cell, cell_times in groupby(sorted(times), lambda time: time // width)
    ]
    cells = [
        {
            "user_id": "u",
            "cell": cell,
            "first": cell_times[0],
            "last": cell_times[-1],
            "rows": len(cell_times),
        }
        for cell, cell_times in reversed(groups)
    ]
    return set(
        RateLimit(limit, span)
        .open_cells(pa.Table.from_pylist(cells))["cell"]
        .to_pylist()
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    times=st.lists(st.integers(0, 300), min_size=1, max_size=250),
    width=st.integers(1, 20),
    limit=st.integers(1, 4),
)
def test_pruning_never_drops_allowed_payments(times, width, limit):
    required_cells = {time // width for time in get_allowed_times(times, limit, 40)}
    assert required_cells <= open_cells(times, width, limit, 40)


def test_pruning_drops_most_cells_in_dense_burst():
    times = random.Random(1).choices(range(2_000_000), k=200_000)
    assert len(open_cells(times, 100, 10, 100_000)) < 0.1 * 20_000


@settings(max_examples=600, deadline=None, database=None)
@given(
    draw=st.randoms(use_true_random=True),
    size=st.integers(1, 250),
    width=st.integers(1, 150),
    limit=st.integers(1, 5),
)
def test_summaries_carry_window_state_into_each_partition(draw, size, width, limit):
    times = sorted(draw.choices(range(-100, 300), k=size))
    partitions = {
        part: list(part_times)
        for part, part_times in groupby(times, lambda time: time // width)
    }
    rate_limit = RateLimit(limit, 40)
    summaries = [
        rate_limit.fresh_starts(
            pa.Table.from_pylist(
                [{"user_id": "u", "part": part, "at": time} for time in part_times]
            )
        )
        for part, part_times in partitions.items()
    ]
    initial_states = rate_limit.carried_in(pa.concat_tables(summaries)).to_pylist()
    assert [row["part"] for row in initial_states] == list(partitions)
    allowed = get_allowed_times(times, limit, 40)
    for row in initial_states:
        start_time = partitions[row["part"]][0]
        expected = [time for time in allowed if start_time - 40 < time < start_time]
        assert [time for time in row["at"] if start_time - 40 < time] == expected


def test_state_persists_across_arrow_batches_but_resets_per_partition():
    columns = {
        "user_id": list("aaaaab"),
        "part": [0, 0, 0, 0, 1, 1],
        "at": [0, 1, 2, 9, 9, 4],
    }
    table = pa.table(columns)
    batches = RateLimit(limit=2, span=9).allowed(iter(table.to_batches(2)))
    assert pa.Table.from_batches(batches)["at"].to_pylist() == [0, 1, 9, 9, 4]
