"""Tests for graph operators on long chains and high-degree hubs."""

import random

from payrisk.functions.clock import DAY, HOUR, MICROSECOND
from payrisk.operators.network import trace_stolen_funds
from payrisk.scale.components import connected_components
from payrisk.schemas import FRAUD_LABEL_SCHEMA
from tests.rows import collect_by_id, make_df, make_payment


def test_connected_components_on_chain_hub_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2500, spoke) for spoke in range(2000, 3000)),
        *((rng.randrange(400), rng.randrange(400)) for _ in range(220)),
    ]
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(spark.createDataFrame(edges, "one int, other int"))
    assert collect_by_id(result_df, "component", "node") == {
        node: min(members) for node, members in components.items()
    }


def test_traces_funds_through_long_chain_until_max_gap_exceeded(spark):
    def make_transfer(hop, offset):
        return make_payment(
            f"t{hop}", offset, user_id=f"u{hop}", recipient_id=f"u{hop + 1}"
        )

    rows = [make_transfer(hop, hop * DAY) for hop in range(13)] + [
        make_transfer(13, 13 * DAY + MICROSECOND)
    ]
    rows.append(
        make_payment("too early", -HOUR, user_id="u1", recipient_id="elsewhere")
    )
    labels = make_df(spark, [{"transaction_id": "t0"}], FRAUD_LABEL_SCHEMA)
    traced = trace_stolen_funds(make_df(spark, rows), labels)
    assert collect_by_id(traced, "hops") == {f"t{hop}": hop for hop in range(13)}
