"""Account graph analysis: shared devices, transfer chains and risk propagation."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    xxhash64,
)

from payrisk.functions.clock import DAY, period_index
from payrisk.operators.accounts import reported_fraud_ids, with_fraud_label
from payrisk.operators.features import (
    IDENTITY_COLUMNS,
    distinct_payments,
    detect_user_skew,
)
from payrisk.scale.components import connected_components
from payrisk.scale.skew import (
    KeyOrdering,
    SkewProfile,
    salted_lookup_join,
    measure_skew,
    with_key_aggregates,
)
from payrisk.scale.timeline import Timeline, trailing
from payrisk.session import cut_lineage

PERSONAL_DEVICE_TYPES = ("MOBILE_APP", "WEB")

# Iterative jobs truncate their lineage after this many iterations to keep query plans small.
_CHECKPOINT_INTERVAL = 10

# Broadcast frontiers of up to this many transfers, at two 8-byte hashes per transfer.
_MAX_BROADCAST_FRONTIER = 1_000_000


def find_shared_device_rings(payments: DataFrame) -> DataFrame:
    """Find groups of users connected, directly or transitively, by shared personal devices.

    A ring's id is its minimum `user_id`. Each user of a device is linked only to that device's
    minimum user, which gives the same connected components as linking all pairs.
    """
    device_users = payments.filter(
        col("device_type").isin(*PERSONAL_DEVICE_TYPES) & (col("device_id") != "")
    ).select("device_id", "user_id")
    device_skew = measure_skew(
        device_users, KeyOrdering(("device_id",), "xxhash64(user_id)")
    )
    device_aggs = {"least_user": F.min("user_id"), "greatest_user": F.max("user_id")}
    with_user_bounds = with_key_aggregates(
        device_users.distinct(), device_skew, device_aggs
    )
    edges = cut_lineage(
        with_user_bounds.filter("least_user < greatest_user").select(
            "user_id", "least_user"
        )
    )

    # Count each shared device once by attributing it to its minimum user.
    device_counts = edges.filter("user_id = least_user").groupBy("user_id").count()
    members = connected_components(edges).toDF("user_id", "ring_id")
    ring_skew = measure_skew(members, KeyOrdering(("ring_id",), "xxhash64(user_id)"))
    ring_aggs = {"ring_size": count("*"), "shared_devices": F.sum("count")}
    rings = with_key_aggregates(
        members.join(device_counts, "user_id", "left"), ring_skew, ring_aggs
    )
    return rings.select("user_id", "ring_id", *ring_aggs)


def _filter_transfers(payments: DataFrame) -> DataFrame:
    return payments.filter("recipient_id != user_id")


def trace_stolen_funds(
    payments: DataFrame, labels: DataFrame, max_gap: timedelta = DAY
) -> DataFrame:
    """Trace reported transfers through accounts that pay out within `max_gap` of being paid.

    Each reached transfer gets its minimum `hops` from a reported transfer, and the minimum source
    id at that distance. The breadth-first search advances one hop per iteration until the
    frontier is empty.
    """
    transfers = distinct_payments(
        _filter_transfers(payments), "user_id", "recipient_id", "event_time"
    )
    transfers = cut_lineage(with_fraud_label(transfers, labels))
    endpoints = transfers.withColumn(
        "user_id", explode(array("user_id", "recipient_id"))
    )
    skew = detect_user_skew(endpoints)
    unreported = transfers.filter("NOT is_fraud").drop("is_fraud")
    frontier = transfers.filter("is_fraud").selectExpr(
        *IDENTITY_COLUMNS, "recipient_id", "transaction_id AS source_transaction_id"
    )
    visited = frontier.withColumn("hops", lit(0))
    hops = 0
    frontier_size = frontier.count()
    while frontier_size:
        hops += 1
        successors = _expand_frontier(
            frontier, frontier_size, unreported, max_gap, skew
        )
        frontier = cut_lineage(successors.join(visited, "transaction_id", "left_anti"))
        frontier_size = frontier.count()
        visited = visited.unionByName(frontier.withColumn("hops", lit(hops)))
        if hops % _CHECKPOINT_INTERVAL == 0:
            visited = cut_lineage(visited.hint("rebalance"))
    return visited.select(
        "transaction_id", "user_id", "recipient_id", "hops", "source_transaction_id"
    )


def _expand_frontier(
    frontier: DataFrame,
    frontier_size: int,
    transfers: DataFrame,
    max_gap: timedelta,
    skew: SkewProfile,
) -> DataFrame:
    """Return the transfers one hop from `frontier`, each with its predecessors' minimum source id.

    Incoming and outgoing transfers are unioned into one timeline per account, so the cost for a
    high-volume account is the sum of their counts rather than the product.
    """
    incoming = frontier.selectExpr(
        "transaction_id",
        "recipient_id AS user_id",
        "event_time",
        "source_transaction_id AS offered",
    )
    period = period_index("event_time", max_gap)
    bucket = xxhash64("user_id", period)
    next_bucket = xxhash64("user_id", period + 1)
    frontier_buckets = incoming.select(
        explode(array(bucket, next_bucket)).alias("cell")
    )
    frontier_buckets = (
        broadcast(frontier_buckets)
        if frontier_size <= _MAX_BROADCAST_FRONTIER
        else frontier_buckets.distinct()
    )
    candidates = transfers.join(frontier_buckets, bucket == col("cell"), "left_semi")
    timeline = Timeline(
        candidates.unionByName(incoming, allowMissingColumns=True), skew
    )
    source_id = timeline.min(
        "offered", trailing(max_gap, with_start=True, with_end=False)
    )
    return (
        timeline.with_columns(source_transaction_id=source_id)
        .filter("offered IS NULL AND source_transaction_id IS NOT NULL")
        .drop("offered")
    )


def compute_recipient_risk(
    payments: DataFrame, labels: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Rank likely mule accounts by personalised PageRank seeded with recipients of reported fraud.

    In each iteration, an account distributes `damping` of its risk equally among its recipients,
    and each seed gets a restart weight of `1 - damping`. Only accounts with risk are processed.
    """
    transfers = _filter_transfers(payments).withColumnRenamed("user_id", "account_id")
    payer_skew = measure_skew(
        transfers, KeyOrdering(("account_id",), "xxhash64(recipient_id)")
    )
    pairs = transfers.select("account_id", "recipient_id").distinct()
    edges = cut_lineage(
        with_key_aggregates(pairs, payer_skew, {"outgoing": count("*")})
    )
    reported = distinct_payments(transfers, "recipient_id").join(
        reported_fraud_ids(labels), "transaction_id"
    )
    seeds = cut_lineage(
        reported.select(col("recipient_id").alias("account_id")).distinct()
    )
    restart = seeds.withColumn("risk", lit(1 - damping))

    def propagate_risk(risk: DataFrame, iteration: int) -> DataFrame:
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            risk = cut_lineage(risk)
        contributions = salted_lookup_join(edges, risk, payer_skew, "inner").select(
            col("recipient_id").alias("account_id"),
            (expr("risk / outgoing") * damping).alias("risk"),
        )
        return (
            contributions.unionByName(restart)
            .groupBy("account_id")
            .agg(F.sum("risk").alias("risk"))
        )

    risk = reduce(propagate_risk, range(iterations), seeds.withColumn("risk", lit(1.0)))
    accounts = edges.select(
        explode(array("account_id", "recipient_id")).alias("account_id")
    )
    return (
        accounts.distinct()
        .join(seeds.withColumn("is_seed", lit(True)), "account_id", "left")
        .join(risk, "account_id", "left")
        .fillna({"is_seed": False, "risk": 0.0})
    )
