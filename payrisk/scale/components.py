"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from payrisk.scale.skew import KeyOrdering, measure_skew, with_key_aggregates
from payrisk.session import cut_lineage

_NODE_ORDERING = KeyOrdering(("node",), "xxhash64(other)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with the minimum node ID in its `component`.

    `edges` must have two columns of the same type. The algorithm alternates the large-star and
    small-star steps of Kiveris et al. (2014) until each component is a star centred on its
    minimum node. Neither step increases the edge count, long chains halve with each iteration,
    and high-degree nodes are handled as hot keys.
    """
    oriented_edges = cut_lineage(_orient_edges(edges, *edges.columns))
    while True:
        edge_count, unconverged_count = _compute_convergence_stats(oriented_edges)
        if not unconverged_count:
            break
        oriented_edges = cut_lineage(_large_star(oriented_edges, edge_count))
        oriented_edges = cut_lineage(_small_star(oriented_edges, edge_count))
    roots = oriented_edges.select(col("other").alias("node"), "other").distinct()
    return oriented_edges.unionByName(roots).withColumnRenamed("other", "component")


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct edges from the larger `node` to the smaller `other`, without self-loops."""
    return (
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("other"),
        )
        .distinct()
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _compute_convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Return the edge count and the number of nodes that are neither a star's root nor a leaf."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) AS links"), expr("count_if(other < node) AS down"))
    )
    return tuple(
        degrees.selectExpr("sum(down)", "count_if(down > 0 AND links > 1)").first()
    )


def _with_min_neighbour(edges: DataFrame, edge_count: int) -> DataFrame:
    skew = measure_skew(edges, _NODE_ORDERING, edge_count)
    return with_key_aggregates(edges, skew, {"least": F.min(least("node", "other"))})


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(_symmetrise_edges(edges), 2 * edge_count)
    return _orient_edges(neighbours.filter("other > node"), "other", "least")


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = _with_min_neighbour(edges, edge_count)
    rewired_edges = neighbours.selectExpr(
        "if(other = least, node, other) AS moved", "least"
    )
    return _orient_edges(rewired_edges, "moved", "least")
