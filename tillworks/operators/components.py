"""Connected components of a graph represented as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillworks.operators.joins import MAX_BROADCAST_ROWS, join_skewed
from tillworks.session import checkpoint_reliably


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge to another node with its ``component``, identified by one of its nodes.

    ``edges`` has two columns of the same type. Randomised contraction (Bögeholz, Brand and Todor, ICDE 2020) shrinks
    the graph until no edges remain: every node merges into the node with the minimum hash among itself and its
    neighbours. Each iteration removes a constant fraction of the nodes, so even a long chain needs only
    logarithmically many iterations, and a high-degree node costs no more than a partial aggregate.

    Every third iteration, starting with the first, orders by node value instead of by hash. This resolves the most
    common case in one step: a component whose nodes are all adjacent to its minimum node.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    while edge_count := edges.count():
        node_mapping = checkpoint_reliably(_contract_edges(edges, len(contractions)))
        contractions.append((node_mapping, edge_count))
        for endpoint in ("a", "b"):
            edges = (
                _join_node_lookup(edges, endpoint, node_mapping, edge_count)
                .drop(endpoint)
                .withColumnRenamed("found", endpoint)
            )
        edges = _deduplicate_edges(edges)

    components, lookup_edge_count = contractions.pop() if contractions else (edges, 0)
    for node_mapping, edge_count in reversed(contractions):
        resolved_df = _join_node_lookup(
            node_mapping, "merged", components, lookup_edge_count
        )
        components = checkpoint_reliably(
            resolved_df.select("node", coalesce("found", "merged"))
        )
        lookup_edge_count = edge_count
    return components.toDF("node", "component")


def with_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_col``. An isolated node is its own component."""
    labelled_df = join_skewed(
        df, connected_components(edges).toDF(node_col, "component"), node_col, "left"
    )
    return labelled_df.withColumn("component", coalesce("component", node_col))


def _join_node_lookup(
    df: DataFrame, join_key: str, node_mapping: DataFrame, edge_count: int
) -> DataFrame:
    """Left join a per-node lookup table on ``join_key``, adding its value as ``found``.

    A graph has at most two nodes per edge, so ``edge_count`` bounds the lookup size for the broadcast decision.
    """
    lookup_df = node_mapping.toDF(join_key, "found")
    return join_skewed(
        df,
        broadcast(lookup_df) if 2 * edge_count <= MAX_BROADCAST_ROWS else lookup_df,
        join_key,
        "left",
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical_edges = edges.select(
        least(*edges.columns).alias("a"), greatest(*edges.columns).alias("b")
    )
    return checkpoint_reliably(canonical_edges.filter(col("a") != col("b")).distinct())


def _contract_edges(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        priority = xxhash64(lit(iteration), endpoint) if iteration % 3 else lit(0)
        return struct(priority.alias("draw"), col(endpoint).alias("node"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("merged"))
