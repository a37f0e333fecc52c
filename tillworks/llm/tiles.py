"""Final stages of a similarity join: compare blocks of rows tile by tile, then group rows into connected components.

A ``node`` represents all rows with identical content, and ``copies`` is their count. Matching pairs are never emitted:
a tile returns at most one row per node, so a cluster of near-duplicates adds comparisons without a row per pair.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from tillworks.llm.batches import run_offsets
from tillworks.operators.components import connected_components
from tillworks.operators.joins import join_salted, join_skewed
from tillworks.session import checkpoint_reliably

# Takes a batch of tile members and returns a comparator that maps two arrays of row indices to a pairwise match matrix.
ComparatorFactory = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def collapse_duplicates(df: DataFrame, *content_aggs: Column) -> DataFrame:
    """Return one row per non-null ``node`` with its row count ``copies``, its minimum ``id`` and ``content_aggs``."""
    by_node = df.filter(col("node").isNotNull()).groupBy("node")
    return checkpoint_reliably(
        by_node.agg(
            count("*").alias("copies"), F.min("id").alias("first_id"), *content_aggs
        )
    )


def compare_tiles(
    members: DataFrame, comparator_factory: ComparatorFactory
) -> DataFrame:
    """Compare the nodes within each tile and return one row per linked ``node`` and tile.

    ``partners`` counts the rows that the node matches in the tile, and ``root`` is the smallest node reachable there.

    ``members`` has one row per node and tile, with its ``copies``, its own ``block``, the tile's ``other`` block and
    any columns that ``comparator_factory`` reads. If ``block`` equals ``other``, the block is compared with itself.
    """
    tiled_df = members.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    ).drop("other")

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            if links := list(_compute_tile_links(batch, comparator_factory(batch))):
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*links)],
                    ["node", "root", "partners"],
                )

    sorted_df = tiled_df.repartition("low", "high").sortWithinPartitions(
        "low", "high", "node"
    )
    return checkpoint_reliably(
        sorted_df.mapInArrow(compare_partition, "node long, root long, partners long")
    )


def with_link_groups(
    df: DataFrame, nodes: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Add ``n_links``, the number of directly linked rows, and ``component_id``, the minimum ``id`` in the component.

    Exact duplicates are linked to each other. Rows with a null ``node`` have no links.
    """
    partner_counts = tile_links.groupBy("node").agg(F.sum("partners").alias("partners"))
    linked_nodes = partner_counts.join(
        connected_components(tile_links.select("node", "root")), "node"
    )
    node_components = nodes.join(linked_nodes, "node", "left").select(
        "node",
        "first_id",
        coalesce("component", "node").alias("component"),
        (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
    )
    node_components = checkpoint_reliably(node_components.filter(col("n_links") > 0))
    component_ids = node_components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    node_labels = join_skewed(node_components, component_ids, "component").select(
        "node", "n_links", "component_id"
    )

    has_node = col("node").isNotNull()
    joined_df = join_salted(df.filter(has_node), node_labels, "node", "left")
    return joined_df.unionByName(
        df.filter(~has_node), allowMissingColumns=True
    ).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", "id"),
        }
    )


def _tile_bounds(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(batch["low"].to_numpy(), batch["high"].to_numpy())


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_bounds(batch)[-2]
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending


def _compute_tile_links(
    batch: pa.RecordBatch, comparator: Callable
) -> Iterator[tuple[np.ndarray, ...]]:
    node, copies, block, low, high = (
        batch[name].to_numpy() for name in ("node", "copies", "block", "low", "high")
    )
    bounds = _tile_bounds(batch).tolist()
    for start, end in zip(bounds, bounds[1:]):
        rows = np.arange(start, end)
        is_diagonal = low[start] == high[start]
        left, right = (
            (rows, rows)
            if is_diagonal
            else (rows[block[rows] == side[start]] for side in (low, high))
        )
        src, dst = comparator(left, right).nonzero()
        if is_diagonal:
            src, dst = src[src < dst], dst[src < dst]
        if len(src):
            src, dst = left[src] - start, right[dst] - start
            weights = copies[rows]
            partner_counts = np.bincount(src, weights[dst], len(rows)) + np.bincount(
                dst, weights[src], len(rows)
            )
            linked_indices = np.flatnonzero(partner_counts)
            roots = _find_component_roots(src, dst, len(rows))[linked_indices]
            yield node[start + linked_indices], node[start + roots], partner_counts[
                linked_indices
            ].astype(np.int64)


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
