"""Reduce the incidence matrix to the columns shared by at least two distinct rows, ordered by frequency.

Most columns have a single entry and cannot contribute to any overlap. Identifying them requires the join's only large
shuffle, so the matrix is shuffled as packed blocks, each covering one slice of rows and one panel of columns. An entry
takes 8 bytes: 6 for the shingle hash and 2 for the row index within the slice.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    least,
    lit,
    shiftright,
    xxhash64,
)

from tillworks.llm.batches import (
    to_binary_array,
    iter_slices,
    concat_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    map_column_in_arrow,
    run_offsets,
)
from tillworks.llm.jaccard.shingles import ShingleSets, build_shingle_sets
from tillworks.operators.mutations import with_columns_evaluated_once
from tillworks.session import get_shuffle_partitions

# A column ID packs the frequency into its high bits and the shingle hash into its low bits, so IDs sort rarest first.
HASH_BITS = 48
_HASH_MASK = (1 << HASH_BITS) - 1
_MAX_FREQUENCY = (1 << (63 - HASH_BITS)) - 1

_SLICE_ROWS = 1 << (63 - HASH_BITS)
# Only one block per slice stores the row keys and sizes.
_BLOCK_SCHEMA = "slice long, nodes array<long>, sizes array<long>"
_ENTRIES_PER_PANEL = 1 << 20
_TASKS_PER_PARTITION = 4
_MIN_SAMPLE_ROWS = 2000
_HOT_SAMPLE_ROWS = 8
_HOT_SLOTS = 1 << 22


def hot_sample_fraction(num_texts: int) -> float:
    """Return the sampling fraction needed to detect shingles frequent enough to fill a panel, at any corpus size."""
    return min(
        1.0,
        max(
            _MIN_SAMPLE_ROWS / max(num_texts, 1),
            3 * _HOT_SAMPLE_ROWS / _ENTRIES_PER_PANEL,
        ),
    )


def find_hot_slots(sample_df: DataFrame, width: int) -> np.ndarray:
    """Build a 4 MB lookup table, indexed by low hash bits, that flags shingles frequent in the sampled ``text``.

    Counts are grouped by full hash rather than by slot, because the rare shingles of a large sample would otherwise
    add up and mark every slot as hot.
    """

    def extract_shingles(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = build_shingle_sets(texts, width)
        return [
            to_list_array(
                lengths_to_offsets(shingle_sets.sizes),
                shingle_sets.hashes.view(np.int64),
            )
        ]

    shingles_df = map_column_in_arrow(
        sample_df.select("text"),
        "text",
        col("text"),
        extract_shingles,
        "shingles array<long>",
    )
    counts_df = (
        shingles_df.select(explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    slot = col("shingle").bitwiseAND(_HOT_SLOTS - 1).alias("slot")
    hot_slots_df = (
        counts_df.filter(col("count") >= _HOT_SAMPLE_ROWS).select(slot).distinct()
    )
    is_hot = np.zeros(_HOT_SLOTS, bool)
    is_hot[hot_slots_df.toArrow()["slot"].to_numpy()] = True
    return is_hot


def build_shared_columns(
    texts_df: DataFrame, width: int, num_entries: int, is_hot: np.ndarray
) -> DataFrame:
    """Return the ``node``, ``size`` and shared ``columns`` (rarest first) of each shingle set.

    The matrix, which has ``num_entries`` entries, is partitioned by column into panels. One task counts each panel,
    and the shared entries are then regrouped by slice. A set duplicated across slices yields one identical row per
    slice.

    A hot column would skew its panel, so its entries are salted by slice and assigned the maximum frequency instead of
    being counted. Any column order that is consistent across rows gives the same links, so ``is_hot`` affects only
    how the work is distributed.
    """
    spark = texts_df.sparkSession
    num_panels = max(get_shuffle_partitions(spark), num_entries // _ENTRIES_PER_PANEL)
    num_tasks = min(num_panels, _TASKS_PER_PARTITION * get_shuffle_partitions(spark))
    is_hot_broadcast = spark.sparkContext.broadcast(is_hot)

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                for text_slice in iter_slices(
                    batch["text"][start : start + _SLICE_ROWS]
                ):
                    yield _partition_into_panels(
                        build_shingle_sets(text_slice, width),
                        num_panels,
                        is_hot_broadcast.value,
                    )

    def find_shared(panel: pa.Table) -> pa.Table:
        return _find_shared_in_panel(panel, is_hot_broadcast.value)

    # Sort so that a retried task produces the same slices regardless of input row order.
    sorted_df = texts_df.select("text").sortWithinPartitions(xxhash64("text"))
    blocks_df = sorted_df.mapInArrow(
        build_blocks, f"{_BLOCK_SCHEMA}, panel int, entries binary"
    ).repartitionById(num_tasks, "panel")
    shared_df = blocks_df.groupBy("panel").applyInArrow(
        find_shared, f"{_BLOCK_SCHEMA}, rows array<short>, columns array<long>"
    )
    return shared_df.groupBy("slice").applyInArrow(
        _assemble_slice_rows, "node long, size long, columns array<long>"
    )


def deduplicate_nodes(df: DataFrame) -> DataFrame:
    """Deduplicate :func:`build_shared_columns` output by node, dropping columns shared only among its duplicates."""
    first_values = (first(name).alias(name) for name in df.drop("node").columns)
    nodes_df = df.groupBy("node").agg(
        least(count("*"), lit(_MAX_FREQUENCY - 1)).alias("own"), *first_values
    )
    shared_with_others = F.filter(
        "columns", lambda column: shiftright(column, HASH_BITS) > col("own")
    )
    return (
        with_columns_evaluated_once(nodes_df, {"others": shared_with_others})
        .withColumn("columns", col("others"))
        .select(df.columns)
    )


def _slot_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_HOT_SLOTS - 1)


def _flatten_column(blocks: pa.Table, name: str) -> np.ndarray:
    return blocks[name].combine_chunks().flatten().to_numpy()


def _partition_into_panels(
    shingle_sets: ShingleSets, num_panels: int, is_hot: np.ndarray
) -> pa.RecordBatch:
    nodes, first_indices = np.unique(shingle_sets.keys, return_index=True)
    sizes = shingle_sets.sizes[first_indices]
    hashes = shingle_sets.hashes[
        concat_ranges(lengths_to_offsets(shingle_sets.sizes)[first_indices], sizes)
    ]
    row_indices = np.repeat(np.arange(len(nodes)), sizes)
    slice_key = np.uint64(xxhash.xxh3_64_intdigest(nodes))
    partition_keys = np.where(is_hot[_slot_index(hashes)], hashes ^ slice_key, hashes)
    panel_ids = (
        (partition_keys >> np.uint64(32)) * np.uint64(num_panels) >> np.uint64(32)
    ).astype(np.min_scalar_type(num_panels))

    order = np.argsort(panel_ids, kind="stable")
    entries = (row_indices << HASH_BITS | hashes.view(np.int64) & _HASH_MASK)[order]
    block_offsets = run_offsets(panel_ids[order])
    node_offsets = np.minimum(np.arange(len(block_offsets)), 1) * len(nodes)
    return pa.record_batch(
        {
            "slice": np.full(len(block_offsets) - 1, slice_key.view(np.int64)),
            "nodes": to_list_array(node_offsets, nodes),
            "sizes": to_list_array(node_offsets, sizes),
            "panel": panel_ids[order[block_offsets[:-1]]].astype(np.int32),
            "entries": to_binary_array(block_offsets * entries.itemsize, entries),
        }
    )


def _find_shared_in_panel(blocks: pa.Table, is_hot: np.ndarray) -> pa.Table:
    # Deduplicate by slice key: slices containing the same sets have the same key and are counted once.
    blocks = blocks.take(np.unique(blocks["slice"].to_numpy(), return_index=True)[1])
    data, byte_offsets = concat_bytes(blocks["entries"].combine_chunks())
    entries = np.frombuffer(data, np.int64)
    hashes = entries & _HASH_MASK

    order = np.argsort(hashes)
    counts = np.diff(run_offsets(hashes[order]))
    frequency = np.empty(len(hashes), np.int64)
    frequency[order] = np.repeat(np.minimum(counts, _MAX_FREQUENCY), counts)
    frequency[is_hot[_slot_index(hashes)]] = _MAX_FREQUENCY

    shared_indices = np.flatnonzero(frequency > 1)
    block_offsets = np.searchsorted(shared_indices, byte_offsets // entries.itemsize)
    row_indices = (entries[shared_indices] >> HASH_BITS).astype(np.int16)
    columns = frequency[shared_indices] << HASH_BITS | hashes[shared_indices]
    result = blocks.select(["slice", "nodes", "sizes"])
    result = result.append_column(
        "rows", to_list_array(block_offsets, row_indices)
    ).append_column("columns", to_list_array(block_offsets, columns))
    has_nodes = blocks["nodes"].combine_chunks().value_lengths().to_numpy() > 0
    return result.filter((np.diff(block_offsets) > 0) | has_nodes)


def _assemble_slice_rows(blocks: pa.Table) -> pa.Table:
    row_indices = _flatten_column(blocks, "rows")
    order = np.argsort(row_indices, kind="stable")
    columns = _flatten_column(blocks, "columns")[order]
    row_offsets = run_offsets(row_indices[order])
    for start, end in pairwise(row_offsets.tolist()):
        columns[start:end].sort()
    nonempty_rows = row_indices[order[row_offsets[:-1]]]
    nodes, sizes = (
        _flatten_column(blocks, name)[nonempty_rows] for name in ("nodes", "sizes")
    )
    return pa.table(
        {"node": nodes, "size": sizes, "columns": to_list_array(row_offsets, columns)}
    )
