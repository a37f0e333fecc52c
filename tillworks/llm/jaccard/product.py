"""Multiply the reduced incidence matrix by its transpose, computing only the tiles that may contain a link."""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillworks.functions.numeric import integer_divide
from tillworks.llm.batches import lengths_to_offsets, concat_ranges
from tillworks.llm.jaccard.incidence import HASH_BITS, deduplicate_nodes
from tillworks.llm.tiles import compare_tiles
from tillworks.session import checkpoint_reliably

BLOCK_ROWS = 512
_BLOCK_ENTRIES = 1 << 18
# Columns that contribute to more than this many cells of a tile use dense multiplication instead of per-cell counting.
_SPARSE_CELLS = 64


def compute_similarity_links(
    shared_df: DataFrame,
    copies_df: DataFrame,
    threshold: Fraction,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find links between the rows from :func:`build_shared_columns`, given the ``copies`` count of each ``node``.

    The overlap of a linked pair is at least ``threshold`` times the size of either set, so rows with fewer shared
    columns in total are pruned first. Returns the output of :func:`compare_tiles`.
    """
    min_overlap = integer_divide(
        col("size") * threshold.numerator + threshold.denominator - 1,
        threshold.denominator,
    )
    meets_min_overlap = size("columns") >= col("needed")
    candidates_df = deduplicate_nodes(
        shared_df.withColumn("needed", min_overlap.cast("int")).filter(
            meets_min_overlap
        )
    )
    blocked_df = _assign_blocks(
        candidates_df.filter(meets_min_overlap).join(copies_df, "node"), block_rows
    )
    members_df = blocked_df.drop("needed").join(
        _find_candidate_tiles(blocked_df, threshold), "block"
    )
    return compare_tiles(
        members_df, lambda batch: _make_jaccard_comparator(batch, threshold)
    )


def _assign_blocks(df: DataFrame, block_rows: int) -> DataFrame:
    """Assign a ``block`` by the MinHash of each row's most frequent columns, so links cluster in diagonal tiles.

    Range partitioning spreads a large group across tasks, and the group is split into blocks with a bounded number of
    rows and entries.
    """
    frequent_columns = F.slice("columns", -col("needed"), col("needed"))
    min_hashes = F.slice(
        sort_array(
            transform(frequent_columns, lambda column: column % (1 << HASH_BITS))
        ),
        1,
        3,
    )
    sorted_df = df.withColumn("least_hashes", min_hashes).orderBy(
        "least_hashes", "node"
    )
    block_width = F.pow(4, ceil(log(4.0, size("columns")))).cast("long")
    block_height = greatest(
        least(integer_divide(lit(_BLOCK_ENTRIES), block_width), lit(block_rows)), lit(1)
    )
    block_id = xxhash64(
        col("least_hashes")[0],
        block_height,
        integer_divide(monotonically_increasing_id(), block_height),
    )
    return checkpoint_reliably(
        sorted_df.withColumn("block", block_id).drop("least_hashes")
    )


def _find_candidate_tiles(blocked_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``block``, ``other``) pairs that may contain a link, including self-pairs.

    Uses prefix and positional filtering (Xiao et al., WWW 2008). The overlap of two rows cannot exceed the number of
    columns remaining in either, starting at their first shared column. This bounds the size of a set that a row can
    match through a given column (``reach``), and only a prefix of its rarest columns can produce a match. The smaller
    row of a linked pair has a ``reach`` of at least its own size.
    """
    prefix = F.slice("columns", 1, size("columns") - col("needed") + 1)
    entries_df = blocked_df.select(
        "block", "size", size("columns").alias("shared"), prefix.alias("rarest")
    )
    entries_df = entries_df.select(
        "block", "size", "shared", posexplode("rarest").alias("place", "column")
    )
    num_remaining = col("shared").cast("long") - col("place")
    max_match_size = integer_divide(
        num_remaining * (threshold.numerator + threshold.denominator),
        threshold.numerator,
    ) - col("size")
    probes_df = entries_df.groupBy("column", "block").agg(
        F.min("size").alias("smallest"),
        F.max(max_match_size).alias("reach"),
        count("*").alias("rows"),
    )
    left_df = probes_df.filter(col("reach") >= col("smallest")).alias("one")
    right_df = probes_df.alias("two")
    sizes_compatible = (col("one.smallest") <= col("two.reach")) & (
        col("two.smallest") <= col("one.reach")
    )
    has_distinct_rows = (col("one.block") != col("two.block")) | (
        col("one.rows") + col("two.rows") > 2
    )
    symmetric_pairs = array(
        struct(col("one.block").alias("block"), col("two.block").alias("other")),
        struct(col("two.block").alias("block"), col("one.block").alias("other")),
    )
    return (
        left_df.join(right_df, "column")
        .filter(sizes_compatible & has_distinct_rows)
        .select(inline(array_distinct(symmetric_pairs)))
        .distinct()
    )


def _make_jaccard_comparator(
    members: pa.RecordBatch, threshold: Fraction
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    sizes = members["size"].to_numpy()
    columns = members["columns"].flatten().to_numpy()
    lengths = members["columns"].value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)

    def compute_link_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        blocks = [
            (columns[concat_ranges(offsets[rows], lengths[rows])], lengths[rows])
            for rows in (left, right)
        ]
        overlap = overlap_counts(*blocks[0], *blocks[1])
        return (
            overlap * threshold.denominator
            >= (sizes[left, None] + sizes[right] - overlap) * threshold.numerator
        )

    return compute_link_mask


def overlap_counts(
    left: np.ndarray,
    left_lengths: np.ndarray,
    right: np.ndarray,
    right_lengths: np.ndarray,
) -> np.ndarray:
    """Compute pairwise intersection sizes for one tile. Each block is passed as flat column IDs and row lengths."""
    height = len(left_lengths)
    width = len(right_lengths)
    left_rows = np.repeat(np.arange(height), left_lengths)
    right_rows = np.repeat(np.arange(width), right_lengths)
    unique_columns, column_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    left, right = column_indices[: len(left)], column_indices[len(left) :]
    right_counts = np.bincount(right, minlength=len(unique_columns))
    is_dense = (
        np.bincount(left, minlength=len(unique_columns)) * right_counts > _SPARSE_CELLS
    )

    sparse_mask = ~is_dense[left]
    match_counts = right_counts[left[sparse_mask]]
    matched_rows = right_rows[np.argsort(right)][
        concat_ranges(lengths_to_offsets(right_counts)[left[sparse_mask]], match_counts)
    ]
    cell_indices = (
        np.repeat(left_rows[sparse_mask], match_counts) * width + matched_rows
    )
    overlap = np.bincount(cell_indices, minlength=height * width).reshape(height, width)

    def build_dense_matrix(
        rows: np.ndarray, columns: np.ndarray, num_rows: int
    ) -> np.ndarray:
        dense_indices = lengths_to_offsets(is_dense)
        dense_mask = is_dense[columns]
        matrix = np.zeros((num_rows, dense_indices[-1]), np.float32)
        matrix[rows[dense_mask], dense_indices[columns[dense_mask]]] = 1
        return matrix

    if is_dense.any():
        overlap += (
            build_dense_matrix(left_rows, left, height)
            @ build_dense_matrix(right_rows, right, width).T
        ).astype(np.int64)
    return overlap
