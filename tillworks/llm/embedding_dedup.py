"""Near-duplicate vector detection using Euclidean p-stable LSH (Datar et al., SoCG 2004) and cosine verification."""

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_xor,
    ceil,
    col,
    exists,
    explode,
    first,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    when,
    xxhash64,
)

from tillworks.llm.batches import to_list_array, lengths_to_offsets, map_column_in_arrow
from tillworks.llm.tiles import collapse_duplicates, compare_tiles, with_link_groups
from tillworks.operators.joins import broadcast_if_small, join_skewed
from tillworks.session import checkpoint_reliably

BLOCK_ROWS = 512
# Bucket width, as a multiple of the distance between two unit vectors at the similarity threshold.
_BUCKET_WIDTH_RADII = 4
# Number of low bits in a bucket key that store the hash table index.
_TABLE_BITS = 12
_FLOATS_PER_SLICE = 1 << 16


@dataclass(frozen=True)
class StableHashes:
    """``tables`` LSH tables, each keyed by ``projections`` Gaussian projections with bucket width ``quantum``."""

    quantum: float
    projections: int
    tables: int
    seed: int = 0
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def tuned(
        cls, threshold: float, recall: float, group_size: int, seed: int = 0
    ) -> "StableHashes":
        """Choose enough projections that ``group_size`` unrelated vectors rarely collide, and enough tables that
        a pair exactly at ``threshold`` collides with probability ``recall``. Closer pairs have higher recall.
        """
        radius = max(math.sqrt(2 - 2 * threshold), 1e-3)
        bucket_width = _BUCKET_WIDTH_RADII * radius
        p_unrelated = min(collision_probability(math.sqrt(2), bucket_width), 0.5)
        projections = math.ceil(
            math.log(10 * max(group_size, 100)) / -math.log(p_unrelated)
        )
        tables = math.ceil(
            math.log1p(-recall)
            / math.log1p(-collision_probability(radius, bucket_width) ** projections)
        )
        if tables > 1 << _TABLE_BITS:
            raise ValueError(
                f"A recall of {recall} at a cosine of {threshold} would take {tables} tables"
            )
        return cls(bucket_width, projections, tables, seed)

    def buckets(self, vectors: np.ndarray, num_tables: int) -> np.ndarray:
        """Return the bucket key of each normalized vector in each of the first ``num_tables`` hash tables."""
        directions, offsets, multipliers = self._draws(vectors.shape[1])
        num_hashes = num_tables * self.projections
        normalized = _quantize(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        bins = np.floor(
            (normalized @ directions[:num_hashes].T) / self.quantum
            + offsets[:num_hashes]
        ).astype(np.int64)
        return (
            bins.reshape(len(vectors), num_tables, self.projections) * multipliers
        ).sum(axis=2)

    def _draws(self, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if dimensions not in self._drawn:
            rng = np.random.default_rng([self.seed, dimensions])
            num_hashes = self.tables * self.projections
            directions = _quantize(rng.standard_normal((num_hashes, dimensions)))
            self._drawn[dimensions] = (
                directions,
                rng.random(num_hashes),
                rng.integers(1 << 62, size=self.projections),
            )
        return self._drawn[dimensions]


def collision_probability(distance: float, bucket_width: float) -> float:
    """Return the probability that two points ``distance`` apart collide under one quantized Gaussian projection."""
    ratio = bucket_width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` (true for a component's minimum id).

    Two rows are linked if they have the same ``label`` and dimension, share a bucket, and the double-precision cosine
    similarity of their ``embedding`` is at least ``threshold``. There are no false positives. A pair exactly at the
    threshold is found with probability ``recall`` regardless of input size, and identical vectors are always found.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or non-finite
    value. Duplicate rows are counted separately and link to each other. A row with a null id can be linked but is
    never the minimum; it is kept if its component has no other id. Other columns are ignored, and empty input
    returns no rows.

    Only keys are shuffled for every hash table; vectors are sent only to buckets that may contain a new pair. Buckets
    are compared in blocks of about ``block_rows``, and each pair is counted in the first table where it collides.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must lie above 0 and at most 1, and the recall between 0 and 1"
        )
    group = xxhash64("label", size("embedding"))
    node = when(
        col("label").isNotNull() & _is_finite_nonzero(col("embedding")),
        xxhash64(group, "embedding"),
    )
    rows = vectors.select(
        col("vec_id").alias("id"), node.alias("node"), group.alias("group"), "embedding"
    )
    nodes = collapse_duplicates(
        rows, first("group").alias("group"), first("embedding").alias("embedding")
    )
    (max_group_size,) = nodes.groupBy("group").count().agg(F.max("count")).first()
    hashes = StableHashes.tuned(threshold, recall, max_group_size or 0, seed)

    tile_assignments = _assign_tiles(
        _filter_candidate_buckets(_compute_bucket_keys(nodes, hashes)), block_rows
    )
    members = tile_assignments.join(nodes.select("node", "copies", "embedding"), "node")
    links = compare_tiles(
        members, lambda batch: _make_cosine_comparator(batch, hashes, threshold)
    )
    components = with_link_groups(rows.select("id", "node"), nodes, links)
    is_min_id = col("id").eqNullSafe(col("component_id"))
    return components.select(
        col("id").alias("vec_id"), "n_links", "component_id", is_min_id.alias("kept")
    )


def _is_finite_nonzero(embedding: Column) -> Column:
    # Spark orders NaN above infinity.
    min_value = array_min(embedding)
    max_value = array_max(embedding)
    is_finite = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ~exists(embedding, lambda value: value.isNull())
    )
    return is_finite & ((min_value != 0) | (max_value != 0))


def _compute_bucket_keys(nodes: DataFrame, hashes: StableHashes) -> DataFrame:
    def hash_batch(embeddings: pa.ListArray) -> list[pa.Array]:
        read_matrix = _make_matrix_reader(embeddings)
        lengths = embeddings.value_lengths().to_numpy()
        keys = np.empty((len(embeddings), hashes.tables), np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            keys[rows] = hashes.buckets(read_matrix(rows), hashes.tables)
        return [to_list_array(np.arange(len(keys) + 1) * hashes.tables, keys.ravel())]

    keyed = nodes.select("node", "group", "embedding")
    keyed = map_column_in_arrow(
        keyed,
        "embedding",
        col("embedding"),
        hash_batch,
        "keys array<long>",
        _FLOATS_PER_SLICE,
    )
    entries = keyed.select("node", "group", posexplode("keys").alias("table", "key"))
    return entries.select(
        "node",
        "group",
        (shiftleft(xxhash64("key"), _TABLE_BITS) + col("table")).alias("bucket"),
    )


def _hash_table_index() -> Column:
    return pmod("bucket", lit(1 << _TABLE_BITS))


def _filter_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return the entries of buckets with more than one member, with the bucket size as ``count``.

    Near duplicates collide in almost every table, so buckets with identical members are deduplicated, keeping the one
    with the lowest table index.
    """
    join_keys = ["group", "bucket"]
    collision_buckets = checkpoint_reliably(
        entries.groupBy(join_keys).count().filter(col("count") > 1)
    )
    candidates = checkpoint_reliably(
        join_skewed(entries, broadcast_if_small(collision_buckets), join_keys)
    )
    fingerprints = candidates.groupBy(*join_keys, "count").agg(
        bit_xor("node").alias("members")
    )
    unique_buckets = fingerprints.groupBy("group", "count", "members").agg(
        min_by("bucket", _hash_table_index()).alias("bucket")
    )
    return join_skewed(
        candidates, unique_buckets.select(join_keys), join_keys, "left_semi"
    )


def _assign_tiles(entries: DataFrame, block_rows: int) -> DataFrame:
    """Assign each node to a block of each of its buckets, and emit one row per tile (block pair) of that block."""
    num_blocks = ceil(col("count") / block_rows)
    assignments = entries.withColumn("own", pmod("node", num_blocks))
    return assignments.withColumn(
        "facing", explode(sequence(lit(0), num_blocks - 1))
    ).select(
        "node",
        _hash_table_index().alias("table"),
        xxhash64("group", "bucket", "own").alias("block"),
        xxhash64("group", "bucket", "facing").alias("other"),
    )


def _make_cosine_comparator(
    members: pa.RecordBatch, hashes: StableHashes, threshold: float
) -> Callable:
    read_matrix = _make_matrix_reader(members["embedding"])
    table_indices = members["table"].to_numpy()

    def compute_links(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not (len(left) and len(right)):
            return np.zeros((len(left), len(right)), bool)
        left_vecs = read_matrix(left)
        right_vecs = read_matrix(right)
        norms = np.sqrt(
            np.outer(
                (left_vecs * left_vecs).sum(axis=1),
                (right_vecs * right_vecs).sum(axis=1),
            )
        )
        links = (left_vecs @ right_vecs.T / norms >= threshold) & (
            left[:, None] != right
        )
        if links.any():
            earlier_keys = (
                hashes.buckets(vecs, table_indices[left[0]]).T
                for vecs in (left_vecs, right_vecs)
            )
            for left_keys, right_keys in zip(*earlier_keys):
                links &= left_keys[:, None] != right_keys
                if not links.any():
                    break
        return links

    return compute_links


def _make_matrix_reader(embeddings: pa.ListArray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a reader of equal-length rows as a float64 matrix, each scaled by a power of two to avoid overflow."""
    values, lengths = (
        embeddings.flatten().to_numpy().astype(np.float64),
        embeddings.value_lengths().to_numpy(),
    )
    starts = lengths_to_offsets(lengths)[:-1]
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))
    values = np.ldexp(values, -np.repeat(exponents, lengths))
    return lambda rows: values[starts[rows, None] + np.arange(lengths[rows[0]])]


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to fixed precision so that dot products are exact and a vector's key does not depend on its batch."""
    return np.round(values * (1 << 20)) / (1 << 20)
