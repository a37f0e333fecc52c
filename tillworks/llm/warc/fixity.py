"""Compare two replicas of an archive using Merkle trees.

Each tree is built once, where its replica is stored, and is a small fraction of the replica's size. If the roots match,
the audit is complete. Otherwise only the children of mismatched nodes are compared, down to the record level.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    nvl2,
    pmod,
    row_number,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillworks.llm.warc.records import hash_records
from tillworks.operators.joins import broadcast_if_small
from tillworks.session import checkpoint_reliably

_KEY = "struct<file: string, position: bigint>"
_NODE = f"key {_KEY}, parent {_KEY}, digest binary"
_RECORD = f"{_NODE}, length bigint, record_id string, target_uri string"
_SHELVES = 4096


def _make_key(file: Column | None, position: Column | int) -> Column:
    return struct(lit(file), lit(position)).cast(_KEY)


# Tree levels above the records, bottom-up. Each maps to a function that derives a node's key from a child's key.
_LEVELS = {
    "range_64k": lambda child: _make_key(
        child["file"], shiftright(child["position"], 16)
    ),
    "range_16m": lambda child: _make_key(
        child["file"], shiftright(child["position"], 8)
    ),
    "file": lambda child: _make_key(child["file"], 0),
    "shelf": lambda child: _make_key(
        None, pmod(xxhash64(child["file"]), lit(_SHELVES))
    ),
    "root": lambda child: _make_key(None, 0),
}


class MerkleTree:
    """A replica's persisted Merkle tree: records, offset ranges, files, hash buckets of files (``shelf``) and the root.

    A node's digest is the SHA-256 of its children's sorted keys and digests, so it covers both content and position.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    @classmethod
    def build(cls, spark: SparkSession, archive: str, path: str) -> "MerkleTree":
        """Read ``archive`` once and write its tree to the new directory ``path``."""
        tree = cls(spark, path)
        parent_keys = [
            get_parent_key(col("key")) for get_parent_key in _LEVELS.values()
        ]
        records = hash_records(spark, archive).withColumn(
            "key", _make_key(col("file"), col("offset"))
        )
        records.withColumn("parent", parent_keys[0]).drop(
            "file", "offset"
        ).write.parquet(f"{path}/records")

        level_dfs = [tree.records().withColumn("digest", _leaf_digest())]
        for level, parent_key in zip(_LEVELS, [*parent_keys[1:], lit(None).cast(_KEY)]):
            nodes = (
                level_dfs[-1]
                .groupBy(col("parent").alias("key"))
                .agg(_parent_digest().alias("digest"))
            )
            level_dfs.append(
                nodes.withColumns({"parent": parent_key, "level": lit(level)})
            )
        reduce(DataFrame.union, level_dfs[1:]).write.partitionBy("level").parquet(
            f"{path}/nodes"
        )
        return tree

    def records(self) -> DataFrame:
        """Return the leaf nodes, keyed by file and offset."""
        return self._spark.read.schema(_RECORD).parquet(f"{self._path}/records")

    def nodes(self, level: str) -> DataFrame:
        """Return the internal nodes at the given ``level``."""
        nodes = self._spark.read.schema(f"{_NODE}, level string").parquet(
            f"{self._path}/nodes"
        )
        return nodes.filter(col("level") == level).drop("level")

    def root(self) -> str | None:
        """Return the root digest as a hex string, or None if the replica has no records."""
        root = self.nodes("root").first()
        return root and root["digest"].hex()


def audit(expected: MerkleTree, found: MerkleTree) -> DataFrame:
    """Return one row per discrepancy between the replicas ``found`` and ``expected``, or none if their roots match.

    ``finding`` is ``altered`` if a record id appears in the same ``file`` on both sides with different bytes, and
    ``missing`` or ``unexpected`` if it appears on only one side. Intact records at different offsets are ``moved``,
    aggregated into one row per file and offset shift and counted in ``records``. Each row has the offset and length
    on both sides, and the ``record_id`` and ``target_uri`` of its first record. Duplicate records are matched in
    offset order.
    """
    mismatched_parents = None
    for level in reversed(_LEVELS):
        nodes = _combine_expected_and_found(
            expected.nodes(level), found.nodes(level), mismatched_parents
        )
        mismatches = (
            nodes.groupBy("key")
            .agg(_is_mismatch(col("digest")).alias("differs"))
            .filter("differs")
        )
        mismatched_parents = broadcast_if_small(
            checkpoint_reliably(mismatches.select(col("key").alias("parent")))
        )
        if mismatched_parents.isEmpty():
            mismatched_parents = mismatched_parents.limit(0)
            break
    return _findings(
        _combine_expected_and_found(
            expected.records(), found.records(), mismatched_parents
        ).select("key.*", "*")
    )


def _leaf_digest() -> Column:
    return concat("digest", col("length").cast("string").cast("binary"))


def _parent_digest() -> Column:
    line = concat_ws(" ", "key.file", "key.position", F.hex("digest"))
    lines = sort_array(collect_list(struct("key", line.alias("line"))))["line"]
    return unhex(sha2(array_join(lines, "\n"), 256))


def _combine_expected_and_found(
    expected: DataFrame, found: DataFrame, parent_keys: DataFrame | None
) -> DataFrame:
    combined_df = expected.withColumn("side", lit("expected")).union(
        found.withColumn("side", lit("found"))
    )
    return (
        combined_df
        if parent_keys is None
        else combined_df.join(parent_keys, "parent", "left_semi")
    )


def _is_mismatch(value: Column) -> Column:
    return (count("*") == 1) | (F.min(value) != F.max(value))


def _findings(records: DataFrame) -> DataFrame:
    """Classify records in mismatched ranges by matching on offset and content, then on content alone, then on id."""
    records = records.select(
        "file", "side", "position", "length", "digest", "record_id", "target_uri"
    )
    exact_match_count = count("*").over(
        Window.partitionBy("file", "position", "length", "digest")
    )
    mismatched_df = (
        records.repartition("file")
        .withColumn("twins", exact_match_count)
        .filter(col("twins") == 1)
    )
    content_pairs = checkpoint_reliably(
        _pair_records(mismatched_df, "digest", "length")
    )
    is_matched = col("expected").isNotNull() & col("found").isNotNull()

    shift = col("found.position") - col("expected.position")
    moved = content_pairs.filter(is_matched).groupBy("file", shift.alias("shift"))
    moved = moved.agg(
        *(
            F.min(side).withField("length", F.sum(f"{side}.length")).alias(side)
            for side in ("expected", "found")
        ),
        lit("moved").alias("finding"),
        count("*").alias("records"),
    )
    side = nvl2("expected", lit("expected"), lit("found"))
    unmatched_df = content_pairs.filter(~is_matched).select(
        "file", side.alias("side"), coalesce("expected", "found").alias("own")
    )
    finding = (
        when(is_matched, "altered")
        .when(col("found").isNull(), "missing")
        .otherwise("unexpected")
    )
    changed = _pair_records(unmatched_df.select("file", "side", "own.*"), "record_id")
    changed = changed.withColumns({"finding": finding, "records": lit(1)})
    return changed.unionByName(moved.drop("shift")).select(
        "file",
        "finding",
        "records",
        *(
            coalesce("expected", "found")[name].alias(name)
            for name in ("record_id", "target_uri")
        ),
        col("expected.position").alias("expected_offset"),
        col("expected.length").alias("expected_length"),
        col("found.position").alias("found_offset"),
        col("found.length").alias("found_length"),
    )


def _pair_records(records: DataFrame, *match_cols: str) -> DataFrame:
    """Pair the n-th ``expected`` record with the n-th ``found`` record that has the same file and ``match_cols``."""
    occurrence = row_number().over(
        Window.partitionBy("file", *match_cols, "side").orderBy("position")
    )
    record = struct("position", "length", "digest", "record_id", "target_uri")
    side_aggs = (
        F.max(when(col("side") == side, record)).alias(side)
        for side in ("expected", "found")
    )
    return (
        records.withColumn("turn", occurrence)
        .groupBy("file", *match_cols, "turn")
        .agg(*side_aggs)
        .select("file", "expected", "found")
    )
