"""Document fingerprinting with closed syncmers (Edgar, PeerJ 2021)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    lag,
    least,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillworks.llm.columns import evaluate_once, indices, text_or_empty
from tillworks.operators.joins import join_skewed

# Thai, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0E7F}\x{3040}-\x{9FFF}"
WORD_UNIT_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_UNIT_PATTERN = r"(?s)."


@dataclass(frozen=True)
class SyncmerSelector:
    """Selects closed syncmers: k-mers of ``k`` units whose minimum-hash s-mer of ``s`` units is the first or last.

    Selection depends only on the k-mer itself, so a passage has the same anchors in any context. About 2 in
    ``k - s + 1`` k-mers are selected, and every passage of ``2k - s - 1`` units contains one. ``unit`` is the regex
    that tokenizes text into units, such as :data:`WORD_UNIT_PATTERN` or :data:`CHARACTER_UNIT_PATTERN`.
    """

    k: int = 8
    s: int = 2
    unit: str = WORD_UNIT_PATTERN

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("The inner length s must lie between 0 and k")

    def anchors(self, text: Column | str) -> Column:
        """Return the syncmers of the full text in order, each with its zero-based ``position`` in units and ``hash``.

        A first or last s-mer that ties for the minimum qualifies. Text too short to contain a syncmer yields a single
        anchor for the entire text; null text or text without units yields none. Cost is linear in the text length.
        """
        units = regexp_extract_all(text_or_empty(text), lit(self.unit), 0)
        return evaluate_once(
            transform(units, lambda unit: xxhash64(unit)), self._anchors_of
        )

    def _anchors_of(self, unit_hashes: Column) -> Column:
        def hash_ngram(start: Column, length: int) -> Column:
            return xxhash64(
                unit_hashes[start],
                *(unit_hashes[start + offset] for offset in range(1, length)),
            )

        def find_syncmer_starts(hashes: Column) -> Column:
            def is_closed_syncmer(start: Column) -> Column:
                window = [
                    hashes[start],
                    *(
                        hashes[start + offset]
                        for offset in range(1, self.k - self.s + 1)
                    ),
                ]
                return least(window[0], window[-1]) == least(*window)

            return F.filter(indices(size(unit_hashes) - self.k + 1), is_closed_syncmer)

        def build_anchors(starts: Column) -> Column:
            fallback = array(_make_anchor(lit(0), xxhash64(unit_hashes)))
            selected = transform(
                starts, lambda start: _make_anchor(start, hash_ngram(start, self.k))
            )
            return when(
                (size(starts) == 0) & (size(unit_hashes) > 0), fallback
            ).otherwise(selected)

        smer_hashes = transform(
            indices(size(unit_hashes) - self.s + 1),
            lambda start: hash_ngram(start, self.s),
        )
        return evaluate_once(
            evaluate_once(smer_hashes, find_syncmer_starts), build_anchors
        )


def fingerprint_documents(
    docs: DataFrame,
    text_col: str = "text",
    prefix: str = "",
    syncmers: SyncmerSelector = SyncmerSelector(),
) -> DataFrame:
    """Add the ``anchors`` of ``text_col`` and a ``fingerprint`` that serializes them as ``position:HASH,...``.

    Both column names are prefixed with ``prefix`` and overwrite existing columns. Rows are processed independently,
    without a shuffle. Equal texts have equal fingerprints, and null or blank text gets an empty string.
    """
    anchored_df = docs.withColumn(f"{prefix}anchors", syncmers.anchors(text_col))
    serialized = transform(
        f"{prefix}anchors",
        lambda anchor: concat_ws(":", anchor["position"], F.hex(anchor["hash"])),
    )
    return anchored_df.withColumn(f"{prefix}fingerprint", array_join(serialized, ","))


def fingerprint_similarity(left_anchors: Column, right_anchors: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor hashes, from 0 to 1. Two empty fingerprints score 1."""
    left = left_anchors["hash"]
    right = right_anchors["hash"]
    return coalesce(
        try_divide(size(array_intersect(left, right)), size(array_union(left, right))),
        lit(1.0),
    )


def find_shared_passages(
    fingerprinted_df: DataFrame, syncmers: SyncmerSelector = SyncmerSelector()
) -> DataFrame:
    """Find shared passages: units ``start`` to ``end`` of ``doc_id`` also occur at ``origin_start`` in ``origin_id``.

    An anchor's origin is its first occurrence in the document with the smallest id, so the output is linear rather
    than quadratic in the number of documents sharing a passage. Overlapping anchors with the same offset from their
    origins are merged into one passage, whose boundaries lie less than ``k - s`` units inside those of the shared
    text. The anchor of a text shorter than ``k`` counts as ``k`` units. Rows with a null id are dropped, and duplicate
    rows count once.
    """
    anchors = fingerprinted_df.filter(col("doc_id").isNotNull()).select(
        "doc_id", inline("anchors")
    )
    origins = anchors.groupBy("hash").agg(
        F.min(struct("doc_id", "position")).alias("origin")
    )
    matches = join_skewed(anchors, origins, "hash").filter(
        col("doc_id") != col("origin.doc_id")
    )
    shift = col("origin.position") - col("position")
    matches = matches.select(
        "doc_id",
        "position",
        col("origin.doc_id").alias("origin_id"),
        shift.alias("shift"),
    )
    alignment_window = Window.partitionBy("doc_id", "origin_id", "shift").orderBy(
        "position"
    )
    gaps = matches.withColumn(
        "after_gap",
        col("position") - lag("position").over(alignment_window) > syncmers.k,
    )
    passages = gaps.withColumn("passage", count_if("after_gap").over(alignment_window))
    bounds = passages.groupBy("doc_id", "origin_id", "shift", "passage").agg(
        F.min("position").alias("start"), (F.max("position") + syncmers.k).alias("end")
    )
    return bounds.select(
        "doc_id",
        "start",
        "end",
        "origin_id",
        (col("start") + col("shift")).alias("origin_start"),
    )


def _make_anchor(position: Column, kmer_hash: Column) -> Column:
    return struct(position.alias("position"), kmer_hash.alias("hash"))
