"""Group and deduplicate documents by the Jaccard similarity of their word shingles."""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, to_json, xxhash64

from tillworks.llm.batches import map_column_in_arrow, sanitize_utf8
from tillworks.llm.columns import pack_columns, unpack_columns
from tillworks.llm.jaccard.incidence import (
    hot_sample_fraction,
    find_hot_slots,
    build_shared_columns,
)
from tillworks.llm.jaccard.product import BLOCK_ROWS, compute_similarity_links
from tillworks.llm.jaccard.shingles import build_shingle_sets
from tillworks.llm.tiles import collapse_duplicates, with_link_groups
from tillworks.operators.joins import broadcast_if_small
from tillworks.operators.ranking import top_n_per_group
from tillworks.session import checkpoint_reliably


def find_jaccard_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``,
    compared using integer arithmetic. ``component_id`` is the minimum ID in the connected component, and ``n_links``
    is the number of directly linked rows. The search is exhaustive, but shingles are identified by 48-bit hashes and
    whole sets by 64-bit hashes.

    A text with fewer than ``width`` words forms a single shingle. Null or blank texts have no shingles and no links.
    Each row is treated as a separate document, so duplicate rows link to each other. Rows with a null ID are included,
    but null is never chosen as the minimum ID. Other columns are ignored, and empty input returns no rows.

    Identical sets are collapsed into one matrix row. Near-duplicates are compared in tiles of at most ``block_rows``
    by ``block_rows``.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must lie above 0 and at most 1, and a shingle needs a word"
        )
    texts_df = docs.select(
        col("doc_id").alias("id"), sanitize_utf8("text").alias("text")
    )

    def compute_keys_and_sizes(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = build_shingle_sets(texts, width)
        return [
            pa.array(shingle_sets.keys, mask=shingle_sets.sizes == 0),
            pa.array(shingle_sets.sizes),
        ]

    keyed_df = checkpoint_reliably(
        map_column_in_arrow(
            texts_df,
            "text",
            col("text"),
            compute_keys_and_sizes,
            "node long, size long",
        )
    )
    nodes_df = collapse_duplicates(keyed_df, F.max("size").alias("size"))
    num_texts, num_entries = keyed_df.agg(count("*"), F.sum("size")).first()
    is_hot = find_hot_slots(
        texts_df.sample(hot_sample_fraction(num_texts), seed=0), width
    )
    shared_df = build_shared_columns(texts_df, width, num_entries or 0, is_hot)
    rational_threshold = Fraction(threshold).limit_denominator(1_000_000)
    links_df = compute_similarity_links(
        shared_df, nodes_df.select("node", "copies"), rational_threshold, block_rows
    )
    return with_link_groups(keyed_df, nodes_df, links_df).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def deduplicate_documents(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Remove near-duplicates from ``docs``, keeping the row with the minimum ``doc_id`` in each group.

    All columns are preserved. Exactly one row per group is kept, even if IDs are null or duplicated. Rows with no
    words belong to no group.
    """
    packed_df = pack_columns(
        docs,
        doc_id=struct(isnull("doc_id"), "doc_id", xxhash64("text")),
        text=col("text"),
    )
    linked_df = find_jaccard_groups(packed_df, threshold, width).filter(
        col("n_links") > 0
    )
    keep_flags_df = linked_df.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("stays")
    ).count()
    affected_ids_df = broadcast_if_small(
        checkpoint_reliably(keep_flags_df.filter(~col("stays") | (col("count") > 1)))
    )
    tied_df = packed_df.join(affected_ids_df.filter("stays"), "doc_id", "left_semi")
    deduplicated_df = top_n_per_group(tied_df, ["doc_id"], [to_json("row")])
    return unpack_columns(
        packed_df.join(affected_ids_df, "doc_id", "left_anti")
        .select("row")
        .union(deduplicated_df.select("row"))
    )
