"""Queries that run each corpus operator on its full table with production settings, given a session and data path."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tillworks.llm import recipe
from tillworks.llm.columns import text_or_empty, word_count
from tillworks.llm.embedding_dedup import find_near_duplicate_vectors
from tillworks.llm.extraction.classifier import train_node_classifier
from tillworks.llm.extraction.extract import extract_main_text
from tillworks.llm.extraction.layouts import generate_labelled_pages
from tillworks.llm.jaccard.join import find_jaccard_groups
from tillworks.llm.mixing import prose_quality
from tillworks.llm.recipe import read_corpus_table
from tillworks.llm.secrets.scan import PATTERN_RULES, RANDOM_KIND
from tillworks.llm.sharding import assign_shards
from tillworks.llm.toxicity import score_toxicity
from tillworks.session import checkpoint_reliably, scratch_folder


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    metrics_df = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        prose_quality("text").alias("quality"),
    )
    mixed_df = recipe.apply_source_mix(
        checkpoint_reliably(metrics_df), col("size"), col("quality")
    )
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
        "source",
        "quality",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return recipe.tokenize(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a digest of the pattern matches.

    Offsets cover the full match, so the span of an assignment starts at its variable name. Spans remain sorted by
    start offset, because a name is too short for another span to start inside it.
    """

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(
                    ":", span["kind"], span["match_start"], span["end"]
                ),
            ),
            ",",
        )

    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    return recipe.find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in PATTERN_RULES),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a node classifier on synthetic layouts and use it to extract the main text of each page."""
    classifier = train_node_classifier(
        generate_labelled_pages(spark), scratch_folder(spark, "node-classifier")
    )
    pages_df = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages_df, classifier).withColumn(
        "n_chars", length("text").cast("long")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_jaccard_groups(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored_df = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        recipe.train_corpus_toxicity_model(spark, data_dir),
    )
    return scored_df.select(
        "doc_id",
        recipe.is_held_out(col("doc_id")).alias("held_out"),
        "score",
        "predicted",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and link count within its label, using a cosine similarity threshold of 0.93."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum that a loader needs to verify it.

    Shards are balanced by row count (``rows``). Changing the shard count reassigns all rows, so ``grown_shard`` is
    always null.
    """
    text = text_or_empty("text")
    entries_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(entries_df, recipe.SHARDS, entries_df.columns).select(
        *entries_df.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
