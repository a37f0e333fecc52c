"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its result is
checkpointed as Parquet to the cluster's shared storage and read back, so losing an executor reruns at most one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillworks.llm import recipe
from tillworks.llm.columns import pack_columns, unpack_columns, word_count
from tillworks.llm.jaccard.join import deduplicate_documents
from tillworks.llm.mixing import prose_quality, explode_copies
from tillworks.llm.secrets.scan import redact_spans
from tillworks.llm.toxicity import score_toxicity
from tillworks.session import build_session, scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows predicted to be toxic by a classifier trained on the documents and labels in ``sf_dir``.

    Rows with null or empty text are always kept. Duplicate rows get the same prediction.
    """
    scored_df = score_toxicity(
        pack_columns(docs, text=col("text")),
        recipe.train_corpus_toxicity_model(spark, sf_dir),
    )
    return unpack_columns(
        scored_df.filter(
            (col("predicted") == 0) | col("text").isNull() | (col("text") == "")
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group (five-word shingles, Jaccard similarity >= 0.8).

    Exactly one row is kept per group, even with duplicate rows or null ids. Null and blank texts are always kept.
    """
    return deduplicate_documents(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. Other rows, including null texts, are unchanged."""
    scanned_df = recipe.find_secrets(
        pack_columns(docs, doc_id=col("doc_id"), text=col("text"))
    )
    redacted_df = scanned_df.withColumn("text", redact_spans(col("text"), col("spans")))
    redacted_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return unpack_columns(
        redacted_df.withColumn(
            "row", when(size("spans") > 0, redacted_row).otherwise(col("row"))
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to the source mix, emitting zero to two copies of each with its original id.

    A null source is treated as a separate source, and null or blank text has size 0.
    """
    packed_df = pack_columns(docs, **{name: col(name) for name in ("doc_id", "source")})
    return unpack_columns(
        explode_copies(
            recipe.apply_source_mix(
                packed_df, word_count("row.text"), prose_quality("row.text")
            )
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count, and digests of the ids and of the decoded text.

    Null text yields no tokens. Other columns pass through unless an output column has the same name.
    """
    return recipe.tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    checkpoint_dir = scratch_folder(spark, "corpus")
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from a shell or spark-submit."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "input_folder", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_folder", help="a new folder for the tokenized mix")
    args = parser.parse_args()
    run(build_session(), args.input_folder).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
