"""Production settings for the corpus operators, shared by the queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from tillworks.llm.batches import SLICE_BYTES
from tillworks.llm.bpe.coding import encode_documents
from tillworks.llm.bpe.vocabulary import load_vocabulary
from tillworks.llm.mixing import round_robin_weights, mix_sources
from tillworks.llm.secrets.markov import train_randomness_model
from tillworks.llm.secrets.samples import build_labelled_samples
from tillworks.llm.secrets.scan import scan_secrets
from tillworks.llm.toxicity import ToxicityModel, train_toxicity_model
from tillworks.session import set_defaults
from tillworks.sources.tables import table_path

SHARDS = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
# Override Spark's 64 MB default: copies of each batch are held in JVM off-heap memory and in each Python worker.
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table, including any extra columns.

    These tables have large rows, so this also applies :data:`ARROW_SETTINGS` unless already configured on the session.
    """
    set_defaults(spark, ARROW_SETTINGS)
    return spark.read.parquet(table_path(data_dir, name))


def apply_source_mix(docs: DataFrame, size: Column, quality: Column) -> DataFrame:
    """Mix sources with round-robin weights of 3, 1 and 2, a budget of 150% of the corpus and at most two epochs."""
    return mix_sources(
        docs,
        round_robin_weights(3, 1, 2),
        size,
        quality,
        budget_share=1.5,
        max_epochs=2,
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Scan ``docs`` for secrets, using a randomness model whose training data includes words from these documents."""
    return scan_secrets(docs, train_randomness_model(build_labelled_samples(docs)))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set. Documents with a null ID are never held out."""
    return coalesce(crc32(doc_id.cast("string")) % 5 == 0, lit(False))


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    docs, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity_model(docs, labels_df.filter(~is_held_out(col("doc_id"))))


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs``, adding a token count and a digest of the decoded text.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    vocabulary = load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return (
        encode_documents(docs, vocabulary, and_decode=True)
        .withColumns(summary_columns)
        .drop("decoded")
    )
