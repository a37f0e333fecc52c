"""Verify that operators produce the same results, models and archives when tasks fail and are retried."""

from datetime import datetime

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from tests.llm.corpus import documents, make_text
from tests.support import collect_multiset, make_df
from tillworks.llm import recipe
from tillworks.llm.columns import word_count
from tillworks.llm.embedding_dedup import find_near_duplicate_vectors
from tillworks.llm.jaccard.join import find_jaccard_groups
from tillworks.llm.mixing import prose_quality
from tillworks.llm.secrets.markov import train_randomness_model
from tillworks.llm.secrets.samples import build_labelled_samples
from tillworks.llm.sharding import assign_shards
from tillworks.llm.syncmers import fingerprint_documents, find_shared_passages
from tillworks.llm.toxicity import train_toxicity_model
from tillworks.llm.warc.records import to_warc_records, hash_records, write_archive
from tillworks.session import checkpoint_reliably


def with_task_failures(df):
    """Make each task fail after emitting its last row, then emit the same rows in reverse order on retry."""

    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            raise ConnectionError
        for batch in reversed(list(batches)):
            yield batch.take(np.arange(len(batch))[::-1])

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture(scope="module")
def docs(spark):
    texts = [make_text(60, i % 40) + " more" * (i // 60) for i in range(120)]
    df = documents(spark, [*texts, (0, texts[0]), (None, texts[1]), (200, None)])
    return checkpoint_reliably(
        df.withColumn("source", (col("doc_id") % 3).cast("string")).repartition(2)
    )


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda docs: recipe.apply_source_mix(
                docs, word_count("text"), prose_quality("text")
            ),
            id="mixing",
        ),
        pytest.param(lambda docs: assign_shards(docs, 4), id="sharding"),
        pytest.param(find_jaccard_groups, id="jaccard"),
        pytest.param(recipe.tokenize, id="tokenizing"),
        pytest.param(
            lambda docs: find_shared_passages(fingerprint_documents(docs)),
            id="fingerprints",
        ),
    ],
)
def test_task_retries_do_not_change_operator_output(docs, operator):
    assert collect_multiset(operator(with_task_failures(docs))) == collect_multiset(
        operator(docs)
    )


def test_task_retries_do_not_change_secret_model(docs):
    retried, baseline = (
        train_randomness_model(build_labelled_samples(df, 20, 100))
        for df in (with_task_failures(docs), docs)
    )
    assert retried == baseline


def test_task_retries_do_not_change_toxicity_model(docs):
    labels = docs.select(
        "doc_id", col("text").endswith(" more").cast("int").alias("toxic")
    )
    retried = train_toxicity_model(with_task_failures(docs), with_task_failures(labels))
    baseline = train_toxicity_model(docs, labels)
    assert len(baseline.grams) and (retried.bias, retried.weights.tolist()) == (
        baseline.bias,
        baseline.weights.tolist(),
    )


def test_task_retries_archive_each_record_exactly_once(spark, docs, tmp_path):
    pages = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    digests = []
    for name, df in (("retried", with_task_failures(pages)), ("plain", pages)):
        write_archive(to_warc_records(df, datetime(2024, 1, 1)), str(tmp_path / name))
        digests.append(
            collect_multiset(hash_records(spark, str(tmp_path / name)), "digest")
        )
    assert digests[0] == digests[1] and digests[0].total() == pages.count()


def test_task_retries_do_not_drop_or_duplicate_similarity_edges(spark):
    rng = np.random.default_rng(3)
    embeddings = np.repeat(
        rng.standard_normal((30, 32)), 3, axis=0
    ) + 0.02 * rng.standard_normal((90, 32))
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(embeddings)]
    vectors = checkpoint_reliably(
        make_df(
            spark, "vec_id long, embedding array<float>, label int", rows
        ).repartition(2)
    )
    expected = [
        (vec_id, 2, vec_id - vec_id % 3, vec_id % 3 == 0) for vec_id in range(90)
    ]
    assert collect_multiset(
        find_near_duplicate_vectors(with_task_failures(vectors))
    ) == collect_multiset(expected)
