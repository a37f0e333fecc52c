"""End-to-end tests for the corpus pipeline. The toxic words and the credential are synthetic."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA, key, make_text
from tests.support import (
    make_arrow_table,
    collect_multiset,
    collect_rows,
    collect_values,
)
from tillworks.llm.recipe import TOKENIZER_FILE

SECRET = key(32, 1)
CLEAN_DOCS = {doc_id: make_text(80, doc_id) for doc_id in range(100)}
TOXIC_DOCS = {
    doc_id: f"{make_text(40, doc_id)} zwurx quyblax {make_text(40, -doc_id)}"
    for doc_id in range(100, 130)
}
EDGE_CASE_DOCS = [
    (200, None),
    (201, ""),
    (None, make_text(20, 202)),
    (203, make_text(60_000, 203)),
    (204, f"see {SECRET} here"),
]
DUPLICATE_DOCS = [
    (0, CLEAN_DOCS[0]),
    (205, CLEAN_DOCS[1]),
    (206, CLEAN_DOCS[2] + " more"),
]


def write_corpus(corpus_dir, docs, labels) -> str:
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    sources = ["web", "books", None]
    rows = [
        (
            doc_id,
            text,
            None,
            sources[(doc_id or 0) % 3],
            text and len(text) or 0,
            *["own"] * len(CONFLICTING_COLUMNS),
        )
        for doc_id, text in docs
    ]
    pq.write_table(make_arrow_table(schema, rows), corpus_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table("doc_id long, toxic int", labels),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(20, 125)]
    corpus_dir = write_corpus(
        tmp_path,
        [*CLEAN_DOCS.items(), *TOXIC_DOCS.items(), *EDGE_CASE_DOCS, *DUPLICATE_DOCS],
        labels,
    )
    monkeypatch.setattr(
        corpus_pipeline, "scratch_folder", lambda *_: f"{corpus_dir}/stages"
    )
    tokenized = corpus_pipeline.run(spark, corpus_dir).toArrow()
    non_toxic, deduplicated, redacted, mixed = (
        pq.read_table(f"{corpus_dir}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )

    for stage_output in (non_toxic, deduplicated, redacted, mixed):
        assert (
            stage_output.column_names
            == pq.read_schema(f"{corpus_dir}/documents.parquet").names
        )
        assert set(collect_rows(stage_output, *CONFLICTING_COLUMNS)) == {
            ("own",) * len(CONFLICTING_COLUMNS)
        }
    assert collect_multiset(non_toxic, "doc_id", "text") == collect_multiset(
        [*CLEAN_DOCS.items(), *EDGE_CASE_DOCS, *DUPLICATE_DOCS]
    )
    assert collect_multiset(deduplicated, "doc_id", "text") == collect_multiset(
        [*CLEAN_DOCS.items(), *EDGE_CASE_DOCS]
    )
    assert [
        (row[1], row[4])
        for row in collect_multiset(redacted) - collect_multiset(deduplicated)
    ] == [("see [SECRET] here", 17)]

    text_by_id = dict(collect_rows(redacted, "doc_id", "text"))
    assert set(collect_multiset(mixed)) <= set(collect_multiset(redacted)) and set(
        collect_multiset(mixed).values()
    ) == {1, 2}
    total_words, sampled_words = (
        sum(len((text or "").split()) for text in collect_values(docs, "text"))
        for docs in (redacted, mixed)
    )
    assert sampled_words == pytest.approx(1.5 * total_words, abs=30_000)

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    assert collect_multiset(tokenized, "doc_id") == collect_multiset(mixed, "doc_id")
    assert all(
        tokenizer.decode(ids) == (text_by_id[doc_id] or "")
        for doc_id, ids in collect_rows(tokenized, "doc_id", "token_ids")
    )


def test_empty_input(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []
    )
