"""Validate the corpus queries on the test tables against reference SQL, other libraries and held-out labels."""

import hashlib
import html
import os
import re
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    collect_multiset,
    collect_rows,
    run_sql,
)
from tillworks.llm import expected_sql, queries
from tillworks.llm.recipe import TOKENIZER_FILE


@pytest.fixture(scope="module")
def data_dir(scale):
    return scale("sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        collect_rows(
            run_sql(data_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
        )
    )


def test_source_targets_match_sql(spark, data_dir):
    expected = run_sql(data_dir, expected_sql.SOURCE_TARGETS)
    actual = collect_rows(queries.source_mix(spark, data_dir), *expected.column_names)
    assert sorted(actual) == [
        pytest.approx(row) for row in sorted(collect_rows(expected))
    ]


def test_secret_counts_match_sql_and_model_does_not_flag_prose(spark, data_dir):
    actual = assert_matches_sql(
        queries.secret_spans(spark, data_dir), data_dir, expected_sql.SECRET_COUNTS
    )
    assert {
        (bool(n_assign), bool(n_random))
        for n_assign, n_random in collect_rows(actual, "n_assign", "n_random")
    } == {
        (True, True),
        (False, False),
    }


def test_secret_spans_and_digests_use_full_matches(spark, tmp_path):
    # These credentials are fake.
    hex_secret = "f" * 24
    access_key = "AKIA" + "A" * 16
    random_key = "q7ZxK2vR9mWp4LdT8bYc1NhG"
    cases = [
        ("token=abcdef", (1, 0, 0), "assign:0:12", ""),
        ("🦔 token=abcde é 'API_Key' : 'abcdef'", (1, 0, 0), "assign:17:35", ""),
        (
            f"passwd: {hex_secret} secret={access_key}",
            (2, 1, 1),
            "assign:0:32,hex:8:32,assign:33:60,access:40:60",
            "",
        ),
        (f"my_password = {random_key}", (1, 0, 0), "assign:3:38", ",random:14:38"),
        ("", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    docs = make_arrow_table(
        "doc_id long, text string",
        [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)],
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            pattern_spans + model_spans,
        )
        for doc_id, (_, counts, pattern_spans, model_spans) in enumerate(cases)
    ]
    actual = queries.secret_spans(spark, str(tmp_path))
    assert (
        sorted(
            collect_rows(
                actual,
                "doc_id",
                "n_assign",
                "n_access",
                "n_hex",
                "base_sha256",
                "spans",
            )
        )
        == expected
    )


def test_near_duplicates_match_sql(spark, data_dir):
    actual = queries.near_duplicate_documents(spark, data_dir)
    assert_matches_sql(actual, data_dir, expected_sql.NEAR_DUPLICATE_DOCUMENTS)


def test_tokens_match_tokenizers_library(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )

    def build_expected_row(doc_id):
        ids = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert collect_multiset(
        queries.bpe_round_trip(spark, data_dir)
    ) == collect_multiset(list(map(build_expected_row, texts)))


def test_manifest_records_text_size_and_checksum(spark, data_dir, texts):
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert collect_multiset(
        queries.shard_manifest(spark, data_dir), "doc_id", "size", "text_crc32"
    ) == collect_multiset(expected)


def test_page_text_matches_article_element(spark, data_dir):
    def extract_article_text(page):
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in collect_rows(
            run_sql(data_dir, "SELECT page_id, html FROM pages")
        )
    ]
    assert collect_multiset(
        queries.page_texts(spark, data_dir), "page_id", "text"
    ) == collect_multiset(expected)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, scale):
    labels = dict(
        collect_rows(run_sql(scale("sf0.1"), "SELECT doc_id, toxic FROM labels"))
    )
    scores = collect_rows(queries.toxicity_scores(spark, scale("sf0.1")))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in scores
    )
    confusion_matrix = collect_multiset(
        [
            (labels.get(doc_id), predicted)
            for doc_id, held_out, _, predicted in scores
            if held_out
        ]
    )
    # The labels are noisy: 7 of the 97 held-out texts labelled toxic contain no insult.
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0] - 7
    )
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]
