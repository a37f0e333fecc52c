import hashlib
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_text
from tests.support import make_df, get_physical_plan, collect_rows, collect_values
from tillworks.llm.bpe.coding import (
    decode_documents,
    decode_ids,
    encode_documents,
    encode_texts,
)
from tillworks.llm.bpe.vocabulary import load_vocabulary
from tillworks.llm.bpe.words import WordSplitter
from tillworks.llm.recipe import TOKENIZER_FILE

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ve",
    "m",
    "l",
    "d",
    "S",
    " ",
    "  ",
    "\n",
    "\t",
    "\x85",
    "\xa0",
    "\x1c",
    "\0",
    "1",
    "²",
    "!",
]
EDGE_CASE_FRAGMENTS += [
    "é",
    "中",
    "\N{GRINNING FACE}",
    "\N{COMBINING ACUTE ACCENT}",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
    "the",
    "aa",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def vocabulary(path):
    return load_vocabulary(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def reference_token_ids(tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_token_ids_match_reference_tokenizer(vocabulary, library, texts):
    ids = encode_texts(
        pa.array(texts), vocabulary, WordSplitter(vocabulary.special_tokens)
    )
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert decode_ids(ids, vocabulary).to_pylist() == texts


def test_tokens_do_not_cross_text_boundaries(vocabulary, library):
    texts = ["a <|end", "oftext|> it'", "s ", "word", "s", "", "\n", "\nx"]
    ids = encode_texts(
        pa.array(texts), vocabulary, WordSplitter(vocabulary.special_tokens)
    )
    assert ids.to_pylist() == reference_token_ids(library, texts)


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    texts = [
        None,
        "",
        "same",
        "same",
        "a" * 512,
        "a" * 513,
        " " * 3000,
        "中" * 900,
        make_text(8000, 1).replace(" ", ""),
    ]
    texts += [make_text(1000, 2) * 900, "after the long one"]
    encoded_df = encode_documents(
        documents(spark, [(None, text) for text in texts], clashing=True),
        vocabulary,
        and_decode=True,
    )
    expected = reference_token_ids(library, texts)
    assert collect_rows(encoded_df, "token_ids", "ids_sha256", "decoded", "a.b") == [
        (
            ids,
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            text or "",
            "own",
        )
        for ids, text in zip(expected, texts)
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert collect_rows(encode_documents(documents(spark, []), vocabulary)) == []


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, vocabulary, library):
    id_lists = [[15496, 50256, 995], [47249], [47249, 32, 222], [99_999, 32], []]
    df = make_df(
        spark,
        "token_ids array<long>, text string",
        [(ids, "old") for ids in [*id_lists, None, [None, -1, 32]]],
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_values(decode_documents(df, vocabulary), "text") == [
        *expected,
        "",
        "A",
    ]


def test_load_vocabulary_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
