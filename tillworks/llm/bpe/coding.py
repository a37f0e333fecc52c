"""BPE encoding and decoding of DataFrames. Rows are processed independently, with no shuffle or deduplication.

Each DataFrame function replaces its input column with its result columns. Other columns pass through unless a result
column has the same name. Empty input produces empty output.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from tillworks.llm.batches import (
    to_binary_array,
    concat_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    map_column_in_arrow,
    sanitize_utf8,
)
from tillworks.llm.bpe.merging import MERGED_SENTINEL, merge_words
from tillworks.llm.bpe.vocabulary import Vocabulary
from tillworks.llm.bpe.words import WordSplitter

# Encoding uses about 35 bytes of array memory per input byte in a slice.
_BYTES_PER_SLICE = 1 << 20
_IDS_PER_SLICE = 1 << 20
_ENCODED_SCHEMA = "token_ids array<int>, ids_sha256 string"


def encode_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, and_decode: bool = False
) -> DataFrame:
    """Encode each full ``text`` into ``token_ids``, and hash the ids as little-endian 32-bit ints into ``ids_sha256``.

    No special tokens are added, but any that appear in the text are mapped to their ids. Null text is treated as empty
    and has no ids. With ``and_decode``, the same pass also decodes the ids into ``decoded`` for a round-trip check.
    """
    splitter = WordSplitter(vocabulary.special_tokens)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = encode_texts(texts, vocabulary, splitter)
        return [
            ids,
            _hash_token_ids(ids),
            *([decode_ids(ids, vocabulary)] if and_decode else []),
        ]

    result_ddl = _ENCODED_SCHEMA + ", decoded string" * and_decode
    return map_column_in_arrow(
        docs_df, "text", sanitize_utf8("text"), encode, result_ddl, _BYTES_PER_SLICE
    )


def decode_documents(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``text``, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and incomplete UTF-8 sequences
    become U+FFFD.
    """

    def decode(id_lists: pa.ListArray) -> list[pa.Array]:
        return [decode_ids(id_lists, vocabulary)]

    return map_column_in_arrow(
        df,
        "token_ids",
        coalesce("token_ids", array()),
        decode,
        "text string",
        _IDS_PER_SLICE,
    )


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, splitter: WordSplitter
) -> pa.ListArray:
    """Encode each text into token ids. Words are deduplicated, so merges run only once per distinct word."""
    utf8, text_offsets = concat_bytes(texts)
    word_offsets = splitter.word_offsets(utf8, text_offsets)
    words = to_binary_array(word_offsets, utf8).dictionary_encode()

    data, offsets = concat_bytes(words.dictionary)
    tokens = merge_words(data, offsets, vocabulary)
    for special_token, token_id in vocabulary.special_tokens.items():
        if (word_idx := words.dictionary.index(special_token.encode()).as_py()) >= 0:
            tokens[offsets[word_idx] : offsets[word_idx + 1]] = MERGED_SENTINEL
            tokens[offsets[word_idx]] = token_id

    is_token = tokens != MERGED_SENTINEL
    token_offsets = lengths_to_offsets(is_token)[offsets]
    word_indices = words.indices.to_numpy()
    token_counts = np.diff(token_offsets)[word_indices]
    ids = tokens[is_token][concat_ranges(token_offsets[word_indices], token_counts)]
    return to_list_array(
        lengths_to_offsets(token_counts)[np.searchsorted(word_offsets, text_offsets)],
        ids,
    )


def decode_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    """Decode each list of token ids into a string."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.token_bytes)))
    data, token_offsets = concat_bytes(vocabulary.token_bytes.take(valid_ids))
    offsets = token_offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
    return pa.array(
        [
            data[start:end].decode(errors="replace")
            for start, end in zip(offsets, offsets[1:])
        ],
        pa.string(),
    )


def _hash_token_ids(id_lists: pa.ListArray) -> pa.StringArray:
    ids = id_lists.values.to_numpy().astype("<u4")
    offsets = id_lists.offsets.to_numpy()
    return pa.array(
        [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in zip(offsets, offsets[1:])
        ],
        pa.string(),
    )
