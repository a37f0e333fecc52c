"""Build the rows of the document-by-n-gram incidence matrix for a slice of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillworks.llm.batches import lengths_to_offsets, concat_ranges

# Odd multipliers with well-mixed bits: the golden ratio constant and a SplitMix64 constant.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class ShingleSets(NamedTuple):
    """Each text's distinct shingles as concatenated 64-bit ``hashes``, with the size and hash key of each set."""

    hashes: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text into its set of ``width``-word shingles, lowercasing ASCII letters only.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    word_hashes, word_counts = _hash_words(texts)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    word_hashes = np.insert(
        word_hashes, np.repeat(lengths_to_offsets(word_counts)[1:], padding), 0
    )
    word_counts = word_counts + padding

    rolling_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for i in range(width):
        rolling_hashes *= _STEP
        rolling_hashes += word_hashes[i : i + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, 0)
    hashes = rolling_hashes[
        concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    ]
    for _ in range(2):
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MIX

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    hashes, offsets = (
        hashes[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )
    keys = [
        xxhash.xxh3_64_intdigest(hashes[start:end])
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    ]
    return ShingleSets(
        hashes, np.diff(offsets), np.array(keys, np.uint64).view(np.int64)
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded_words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    unique_words = encoded_words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return (
        hashes[encoded_words.indices.to_numpy()],
        word_lists.value_lengths().fill_null(0).to_numpy(),
    )
