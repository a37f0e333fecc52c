"""Apply BPE merges to the bytes of each word, lowest rank first, breaking ties by leftmost position."""

import heapq

import numpy as np

from tillworks.llm.bpe.vocabulary import NO_MERGE, Vocabulary

# Scanning for the minimum rank is quadratic in word length, so longer words use a heap.
SHORT_WORD_BYTES = 512
MERGED_SENTINEL = -1


def merge_words(data: bytes, offsets: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Merge the words at ``offsets`` and return, per byte, the token id starting there or :data:`MERGED_SENTINEL`."""
    tokens = vocabulary.byte_tokens[np.frombuffer(data, np.uint8)]
    starts = offsets[:-1].astype(np.int32)
    lengths = np.diff(offsets)
    is_short = lengths <= SHORT_WORD_BYTES
    _merge_by_rank_arrays(tokens, starts[is_short], lengths[is_short], vocabulary)
    for start, length in zip(starts[~is_short], lengths[~is_short]):
        tokens[start : start + length] = _merge_by_heap(
            tokens[start : start + length].tolist(), vocabulary
        )
    return tokens


def _merge_by_rank_arrays(
    tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> None:
    """Merge words in place, storing each as one row of token boundaries and one row of adjacent-pair ranks.

    Words with the same token count are processed in one vectorised step: find the minimum rank, delete its boundary
    and update the ranks on either side. They then have one token fewer, and the next step also includes the words
    that start with that count.
    """
    max_length = int(lengths.max(initial=1))
    bounds = np.empty((0, max_length), np.int32)
    ranks = np.empty((0, max_length - 1), np.uint32)
    for num_tokens in range(max_length, 1, -1):
        new_bounds = starts[lengths == num_tokens, None] + np.arange(
            num_tokens, dtype=np.int32
        )
        bounds = np.concatenate([bounds, new_bounds])
        ranks = np.concatenate(
            [
                ranks,
                vocabulary.ranks(tokens[new_bounds[:, :-1]], tokens[new_bounds[:, 1:]]),
            ]
        )

        merge_idx = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_idx)), merge_idx]
        active_rows = np.flatnonzero(min_ranks != NO_MERGE)
        merge_idx = merge_idx[active_rows]
        tokens[bounds[active_rows, merge_idx]] = vocabulary.merged_by_rank[
            min_ranks[active_rows]
        ]
        tokens[bounds[active_rows, merge_idx + 1]] = MERGED_SENTINEL
        bounds = _delete_per_row(bounds.take(active_rows, axis=0), merge_idx + 1)
        ranks = _delete_per_row(ranks.take(active_rows, axis=0), merge_idx)

        for pair_idx in (merge_idx - 1, merge_idx):
            rows = np.flatnonzero((pair_idx >= 0) & (pair_idx < num_tokens - 2))
            pair_idx = pair_idx[rows]
            ranks[rows, pair_idx] = vocabulary.ranks(
                tokens[bounds[rows, pair_idx]], tokens[bounds[rows, pair_idx + 1]]
            )


def _delete_per_row(matrix: np.ndarray, column_indices: np.ndarray) -> np.ndarray:
    """Return the matrix with one element removed from each row, at that row's column index."""
    return np.where(
        np.arange(matrix.shape[1] - 1) < column_indices[:, None],
        matrix[:, :-1],
        matrix[:, 1:],
    )


def _merge_by_heap(tokens: list[int], vocabulary: Vocabulary) -> list[int]:
    length = len(tokens)
    pairs = vocabulary.pairs_by_rank
    prev_idx = list(range(-1, length))
    next_idx = list(range(1, length + 1))

    def get_rank(left: int) -> int | None:
        if left < 0 or tokens[left] == MERGED_SENTINEL or next_idx[left] == length:
            return None
        pair_key = tokens[left] << 32 | tokens[next_idx[left]]
        return pairs.get_loc(pair_key) if pair_key in pairs else None

    heap = sorted(
        rank * length + left
        for left in range(length)
        if (rank := get_rank(left)) is not None
    )
    while heap:
        rank, left = divmod(heapq.heappop(heap), length)
        if get_rank(left) != rank:
            continue
        right = next_idx[left]
        tokens[left], tokens[right] = (
            int(vocabulary.merged_by_rank[rank]),
            MERGED_SENTINEL,
        )
        next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
        for pair_start in (prev_idx[left], left):
            if (rank := get_rank(pair_start)) is not None:
                heapq.heappush(heap, rank * length + pair_start)
    return tokens
