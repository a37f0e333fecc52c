r"""Vectorised pre-tokenization: split a batch of texts into the words within which BPE merges apply.

Special tokens are isolated first, and the remaining text is split to match the byte-level regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tillworks.llm.batches import code_points

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SPACE: "\t"}


class WordSplitter:
    """Finds word boundaries, caching the character class of each code point seen."""

    def __init__(self, special_tokens: Collection[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            b"|".join(re.escape(token.encode()) for token in longest_first) or b"(?!)"
        )
        self._known_classes = np.zeros(0x110000, np.uint8)

    def word_offsets(self, utf8: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offset of each word in the concatenated texts ``utf8``, followed by the final end offset."""
        chars = code_points(utf8)
        byte_offsets = np.flatnonzero(
            np.append(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80, True)
        )
        text_spans = pairwise(text_offsets.tolist())
        special_spans = [
            match.span()
            for start, end in text_spans
            for match in self._special.finditer(utf8, start, end)
        ]
        special_spans = np.searchsorted(byte_offsets, np.array(special_spans, np.int64))
        is_hard_boundary = np.zeros(len(chars) + 1, bool)
        is_hard_boundary[np.searchsorted(byte_offsets, text_offsets)] = True
        is_hard_boundary[special_spans] = True

        classes = self._classes(chars)
        is_word_start = is_hard_boundary.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word, and attach it to the word if it is a space (U+0020).
        is_whitespace = classes == _SPACE
        precedes_word = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        is_word_start[:-2] |= precedes_word
        is_word_start[1:-1] &= ~(precedes_word & (chars[:-1] == ord(" ")))

        _split_contractions(chars, is_word_start, is_hard_boundary)
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        return byte_offsets[np.flatnonzero(is_word_start)]

    def _classes(self, chars: np.ndarray) -> np.ndarray:
        classes = self._known_classes[chars]
        if classes.all():
            return classes
        for char in np.unique(chars[classes == _UNSEEN]):
            self._known_classes[char] = _classify_char(chr(char))
        return self._known_classes[chars]


def _classify_char(char: str) -> int:
    """Classify a character using the ``tokenizers`` library.

    Python, Java and ``tokenizers`` each use a different Unicode version, and token ids must match ``tokenizers``.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            char_class
            for char_class, example in _CHAR_CLASS_EXAMPLES.items()
            if len(pre_tokenize(example + char)) == 1
        ),
        _OTHER,
    )


def _split_contractions(
    chars: np.ndarray, is_word_start: np.ndarray, is_hard_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((chars == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[chars[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
