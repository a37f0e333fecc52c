"""Load the tokens and merge rules of a byte-level BPE tokenizer from its ``tokenizer.json``."""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

NO_MERGE = np.iinfo(np.uint32).max

# Bytes that the tokenizer file maps to their own code points. The rest map, in order, to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables sent to every task. Their size depends only on the tokenizer, at about 30 bytes per token."""

    token_bytes: pa.Array
    byte_tokens: np.ndarray
    pairs_by_rank: pd.Index
    merged_by_rank: np.ndarray
    special_tokens: dict[str, int]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or :data:`NO_MERGE` if the pair has no merge rule."""
        pair_ranks = self.pairs_by_rank.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return pair_ranks.astype(np.uint32).reshape(left.shape)


def load_vocabulary(path: str) -> Vocabulary:
    """Load a local tokenizer file. Raise ``ValueError`` if it uses a normaliser or unsupported pre-tokenization."""
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_bpe(tokenizer)
    token_to_id = tokenizer["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in tokenizer["model"]["merges"]
    ]
    special_tokens = {
        token["content"]: token["id"] for token in tokenizer["added_tokens"]
    }

    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(0x100 + n): byte for n, byte in enumerate(non_printable)
    }
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in token_to_id.items()
        if token not in special_tokens
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    return Vocabulary(
        token_bytes=pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        ),
        byte_tokens=np.array(
            [token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        ),
        pairs_by_rank=pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            dtype=np.int64,
        ),
        merged_by_rank=np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        ),
        special_tokens=special_tokens,
    )


def _validate_byte_level_bpe(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_settings = [
        model["type"] != "BPE",
        tokenizer.get("normalizer"),
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(option)
            for option in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_settings):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
