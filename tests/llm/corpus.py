"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "key",
    "slice",
    "node",
    "score",
    "spans",
    "shard",
    "copies",
    "_place",
    "order",
    "a.b",
)


def words(count: int, seed: int) -> list[str]:
    """Generate random pronounceable pseudo-words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfghklmnprstv" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def key(
    length: int, seed: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    """Generate a fake credential for testing."""
    return "".join(random.Random(seed).choices(alphabet, k=length))


def documents(spark, texts: list, clashing: bool = False):
    """Build a documents DataFrame from (id, text) pairs or from plain texts, which use their list index as the id."""
    rows = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    docs = make_df(spark, "doc_id long, text string", rows)
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def expected_link_groups(ids: list, edges: list[tuple[int, int]]) -> list[tuple]:
    """Return each row's (minimum id in its connected component, degree). Edges are pairs of indices into ``ids``."""
    components = [{index} for index in range(len(ids))]
    degrees = [0] * len(ids)
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for index in merged:
                components[index] = merged
    min_ids = [
        min((ids[index] for index in members if ids[index] is not None), default=None)
        for members in components
    ]
    return list(zip(min_ids, degrees))
