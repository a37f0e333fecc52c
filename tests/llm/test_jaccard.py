import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import documents, expected_link_groups, make_text, words
from tests.support import collect_multiset, collect_rows
from tillworks.llm.jaccard.incidence import hot_sample_fraction, find_hot_slots
from tillworks.llm.jaccard.join import find_jaccard_groups, deduplicate_documents
from tillworks.llm.jaccard.product import overlap_counts


def shingles(text: str | None, width: int) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_groups(
    rows: list[tuple], percent: int = 80, width: int = 5
) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text, width) for _, text in rows]

    def is_similar(left: frozenset, right: frozenset) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        )

    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]
    return [
        (doc_id, len(shingle_set), *group)
        for doc_id, shingle_set, group in zip(
            ids, shingle_sets, expected_link_groups(ids, edges)
        )
    ]


def make_varied_corpus() -> list[tuple]:
    rng, texts = random.Random(2), []
    for seed, (length, num_variants) in enumerate(
        [(6, 5), (14, 12), (30, 25), (64, 30), (70, 150), (400, 20)]
    ):
        for _ in range(num_variants):
            tokens = words(length, seed)[rng.randint(0, 2) :] + words(
                rng.randint(0, 3), rng.randrange(5)
            )
            for _ in range(rng.randint(0, 1 + length // 60)):
                tokens[rng.randrange(len(tokens))] = rng.choice(words(9, 99))
            texts.append(" ".join(tokens))
    sliding_window_tokens = words(400, 50)
    texts += [
        " ".join(sliding_window_tokens[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [
        f"{make_text(60, 60)} {make_text(rng.randint(0, 40), 100 + seed)}"
        for seed in range(80)
    ]
    texts += [
        "a b c d e f g h",
        "A\tB c  d e f g h i",
        "É b",
        "é b",
        "é B",
        "é",
        "la " * 9,
        "la " * 5,
        "la " * 4,
    ]
    texts += ["copy"] * 90 + [None, None, "", " \n"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return (
        rows
        + rows[:20]
        + [(None, "copy"), (None, "alone"), (3, make_text(30, 70)), (None, None)]
    )


@pytest.mark.parametrize(
    "percent, width, block_rows", [(80, 5, 512), (80, 5, 7), (50, 2, 20)]
)
def test_groups_and_link_counts_match_brute_force(spark, percent, width, block_rows):
    rows = make_varied_corpus()
    groups_df = find_jaccard_groups(
        documents(spark, rows, clashing=True).repartition(3),
        percent / 100,
        width,
        block_rows,
    )
    assert collect_multiset(groups_df) == collect_multiset(
        brute_force_groups(rows, percent, width)
    )


@pytest.mark.parametrize("count", [0, 10**6, 10**9, 10**12])
def test_shingle_shared_by_a_million_texts_is_sufficiently_sampled_at_any_scale(count):
    assert 20 <= 10**6 * hot_sample_fraction(count) <= 10**6


def test_only_high_frequency_shingles_are_hot(spark):
    texts = [
        f"{make_text(24, 0)} word{seed} {make_text(50, seed)}" for seed in range(1, 40)
    ]
    assert (
        find_hot_slots(
            documents(spark, [*texts, *[make_text(30, 99)] * 3, None]), 5
        ).sum()
        == 20
    )


def test_overlap_counts_match_dense_matrix_product():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((num_rows, 300)) < np.linspace(0, 1, 300) ** 3
        for num_rows in (40, 25)
    )
    actual = overlap_counts(
        left.nonzero()[1], left.sum(axis=1), right.nonzero()[1], right.sum(axis=1)
    )
    assert (actual == left.astype(int) @ right.T.astype(int)).all()


def test_deduplicate_keeps_exactly_one_row_per_group(spark):
    long_text = make_text(300_000, 1)
    short_text = make_text(50, 2)
    expected_rows = [
        (1, long_text),
        (2, short_text),
        (2, make_text(50, 3)),
        (None, make_text(50, 4)),
        (5, None),
        (5, None),
        (6, ""),
    ]
    duplicate_rows = [
        (9, long_text + " more"),
        (2, short_text),
        (None, short_text),
        (3, short_text.upper()),
        (None, make_text(50, 4)),
    ]
    docs = documents(spark, duplicate_rows + expected_rows, clashing=True)
    deduplicated_df = deduplicate_documents(docs)
    assert deduplicated_df.columns == docs.columns and collect_multiset(
        deduplicated_df, "doc_id", "text"
    ) == collect_multiset(expected_rows)


def test_empty_input_and_null_text(spark):
    assert collect_rows(find_jaccard_groups(documents(spark, []))) == []
    assert collect_rows(find_jaccard_groups(documents(spark, [None]))) == [(0, 0, 0, 0)]
