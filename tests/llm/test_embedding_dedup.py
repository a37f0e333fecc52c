import math
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import expected_link_groups, with_conflicting_columns
from tests.support import collect_multiset, make_df, collect_rows
from tillworks.llm.embedding_dedup import (
    StableHashes,
    collision_probability,
    find_near_duplicate_vectors,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vector_at_cosine(vector: np.ndarray, cosine: float, rng) -> np.ndarray:
    """Return a vector of random magnitude with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    return (
        unit * cosine
        + orthogonal / np.linalg.norm(orthogonal) * math.sqrt(1 - cosine**2)
    ) * rng.uniform(0.1, 10)


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = zip(*rows)
    vectors = [np.array(vector or [], np.float32).astype(float) for vector in vectors]
    unit_vectors = [
        (
            vector / np.linalg.norm(vector)
            if np.isfinite(vector).all() and vector.any()
            else None
        )
        for vector in vectors
    ]
    valid_indices = [
        i
        for i, unit in enumerate(unit_vectors)
        if unit is not None and labels[i] is not None
    ]
    edges = [
        (i, j)
        for i, j in combinations(valid_indices, 2)
        if labels[i] == labels[j]
        and len(unit_vectors[i]) == len(unit_vectors[j])
        and unit_vectors[i] @ unit_vectors[j] >= 0.93
    ]
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (min_id, degree) in zip(ids, expected_link_groups(ids, edges))
    ]


@pytest.mark.parametrize("block_rows", [512, 16])
def test_groups_and_link_counts_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    random_vectors = list(rng.standard_normal((200, 32)))
    dense_cluster = [
        make_vector_at_cosine(random_vectors[0], 0.995, rng) for _ in range(100)
    ] + [random_vectors[0]] * 60
    arc_vectors = [
        np.array([math.cos(step * 0.25), math.sin(step * 0.25), 0])
        for step in range(12)
    ]
    rows = [
        (i, vector.tolist(), 1)
        for i, vector in enumerate(random_vectors + dense_cluster + arc_vectors)
    ]
    base_vector = rows[1][1]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [None, *base_vector[1:]],
        [math.nan, *base_vector[1:]],
        [-math.inf, *base_vector[1:]],
    ] * 2
    rows += [(1000 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (2000, base_vector, 2),
        (2001, base_vector, None),
        (2002, base_vector, None),
        (None, base_vector, 1),
        rows[2],
        (None, [3e38, 3e38], 1),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    assert collect_multiset(
        find_near_duplicate_vectors(vectors_df, block_rows=block_rows)
    ) == collect_multiset(brute_force_groups(rows))


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng, rows = np.random.default_rng(2), []
    for i, vector in enumerate(rng.standard_normal((1200, 64))):
        neighbour = make_vector_at_cosine(vector, 0.9301 if i < 600 else 0.9299, rng)
        rows += [
            (2 * i, vector.tolist(), i % 2),
            (2 * i + 1, neighbour.tolist(), i % 2),
        ]
    linked_ids = [
        vec_id
        for vec_id, n_links in collect_rows(
            find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, rows)),
            "vec_id",
            "n_links",
        )
        if n_links
    ]
    assert max(linked_ids) < 1200 and len(linked_ids) >= 0.97 * 1200


@pytest.mark.parametrize("group_size", [0, 10**4, 10**9])
def test_lsh_tuning_meets_recall_target_with_small_buckets_at_any_scale(group_size):
    hashes = StableHashes.tuned(0.93, 0.99, group_size)
    p_near, p_far = (
        collision_probability(distance, hashes.quantum) ** hashes.projections
        for distance in (0.14**0.5, 2**0.5)
    )
    assert 1 - (1 - p_near) ** hashes.tables >= 0.99 and p_far * group_size <= 0.1


def test_empty_input(spark):
    assert (
        collect_rows(find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, [])))
        == []
    )
