"""Score tokens by the log-likelihood ratio of two character-level Markov chains: random strings vs. identifiers."""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    get,
    lit,
    position,
    regexp_extract_all,
    transform,
)

from tillworks.llm.columns import evaluate_once, long_array_literal

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(_CHARACTER_CLASSES)
# A state is a character's 1-based index in ALPHABET. State 0 represents the start and any out-of-alphabet character.
_STATES = len(ALPHABET) + 1
_STATE_TO_CLASS = [
    "^",
    *(char_class for char_class in _CHARACTER_CLASSES for _ in char_class),
]
_UNITS_PER_NAT = 1000
# Interpolation weight of the character-class backoff model, which keeps every transition probability above zero.
_BACKOFF_WEIGHT = 0.15


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for every state transition, in thousandths of a nat."""

    step_ratios: tuple[int, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the token's total log-likelihood ratio in nats: positive if likely random, negative if ordinary."""
        ratios = long_array_literal(self.step_ratios)
        total = aggregate(
            _encode_transitions(token),
            lit(0).cast("long"),
            lambda acc, transition: acc + ratios[transition],
        )
        return total / _UNITS_PER_NAT


def train_randomness_model(samples_df: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on ``token`` values labelled by ``is_random``, ignoring rows where either is null.

    Transitions are counted in Spark. The driver collects one count per chain and state pair, fewer than 9,000 rows.
    """
    transitions_df = samples_df.filter(col("is_random").isNotNull()).select(
        "is_random", explode(_encode_transitions(col("token")))
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions_df.groupBy(*transitions_df.columns).count().collect()
    ):
        counts[is_random][divmod(transition, _STATES)] = count
    probability_pairs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(
            round(_UNITS_PER_NAT * math.log(p_random / p_ordinary))
            for p_random, p_ordinary in probability_pairs
        )
    )


def _encode_transitions(token: Column) -> Column:
    """Encode each character's (previous state, current state) transition as a single integer."""
    states = transform(
        regexp_extract_all(token, lit("(?s)."), 0),
        lambda char: position(char, lit(ALPHABET)),
    )

    def encode_pairs(state_array: Column) -> Column:
        return transform(
            state_array,
            lambda state, i: coalesce(get(state_array, i - 1), lit(0)) * _STATES
            + state,
        )

    return evaluate_once(states, encode_pairs)


def _transition_probabilities(counts: Counter) -> list[float]:
    state_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (from_state, to_state), count in counts.items():
        state_totals[from_state] += count
        class_totals[_STATE_TO_CLASS[from_state]] += count
        class_pair_counts[
            _STATE_TO_CLASS[from_state], _STATE_TO_CLASS[to_state]
        ] += count

    def estimate_probability(from_state: int, to_state: int) -> float:
        from_class = _STATE_TO_CLASS[from_state]
        to_class = _STATE_TO_CLASS[to_state]
        p_class = (class_pair_counts[from_class, to_class] + 1) / (
            class_totals[from_class] + len(_CHARACTER_CLASSES) + 1
        )
        p_backoff = p_class / len(to_class)
        p_bigram = (counts[from_state, to_state] + p_backoff) / (
            state_totals[from_state] + 1
        )
        return _BACKOFF_WEIGHT * p_backoff + (1 - _BACKOFF_WEIGHT) * p_bigram

    return [
        estimate_probability(from_state, to_state)
        for from_state in range(_STATES)
        for to_state in range(_STATES)
    ]
