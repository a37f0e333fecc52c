"""Tests for the toxicity classifier. The toxic words are made up."""

import random

import pytest

from tests.llm.corpus import documents, make_text, words
from tests.support import make_df, collect_rows, collect_values
from tillworks.llm.toxicity import score_toxicity, train_toxicity_model

TOXIC_WORDS = ["zwurx", "quyblax", "jörx", "xycz"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_text(seed: int) -> tuple[str, int]:
    rng = random.Random(seed)
    tokens = words(rng.choice([10, 60, 400]), seed)
    toxic = int(rng.random() < 0.2)
    for _ in range(3 * toxic):
        tokens.insert(
            rng.randrange(len(tokens)),
            rng.choice(TOXIC_WORDS) + rng.choice(["", "es", "ing"]),
        )
    return " ".join(tokens), toxic


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*map(make_labelled_text, range(700)))
    docs = documents(
        spark,
        [*texts, (0, texts[0]), (None, "zwurx"), (900, None), (901, "")],
        clashing=True,
    )
    return docs, make_df(
        spark,
        LABELS_SCHEMA,
        [*enumerate(labels), (1, labels[1]), (None, 1), (2, None), (900, 0), (5000, 1)],
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training, examples_per_class=300)


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*map(make_labelled_text, range(1000, 1500)))
    predictions = collect_values(
        score_toxicity(documents(spark, list(texts)), model), "predicted"
    )
    assert (
        sum(prediction != label for prediction, label in zip(predictions, labels)) <= 2
    )


def test_score_uses_full_text_and_is_independent_of_other_rows(spark, model):
    long_text = make_text(200_000, 3)
    texts = [
        None,
        "",
        "zwu",
        "rx",
        long_text,
        f"{long_text} ZWURX, Quyblaxer! (JÖRX)",
        "zwurx xycz",
        "zwurx xycz",
    ]
    scored = score_toxicity(
        documents(spark, [(None, text) for text in texts], clashing=True), model
    )
    scores, predictions, passthrough_values = zip(
        *collect_rows(scored, "score", "predicted", "a.b")
    )
    assert predictions == (0, 0, 0, 0, 0, 1, 1, 1) and set(passthrough_values) == {
        "own"
    }
    assert (
        scores[0] == scores[1]
        and scores[-1] == scores[-2]
        and all(0 <= score <= 1 for score in scores)
    )
    assert collect_values(score_toxicity(documents(spark, ["rx"]), model), "score") == [
        scores[3]
    ]


def test_training_is_independent_of_partitioning(training, model):
    retrained = train_toxicity_model(
        *(df.repartition(5) for df in training), examples_per_class=300
    )
    assert (retrained.bias, retrained.weights.tolist()) == (
        model.bias,
        model.weights.tolist(),
    )


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_prediction_is_constant_when_a_class_is_missing(spark, labels, predicted):
    docs = documents(spark, ["one", "two"])
    scored = score_toxicity(
        docs, train_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert collect_values(scored, "predicted") == [predicted] * 2


def test_empty_input(spark, model):
    assert collect_rows(score_toxicity(documents(spark, []), model)) == []
