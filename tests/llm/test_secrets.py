"""Tests for secret detection and redaction. All credentials are fake."""

import random
import re
import string

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import documents, key, make_text
from tests.support import make_df, get_physical_plan, collect_rows, collect_values
from tillworks.llm.secrets.markov import train_randomness_model
from tillworks.llm.secrets.samples import build_labelled_samples
from tillworks.llm.secrets.scan import redact_spans, scan_secrets

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def expected_pattern_spans(text: str | None) -> list[tuple]:
    text = text or ""
    spans = [
        (match.start(2), 0, "assign", match.end())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        (match.start(), 1, "access", match.end())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        (match.start(), 2, "hex", match.end())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        build_labelled_samples(
            documents(spark, [make_text(300, seed) for seed in range(20)])
        )
    )


def scan_spans(spark, model, texts) -> list[list[tuple]]:
    spans_per_doc = collect_values(
        scan_secrets(documents(spark, texts), model), "spans"
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in spans_per_doc
    ]


def test_pattern_spans_match_brute_force(spark, model):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "apikey",
        "to\N{KELVIN SIGN}en",
        ": ",
        "=",
        " = '",
        '"',
        " ",
        "\n",
        "abcde",
        "AKIA",
    ]
    fragments += [
        "0123456789ab",
        "ZZ99ZZ99",
        "\N{GRINNING FACE}",
        "é",
        "secret:",
        "token=",
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=200)) for _ in range(300)]
    texts += [
        None,
        "",
        "token: token: abcdefgh",
        "AKIA" + "1" * 15,
        "AKIA" + "1" * 24,
        "é token=abcdef " * 20_000,
    ]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_spans(spark, model, texts)
    ]
    assert actual == [expected_pattern_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_spans_exclude_key_name_and_break_ties_by_rule_order(spark, model):
    (spans,) = scan_spans(
        spark, model, [f"é token = '{key(32, 1, '0123456789abcdef')}'"]
    )
    assert spans == [("assign", 11, 43), ("hex", 11, 43), ("random", 11, 43)]


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    alphabets = [
        string.ascii_letters + string.digits + extra_chars
        for extra_chars in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        key(length, seed, alphabet)
        for seed, length in enumerate([24, 32, 40] * 10)
        for alphabet in alphabets
    ]
    identifiers = """getElementsByClassName AbstractSingletonProxyFactoryBean MAXIMUM_RETRY_INTERVAL_SECONDS
        internationalization Donaudampfschifffahrtsgesellschaft how-to-bake-sourdough-bread-2021 4111-1111-1111-1111
        com/questions/11227809/why-is-sorting-faster __attribute_warn_unused_result__ ------------------------
        XMLHttpRequestUpload xxxxxxxxxxxxxxxxxxxxxxxx usr/lib/python3/dist-packages convertUtf8ToUtf16String""".split()
    flagged = [
        ("random", 4, 4 + len(token)) in spans
        for token, spans in zip(
            keys, scan_spans(spark, model, [f"see {k}." for k in keys])
        )
    ]
    assert sum(flagged) >= 0.97 * len(keys)
    assert [
        identifier
        for identifier, spans in zip(identifiers, scan_spans(spark, model, identifiers))
        if spans
    ] == []


def test_markov_chains_fit_training_labels(spark):
    samples = [
        ("abababab", True),
        ("aabbaabb", False),
        (None, True),
        ("bbbb", None),
    ] * 20
    trained_model = train_randomness_model(
        make_df(spark, "token string, is_random boolean", samples)
    )
    tokens = make_df(spark, "token string", [("ababab",), ("aaabbb",), ("",), (None,)])
    alternating_score, repeated_score, empty_score, null_score = collect_values(
        tokens.select(trained_model.log_likelihood_ratio(col("token")).alias("nats")),
        "nats",
    )
    assert (
        alternating_score > 0 > repeated_score
        and empty_score == 0
        and null_score is None
    )


def test_redaction_replaces_each_secret_once_and_preserves_other_text(spark, model):
    hex_secret = key(40, 1, "0123456789abcdef")
    expected_by_text = {
        f'é token = "{hex_secret}" and {key(32, 2)}.': 'é token = "[SECRET]" and [SECRET].',
        f"password={hex_secret}.more🦔 passwd:letmein": "password=[SECRET]🦔 passwd:[SECRET]",
        hex_secret: "[SECRET]",
        key(300_000, 3): "[SECRET]",
        "é token=abcdef " * 50_000: "é token=[SECRET] " * 50_000,
        "\ufefftoken=abcdef\ufeff\0\ufffe": "\ufefftoken=[SECRET]\ufeff\0\ufffe",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    scanned = scan_secrets(
        documents(spark, [*expected_by_text, *expected_by_text], clashing=True), model
    )
    redacted = scanned.withColumn("text", redact_spans(col("text"), col("spans")))
    assert (
        collect_rows(redacted, "text", "a.b")
        == [(text, "own") for text in expected_by_text.values()] * 2
    )
    assert "Exchange" not in get_physical_plan(
        redacted
    ) and "Python" not in get_physical_plan(redacted)


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        collect_rows(
            scan_secrets(docs, train_randomness_model(build_labelled_samples(docs)))
        )
        == []
    )
