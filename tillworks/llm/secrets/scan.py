"""Secret detection and redaction. Both are implemented as column expressions and require no shuffle."""

import codecs
import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    concat,
    decode,
    encode,
    exists,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tillworks.llm.columns import evaluate_once, prefix_scan, text_or_empty
from tillworks.llm.secrets.markov import RandomnessModel


class SecretRule(NamedTuple):
    """Detection rule for one ``kind`` of secret.

    ``pattern`` must have a single capture group at the end of the match. The captured value is reported as a secret
    if it satisfies the ``accepts`` predicate.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda secret: lit(True)


PATTERN_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda secret: length(secret) >= 6,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]{16,})"),
    SecretRule("hex", r"([0-9a-f]{24,})"),
)
RANDOM_KIND = "random"

_UTF32_BYTES = 4


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_nats: float = 10.0,
) -> DataFrame:
    """Add a ``spans`` column locating the secrets in the full ``text``, sorted by start offset and then by rule.

    In addition to :data:`PATTERN_RULES`, any token of at least ``min_length`` key characters is reported with kind
    ``random`` if its log-likelihood ratio (random vs. identifier) under ``model`` is at least ``min_nats``. Each rule
    yields its leftmost non-overlapping matches; spans of different kinds may overlap. A span holds the ``kind`` and
    the ``start`` and exclusive ``end`` of the secret in code points. A prefix such as ``token=`` is excluded from the
    secret but included in the full match, which runs from ``match_start`` to the same ``end``.

    Null or empty text has no spans. Rows are processed independently, so duplicates and other columns are preserved,
    except that an existing ``spans`` column is overwritten.
    """
    randomness_rule = SecretRule(
        RANDOM_KIND,
        rf"([A-Za-z0-9+/_-]{{{min_length},}}={{0,2}})",
        lambda token: model.log_likelihood_ratio(rtrim(token, lit("="))) >= min_nats,
    )
    rules = (*PATTERN_RULES, randomness_rule)
    kinds = lit([rule.kind for rule in rules])

    def to_span(match: Column) -> Column:
        offsets = (
            match[field].alias(field) for field in ("start", "end", "match_start")
        )
        return struct(kinds[match["rule"]].alias("kind"), *offsets)

    matches = concat(
        *(
            _find_matches(text_or_empty("text"), rule, index)
            for index, rule in enumerate(rules)
        )
    )
    return docs.withColumn("spans", transform(sort_array(matches), to_span))


def redact_spans(text: Column, spans: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace each span in ``text`` with ``placeholder``. ``spans`` must be sorted as by :func:`scan_secrets`.

    Overlapping spans share one placeholder, and null text stays null. The text is sliced as UTF-32 for constant-time
    offset lookup; with UTF-8, every slice would rescan the characters from the start.
    """

    def replace_spans(utf32: Column, running_max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(running_max_ends, index - 1), lit(0))
            gap = substr(
                utf32,
                prev_end * _UTF32_BYTES + 1,
                (span["start"] - prev_end) * _UTF32_BYTES,
            )
            return when(
                span["start"] >= prev_end, concat(_decode_utf32(gap), lit(placeholder))
            )

        suffix = substr(utf32, array_max(running_max_ends) * _UTF32_BYTES + 1)
        return concat(
            array_join(transform(spans, build_segment), ""), _decode_utf32(suffix)
        )

    def redact_utf32(utf32: Column) -> Column:
        return evaluate_once(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: replace_spans(utf32, max_ends),
        )

    return when(
        size(spans) > 0, evaluate_once(encode(text, "UTF-32"), redact_utf32)
    ).otherwise(text)


def _decode_utf32(utf32: Column) -> Column:
    """Decode UTF-32 bytes. The decoder strips a leading byte order mark, so prepend one to preserve the text's own."""
    return decode(concat(lit(codecs.BOM_UTF32_BE), utf32), "UTF-32")


def _find_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the offsets of the matches that ``rule`` accepts.

    Spark returns regex matches without offsets, so they are computed as the cumulative length of the text segments
    that end at each match.
    """

    def locate_matches(secrets: Column) -> Column:
        segments = regexp_extract_all(text, lit(rf"\G(?s:.*?){rule.pattern}"), 0)
        ends = prefix_scan(
            transform(segments, lambda segment: length(segment)), operator.add
        )
        full_matches = regexp_extract_all(text, lit(rule.pattern), 0)
        matches = arrays_zip(secrets, full_matches, ends).cast(
            "array<struct<secret: string, whole: string, end: int>>"
        )
        return transform(
            F.filter(matches, lambda match: match["secret"].isNotNull()), to_offsets
        )

    def to_offsets(match: Column) -> Column:
        return struct(
            (match["end"] - length(match["secret"])).alias("start"),
            lit(rule_index).alias("rule"),
            match["end"].alias("end"),
            (match["end"] - length(match["whole"])).alias("match_start"),
        )

    def locate_if_any(secrets: Column) -> Column:
        return when(
            exists(secrets, lambda secret: secret.isNotNull()), locate_matches(secrets)
        ).otherwise(array())

    candidates = regexp_extract_all(text, lit(rule.pattern), 1)
    return evaluate_once(
        transform(
            candidates, lambda candidate: when(rule.accepts(candidate), candidate)
        ),
        locate_if_any,
    )
