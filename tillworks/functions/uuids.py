"""Parsing and generation of UUIDs, stored as lower-case 8-4-4-4-12 strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lower,
    md5,
    regexp_replace,
    struct,
    to_json,
    translate,
    when,
)

CANONICAL_UUID_PATTERN = (
    r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
)
_LENIENT_HEX_PATTERN = r"\p{XDigit}{4}(?:-?\p{XDigit}{4}){7}"
_LENIENT_UUID_PATTERN = rf"^(?:{_LENIENT_HEX_PATTERN}|\{{{_LENIENT_HEX_PATTERN}\}}) *\z"


def parse_uuid(text: Column) -> Column:
    """Normalise a UUID string to canonical form. Return null if it is not a valid UUID.

    Accepts 32 hex digits in either case, with optional hyphens between groups of four, optional
    enclosing braces and trailing spaces.
    """
    hex_digits = lower(translate(text, "{-} ", ""))
    hyphenated = regexp_replace(
        hex_digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return when(text.rlike(CANONICAL_UUID_PATTERN), text).when(
        is_uuid(text), hyphenated
    )


def is_uuid(text: Column) -> Column:
    """Check whether :func:`parse_uuid` accepts the text. Return null for null input."""
    return text.rlike(_LENIENT_UUID_PATTERN)


def deterministic_uuid(*columns: Column | str) -> Column:
    """Derive a name-based (version 3) UUID from the columns, so keys are stable across task retries and later loads."""
    digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
