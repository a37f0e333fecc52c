"""Strict parsing of JSON stored in string columns.

Spark's built-in parsers ignore trailing content after the first value, and either keep or reject duplicate keys. Its
variant type also decodes keys with the JVM's default charset, which corrupts them when that is not UTF-8. The
parsers also fail on long keys, long numbers and deep nesting.
"""

import json
import re
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context, Decimal, DecimalException
from functools import cache
from json.encoder import encode_basestring
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, from_json, get, lit, md5

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_EXACT_DECIMAL_CONTEXT = Context(prec=MAX_PREC, Emax=MAX_EMAX, Emin=MIN_EMIN)
# Numbers with up to this many digits are formatted without an exponent.
_MAX_FIXED_POINT_DIGITS = 38
# Group 1 matches complete strings and other text. Group 2 matches the delimiter that follows: a bracket, or the
# first character of NaN, Infinity or an unterminated string.
_NEXT_BRACKET_PATTERN = re.compile(
    r"""((?:[^"\[\]{}NI]++|"(?:[^"\\]++|\\.)*+")*+)(.?)""", re.DOTALL
)


def parse_object_array(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON array of objects as ``array<struct<fields_ddl>>``. Return null unless the whole text is one.

    To detect trailing content, the text is wrapped in an outer array and followed by its own digest. The digest
    is parsed as the second element only if the text ends exactly where its array does.
    """
    digest = md5(text)
    wrapped = concat(lit("["), text, lit(',[{"_digest":"'), digest, lit('"}]]'))
    parsed = from_json(
        wrapped,
        f"array<array<struct<{fields_ddl}, _digest: string>>>",
        _STRICT_JSON_OPTIONS,
    )
    validated = F.filter(
        array(parsed), lambda outer: get(get(outer, 1), 0)["_digest"] == digest
    )
    return get(get(validated, 0), 0)


class JsonNumber(str):
    """A JSON number in canonical form."""


class JsonContainer(NamedTuple):
    """A JSON array or object, with its canonical serialisation in ``spelling``.

    ``members`` is set only for objects within the parser's top ``levels_with_members`` nesting levels.
    """

    spelling: str
    members: dict[str, object] | None


class CanonicalJsonParser:
    """Parses JSON objects of any size and depth into a canonical form, so equal objects serialise identically.

    Keys are sorted, the last value is kept for duplicate keys, and whitespace, escapes and numbers are normalised.
    """

    def __init__(self, levels_with_members: int):
        self._levels = levels_with_members
        self._nested = iter(())
        parse_number = cache(_canonicalize_number)
        self._decoder = json.JSONDecoder(
            parse_int=parse_number,
            parse_float=parse_number,
            parse_constant=lambda _: next(self._nested),
        )

    def read(self, text: str | None) -> JsonContainer | None:
        """Parse the text, returning None unless it is exactly one JSON object.

        Python's decoder is recursive, so containers are decoded one at a time, innermost first. Each decoded
        container is replaced by a NaN placeholder in its parent's text.
        """
        stack = [([], [])]
        try:
            for match in _NEXT_BRACKET_PATTERN.finditer(text or ""):
                fragment, bracket = match.groups()
                stack[-1][0].append(fragment)
                if bracket in ("[", "{"):
                    stack.append(([bracket], []))
                elif bracket in ("]", "}") and len(stack) > 1:
                    value = self._decode(*stack.pop(), bracket)
                    members = (
                        value if bracket == "}" and len(stack) <= self._levels else None
                    )
                    stack[-1][0].append("NaN")
                    stack[-1][1].append(
                        JsonContainer(_serialize_container(value), members)
                    )
                elif bracket or len(stack) > 1:
                    return None
            root = self._decode(*stack.pop())
        except json.JSONDecodeError:
            return None
        return (
            root
            if isinstance(root, JsonContainer) and root.members is not None
            else None
        )

    def _decode(
        self,
        fragments: list[str],
        children: list[JsonContainer],
        closing_bracket: str = "",
    ) -> object:
        self._nested = iter(children)
        return self._decoder.decode("".join(fragments) + closing_bracket)


def _canonicalize_number(text: str) -> JsonNumber:
    try:
        number = Decimal(text).normalize(_EXACT_DECIMAL_CONTEXT) or Decimal(0)
    except DecimalException:
        # The exponent has more than 18 digits, which Decimal cannot represent.
        return JsonNumber(text.lower())
    return JsonNumber(
        format(number, "f" if abs(number.adjusted()) < _MAX_FIXED_POINT_DIGITS else "e")
    )


def _serialize_container(value: dict | list) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                [
                    encode_basestring(key) + ":" + _serialize_value(value[key])
                    for key in sorted(value)
                ]
            )
            + "}"
        )
    return "[" + ",".join(map(_serialize_value, value)) + "]"


def _serialize_value(value: object) -> str:
    if isinstance(value, JsonNumber):
        return value
    return (
        value.spelling
        if isinstance(value, JsonContainer)
        else json.dumps(value, ensure_ascii=False)
    )
