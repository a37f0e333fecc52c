"""Parsing and analysis of restaurant JSON menus, which have the form ``{section: {item: price}}``."""

from decimal import ROUND_HALF_UP, Decimal
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, inline, isnotnull
from pyspark.sql.pandas.types import from_arrow_type

from tillworks.functions.json_text import JsonContainer, JsonNumber, CanonicalJsonParser
from tillworks.operators.ranking import max_by_with_tiebreak

# The name of the pizza section on the menus.
PIZZA_SECTION = "Пицца"

_CENT = Decimal("0.01")
_PRICE_LIMIT = 10_000
_ITEM_SCHEMA = pa.struct(
    {"section": pa.string(), "item": pa.string(), "price": pa.decimal128(6, 2)}
)
_MENU_SCHEMA = pa.struct(
    {"menu": pa.string(), "sections": pa.int32(), "items": pa.list_(_ITEM_SCHEMA)}
)


def parse_menu(menu_json: Column) -> Column:
    """Parse a menu into a struct in a single pass. All three fields are null if the input is not a JSON object.

    ``menu`` is the canonical JSON, ``sections`` is the number of top-level keys, and ``items`` lists each ``section``
    and ``item``, skipping top-level values that are not objects. An item's ``price`` is null unless its value is a
    JSON number that fits ``DECIMAL(6,2)`` after rounding.
    """
    # Mark the UDF nondeterministic, or Spark would inline it into filters on its result and parse each menu twice.
    return arrow_udf(_parse_menus, from_arrow_type(_MENU_SCHEMA)).asNondeterministic()(
        menu_json
    )


def explode_menu_items(restaurants: DataFrame) -> DataFrame:
    """Explode each restaurant's menu into rows of ``name``, ``section``, ``item`` and ``price``."""
    return restaurants.select("name", inline("items"))


def build_price_list(restaurants: DataFrame) -> DataFrame:
    """Return the distinct menu items and prices for each restaurant name."""
    return explode_menu_items(restaurants).distinct()


def find_largest_menu_section(
    restaurants: DataFrame, section: str = PIZZA_SECTION
) -> DataFrame:
    """Return the names tied for the most ``items`` in a section, summed across restaurants with the same name."""
    items = explode_menu_items(restaurants).where(col("section") == section)
    item_counts = items.groupBy("name").agg(count("*").alias("items"))
    return item_counts.where(col("items") == item_counts.agg(F.max("items")).scalar())


def find_most_expensive_items(
    restaurants: DataFrame, section: str = PIZZA_SECTION
) -> DataFrame:
    """Return each name's most expensive ``item`` in a section, by descending price. Ties pick the minimum ``item``."""
    priced_items = explode_menu_items(restaurants).where(
        (col("section") == section) & isnotnull("price")
    )
    most_expensive = priced_items.groupBy("name", "section").agg(
        max_by_with_tiebreak("item", "price"), F.max("price").alias("price")
    )
    return most_expensive.orderBy(desc("price"), "name")


def _parse_menus(texts: pa.Array) -> pa.Array:
    parser = CanonicalJsonParser(levels_with_members=2)
    parse_price_cached = cache(_parse_price)

    def to_row(menu: JsonContainer | None) -> tuple:
        if menu is None:
            return None, None, None
        items = [
            (
                _encode_utf8(section),
                _encode_utf8(item),
                parse_price_cached(value) if isinstance(value, JsonNumber) else None,
            )
            for section, body in menu.members.items()
            if isinstance(body, JsonContainer) and body.members
            for item, value in body.members.items()
        ]
        return _encode_utf8(menu.spelling), len(menu.members), items

    return pa.array(
        [to_row(parser.read(text)) for text in texts.to_pylist()], _MENU_SCHEMA
    )


def _parse_price(number: JsonNumber) -> Decimal | None:
    approx_magnitude = abs(float(number))
    if approx_magnitude > _PRICE_LIMIT:
        return None
    rounded = Decimal(number if approx_magnitude else 0).quantize(_CENT, ROUND_HALF_UP)
    return rounded if abs(rounded) < _PRICE_LIMIT else None


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, backslash-escaping lone surrogates, which JSON can represent but UTF-8 cannot."""
    return text.encode("utf-8", "backslashreplace")
