"""Stage the flat sales export: fix origins, split composite fields, derive the list price and validate rows."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, ltrim, substring_index

from tillworks.functions.numeric import integer_divide, to_fixed_point
from tillworks.operators.constraints import (
    ValidationResult,
    validate_rows,
    all_not_null,
    within_max_lengths,
)
from tillworks.operators.mutations import update_where, with_columns_evaluated_once

# Overrides for cars whose origin is missing or wrong in the export, keyed by description prefix.
KNOWN_ORIGINS = {"Porsche 911": "Germany"}

# Maximum column lengths, in characters, allowed by the target tables.
LENGTH_LIMITS = {
    "car_brand": 50,
    "car_model": 50,
    "car_color": 10,
    "brand_origin": 30,
    "first_name": 30,
    "last_name": 30,
    "phone": 50,
}


def repair_origins(raw_sales: DataFrame) -> DataFrame:
    """Overwrite ``brand_origin`` for the cars listed in ``KNOWN_ORIGINS``."""
    for prefix, country in KNOWN_ORIGINS.items():
        raw_sales = update_where(
            raw_sales, col("auto").startswith(prefix), {"brand_origin": country}
        )
    return raw_sales


def name_parts() -> dict[str, Column]:
    """Return ``first_name`` and ``last_name`` as the first two space-separated fields of ``person``.

    A title counts as a field.
    """
    return {
        "first_name": substring_index("person", " ", 1),
        "last_name": _second_field("person", " "),
    }


def split_raw_sales(raw_sales: DataFrame, trim: bool = False) -> ValidationResult:
    """Stage the raw sales that satisfy the target tables' constraints, and reject the rest in their raw schema.

    ``'Nova Model X, red'`` becomes brand ``'Nova'``, model ``' Model X'`` and colour ``' red'``; ``trim`` strips
    those spaces. The export holds the price paid, which becomes ``discounted_price``, and ``price`` is the list
    price before the discount. Staged rows keep the full ``person`` value because it identifies the client.
    """
    brand = substring_index("auto", " ", 1)
    model = ltrim(substring_index("auto", ",", 1), brand)
    color = _second_field("auto", ",")
    parsed_columns = {
        "car_brand": brand,
        "car_model": F.trim(model) if trim else model,
        "car_color": F.trim(color) if trim else color,
        **name_parts(),
    }
    validated = validate_rows(
        with_columns_evaluated_once(repair_origins(raw_sales), parsed_columns),
        _validation_rules(),
    )
    staged = validated.accepted.select(
        "id",
        "car_brand",
        "car_model",
        "car_color",
        "brand_origin",
        _round_half_up("gasoline_consumption", 3, 1).alias("gasoline_consumption"),
        _round_half_up("price", 9, 2, percent_of_whole=_percent_paid()).alias("price"),
        _round_half_up("price", 9, 2).alias("discounted_price"),
        "discount",
        col("date").alias("sale_date"),
        "first_name",
        "last_name",
        "phone",
        "person",
    )
    return ValidationResult(staged, validated.rejected.drop(*parsed_columns))


def _validation_rules() -> dict[str, Column]:
    """Return the condition that a valid row must meet for each rejection reason.

    The bounds accept raw values that round to a list price of 0.01..9999999.99 and a consumption of 0.0..99.9.
    """
    is_valid_discount = col("discount").between(0, 99)
    price = col("price")
    consumption = col("gasoline_consumption")
    lower_bound, upper_bound = (
        half_cents * _percent_paid() / 20_000 for half_cents in (1, 1_999_999_999)
    )
    return {
        "missing_value": all_not_null(
            "date", "person", "phone", "discount", "brand_origin"
        ),
        "bad_discount": is_valid_discount,
        "bad_price": ~is_valid_discount
        | ((price >= lower_bound) & (price < upper_bound)),
        "bad_consumption": (consumption > -0.05) & (consumption < 99.95),
        "too_long": within_max_lengths(LENGTH_LIMITS),
    }


def _percent_paid() -> Column:
    return 100 - col("discount").cast("long")


def _round_half_up(
    column: str, precision: int, scale: int, percent_of_whole: Column | int = 100
) -> Column:
    """Compute ``column * 100 / percent_of_whole`` exactly from a double column, then round half up to a decimal."""
    unscaled = integer_divide(
        to_fixed_point(col(column), 200 * 10**scale) + percent_of_whole,
        2 * percent_of_whole,
    )
    return (unscaled * Decimal(1).scaleb(-scale)).try_cast(
        f"decimal({precision},{scale})"
    )


def _second_field(column: str, separator: str) -> Column:
    """Return the second delimited field, avoiding ``split_part``, which compiles a pattern for every row.

    The separator is appended so that a missing field yields an empty string.
    """
    return substring_index(
        substring_index(concat(column, lit(separator)), separator, 2), separator, -1
    )
