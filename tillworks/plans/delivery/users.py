"""User account migration from padded strings to typed columns, plus age group and birthday queries."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dayofmonth, expr, rtrim, when

from tillworks.functions.dates import (
    age_yesterday,
    date_sql_literal,
    parse_date,
    parse_utc_time,
)
from tillworks.functions.uuids import parse_uuid
from tillworks.operators.constraints import ValidationResult, all_not_null
from tillworks.operators.mutations import make_length_validator, migrate_columns

# Maps each age group label to its inclusive (min, max) age range.
AGE_GROUPS = {
    "0-20": (1, 20),
    "20-30": (21, 30),
    "30-40": (31, 40),
    "40-100": (41, 100),
}


def migrate_users(raw_users: DataFrame) -> ValidationResult:
    """Right-trim the string columns and convert their types. Nulls are allowed; rows with invalid values are rejected."""
    converters = {
        "user_id": parse_uuid,
        "first_name": make_length_validator(100),
        "last_name": make_length_validator(100),
        "gender": make_length_validator(10),
        "birth_date": parse_date,
        "registration_date": parse_utc_time,
    }
    return migrate_columns(
        raw_users,
        {column: _with_rtrim(converter) for column, converter in converters.items()},
    )


def birthday_users(
    users: DataFrame, city_id: int = 4, month: int = 12, day: int = 31
) -> DataFrame:
    """Return the users in a city who were born on the given month and day of any year."""
    birthday_matches = (F.month("birth_date") == month) & (
        dayofmonth("birth_date") == day
    )
    matching_users = users.filter((col("city_id") == city_id) & birthday_matches)
    return matching_users.select(
        "user_id", "first_name", "last_name", "city_id", "gender"
    )


def user_age_bands(users: DataFrame, today: date) -> DataFrame:
    """Return each user's ``age_group`` as of yesterday. An ID with multiple birth dates can be in multiple groups."""
    users_with_age = users.withColumn(
        "age", expr(age_yesterday("birth_date", date_sql_literal(today)))
    )
    age_group = coalesce(
        *(
            when(col("age").between(*age_range), label)
            for label, age_range in AGE_GROUPS.items()
        )
    )
    return (
        users_with_age.select("user_id", age_group.alias("age_group"))
        .filter(all_not_null("user_id", "age_group"))
        .distinct()
    )


def _with_rtrim(converter: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda column: converter(rtrim(column))
