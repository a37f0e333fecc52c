"""Strict date and timestamp parsing, and date arithmetic. All functions are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r" \d\d:\d\d:\d\d"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date. Return null for other formats and invalid dates."""
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp. Return null for any other input."""
    return when(
        text.rlike(_DATE_PATTERN + _TIME_PATTERN + r"\z"),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal; ``lit`` would shift it by the system time zone."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def age_yesterday(birth_date: str, today: str) -> str:
    """Build a SQL expression for the age in whole years on the day before ``today``.

    Both arguments are SQL date expressions. In non-leap years, a 29 February birthday counts as 1 March.
    """
    as_of = f"date_sub({today}, 1)"
    return f"year({as_of}) - year({birth_date}) - int(month({birth_date}) * 100 + day({birth_date}) > month({as_of}) * 100 + day({as_of}))"


def is_before_today(timestamp: str, today: str) -> str:
    """Build a SQL predicate that checks whether a timestamp is at or before 23:59:59 on the day before ``today``."""
    return f"{timestamp} <= CAST({today} AS TIMESTAMP_NTZ) - INTERVAL 1 SECOND"


def date_sql_literal(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"
