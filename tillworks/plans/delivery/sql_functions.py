"""Expose the building blocks of the preference report as Spark SQL views and functions."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.dates import age_yesterday, is_before_today
from tillworks.plans.delivery.preferences import join_lines_to_age_bands
from tillworks.sources.views import register_view


def register_preference_views(order_lines: DataFrame, age_bands: DataFrame) -> None:
    """Register the views ``order_lines`` and ``user_age_bands``, and their join, ``order_lines_by_age_band``."""
    lines_by_age_band = join_lines_to_age_bands(
        register_view(order_lines, "order_lines"),
        register_view(age_bands, "user_age_bands"),
    )
    register_view(lines_by_age_band, "order_lines_by_age_band")


def register_calendar_functions(spark: SparkSession) -> None:
    """Register SQL UDFs ``age_yesterday(born, today)`` and ``is_before_today(moment, today)``; ``today`` is optional."""
    today_param = "today DATE DEFAULT current_date()"
    for definition in (
        f"age_yesterday(born DATE, {today_param}) RETURNS INT RETURN {age_yesterday('born', 'today')}",
        f"is_before_today(moment TIMESTAMP_NTZ, {today_param}) RETURNS BOOLEAN RETURN {is_before_today('moment', 'today')}",
    ):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
