"""Reports on the restaurants' daily checks.

``on`` is the join key between sales and restaurants: ``restaurant_uuid`` for the stored daily sales, or ``name``
for daily checks derived directly from the raw reports. Both give the same results. Sales are always aggregated
before the join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lag,
    percentile_approx,
    year,
)

from tillworks.functions.numeric import percentage, ratio
from tillworks.operators.constraints import all_not_null
from tillworks.operators.joins import join_skewed
from tillworks.operators.ranking import top_n_per_group
from tillworks.plans.cafes.geography import with_districts
from tillworks.plans.cafes.model import RESTAURANT_TYPES

# The rank error of an approximate percentile is at most its group's row count divided by this value.
_PERCENTILE_ACCURACY = 5000


def top_restaurants_by_type(
    sales: DataFrame,
    restaurants: DataFrame,
    top_n: int = 3,
    on: str = "restaurant_uuid",
) -> DataFrame:
    """Return the top restaurant names per type by rounded mean check, breaking ties by ascending name."""
    totals = join_skewed(restaurants, _aggregate_sales(sales, on), on)
    mean_checks = totals.groupBy("name", "type").agg(_mean_check().alias("avg_profit"))
    return top_n_per_group(
        mean_checks, ["type"], [desc("avg_profit"), "name"], top_n
    ).drop("place")


def yearly_check_change(
    sales: DataFrame, restaurants: DataFrame, today: date, on: str = "restaurant_uuid"
) -> DataFrame:
    """Return each restaurant's mean check per completed year and percent change from its previous year with sales."""
    prior_year_sales = sales.filter(col("report_date") < date(today.year, 1, 1))
    yearly = _aggregate_sales(prior_year_sales, on, _report_year()).withColumn(
        "avg_check", ratio(col("total"), col("days"))
    )
    yearly = yearly.withColumn(
        "prev_avg_check", lag("avg_check").over(Window.partitionBy(on).orderBy("year"))
    )
    pct_change = percentage(
        col("avg_check") - col("prev_avg_check"), col("prev_avg_check"), precision=18
    )
    enriched = join_skewed(restaurants, yearly.withColumn("diff", pct_change), on)
    return enriched.select(
        "year", "name", "type", "avg_check", "prev_avg_check", "diff"
    ).orderBy("name", "year")


def district_yearly_checks(
    sales: DataFrame,
    restaurants: DataFrame,
    districts: DataFrame,
    on: str = "restaurant_uuid",
) -> DataFrame:
    """Return the distinct restaurant name count, daily sales row count and mean check by district, type and year."""
    restaurant_districts = with_districts(
        restaurants, districts.filter(all_not_null("district_name"))
    )
    grouped = join_skewed(
        restaurant_districts, _aggregate_sales(sales, on, _report_year()), on
    ).groupBy("district_name", "type", "year")
    return grouped.agg(
        count_distinct("name").alias("restaurants"),
        F.sum("days").alias("sales_rows"),
        _mean_check().alias("avg_check"),
    )


def check_percentiles(reports: DataFrame) -> DataFrame:
    """Return the approximate 50th, 90th and 99th percentiles of all reported checks, by type and year."""
    valid_reports = reports.filter(
        all_not_null("report_date", "avg_check") & col("type").isin(*RESTAURANT_TYPES)
    )
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "avg_check", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    return valid_reports.groupBy("type", _report_year()).agg(
        count("*").alias("reports"),
        *(estimates[index].alias(f"p{pct}") for index, pct in enumerate(percentiles)),
    )


def _aggregate_sales(sales: DataFrame, *keys: Column | str) -> DataFrame:
    return sales.groupBy(*keys).agg(
        F.sum("avg_check").alias("total"), count("*").alias("days")
    )


def _mean_check() -> Column:
    return ratio(F.sum("total"), F.sum("days"))


def _report_year() -> Column:
    return year("report_date").alias("year")
