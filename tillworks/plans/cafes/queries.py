"""Restaurant queries over a directory of input tables. Queries that run a job write to a new scratch store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnull, lit

from tillworks.operators.joins import join_skewed
from tillworks.plans.cafes import geography, jobs, menus, model, reports, staffing
from tillworks.plans.cafes.forecast import forecast_checks
from tillworks.session import checkpoint_reliably, scratch_folder
from tillworks.sources.store import Snapshot, Store
from tillworks.sources.tables import read_table
from tillworks.sources.views import register_view

TODAY = date(2023, 6, 15)
# Reports received on or after this date, and late-arriving reports, are merged as a second batch.
FORECAST_START_DATE = date(2023, 1, 1)


def cafe_run(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Run the full job and return the row count of each table and analysis."""
    snapshot = jobs.run_cafes(spark, data_dir, scratch_folder(spark, "cafes"), today)
    return snapshot.row_counts(jobs.TABLES + jobs.ANALYSES)


def cafe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four tables and return the stored daily sales joined to their restaurants."""
    snapshot = Store.scratch(spark, "cafes").publish(
        None, jobs.load_reports, _read_reports(spark, data_dir)
    )
    sales = join_skewed(
        snapshot["daily_sales"], snapshot["cafe_restaurants"], "restaurant_uuid"
    )
    return sales.select(
        "restaurant_uuid", *model.SITE_COLUMNS, "report_date", "avg_check"
    )


def cafe_incremental_load(
    spark: SparkSession, data_dir: str, cutoff_date: date = FORECAST_START_DATE
) -> DataFrame:
    """Load on-time reports before the cutoff, merge the rest, and return restaurant totals after each ``batch``."""
    raw = _read_reports(spark, data_dir)
    store = Store.scratch(spark, "cafes")
    received_date = col("received_at").cast("date")
    is_first_batch = (
        (received_date < cutoff_date) & (datediff(received_date, "report_date") <= 1)
    ).eqNullSafe(True)
    first_totals, second_totals = (
        _summarize_restaurants(
            store.publish(
                "reports", jobs.load_reports, raw.filter(batch_filter), batch=batch_id
            ),
            batch_id,
        )
        for batch_id, batch_filter in enumerate((is_first_batch, ~is_first_batch), 1)
    )
    return first_totals.union(second_totals)


def cafe_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the restaurant dimension and its quarantine tables, then read the dimension back."""
    snapshot = Store.scratch(spark, "cafes").publish(
        None, jobs.load_restaurants, _read_reports(spark, data_dir)
    )
    return snapshot["cafe_restaurants"].drop("items")


def cafe_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manager dimension, with one row per phone number."""
    return model.build_managers(
        model.aggregate_assignments(_read_reports(spark, data_dir))
    )


def superseded_cafe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports superseded by a correction, along with the corrected check."""
    raw = _read_reports(spark, data_dir)
    return model.superseded_reports(raw, model.daily_checks(raw))


def cafe_delete_cascade(
    spark: SparkSession, data_dir: str, closed_type: str = "bar"
) -> DataFrame:
    """Load the tables, then delete restaurants of ``closed_type`` or with no location, and managers sharing a phone.

    Returns the remaining restaurants with counts of the sales and tenure rows that still reference them.
    """
    store = Store.scratch(spark, "cafes")
    store.publish(None, jobs.load_reports, _read_reports(spark, data_dir))
    delete_conditions = {
        "cafe_restaurants": (col("type") == closed_type) | isnull("longitude"),
        "cafe_managers": col("name_count") > 1,
    }
    snapshot = store.publish("purge", jobs.delete_dimension_rows, delete_conditions)
    restaurants = snapshot["cafe_restaurants"]
    for table, count_col in (("daily_sales", "sales_rows"), ("tenures", "tenure_rows")):
        counts = (
            snapshot[table].groupBy("restaurant_uuid").agg(count("*").alias(count_col))
        )
        restaurants = restaurants.join(counts, "restaurant_uuid", "left").fillna(
            0, count_col
        )
    return restaurants.select(*model.SITE_COLUMNS, "sales_rows", "tenure_rows")


def manager_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's start and end dates at each restaurant."""
    return staffing.build_manager_tenures(*_build_staffing_inputs(spark, data_dir))


def manager_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every manager handover, including returning managers, whose separate periods form a single tenure."""
    return staffing.find_manager_handovers(_read_reports(spark, data_dir))


def most_manager_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three restaurants that have had the most managers."""
    return staffing.most_manager_changes(
        staffing.get_restaurant_manager_pairs(*_build_staffing_inputs(spark, data_dir))
    )


def menu_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all menus into a single list of sections, items and prices."""
    return menus.build_price_list(_build_restaurants(_read_reports(spark, data_dir)))


def largest_pizza_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurants with the most pizzas on the menu."""
    return menus.find_largest_menu_section(
        _build_restaurants(_read_reports(spark, data_dir))
    ).toDF("name", "pizza_count")


def priciest_pizza(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price of each restaurant's most expensive pizza."""
    return menus.find_most_expensive_items(
        _build_restaurants(_read_reports(spark, data_dir))
    ).drop("item")


def top_restaurants_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three restaurants of each type by mean check, and register a view with this function's name."""
    raw = _read_reports(spark, data_dir)
    top_restaurants = reports.top_restaurants_by_type(
        model.daily_checks(raw), _build_restaurants(raw), on="name"
    )
    return register_view(top_restaurants, "top_restaurants_by_type")


def yearly_check_change(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each restaurant's year-over-year change in mean check, and register a view with this function's name."""
    raw = _read_reports(spark, data_dir)
    changes = reports.yearly_check_change(
        model.daily_checks(raw), _build_restaurants(raw), today, on="name"
    )
    return register_view(changes, "yearly_check_change")


def approx_check_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of the daily checks by type and year."""
    return reports.check_percentiles(_read_reports(spark, data_dir))


def cafe_check_forecast(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the current year's daily checks with predictions from a model trained on prior years."""
    forecast = forecast_checks(
        model.daily_checks(_read_reports(spark, data_dir)), date(today.year, 1, 1)
    )
    return forecast.withColumnRenamed("name", "cafe_name")


def closest_restaurant_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest pair of restaurants of the same type."""
    return geography.find_closest_restaurant_pair(
        _build_restaurants(_read_reports(spark, data_dir))
    )


def nearest_rival_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's nearest competitor of the same type."""
    return geography.find_nearest_competitors(
        _build_restaurants(_read_reports(spark, data_dir))
    )


def restaurant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants into connected components, linking those at most 100 metres apart."""
    return geography.cluster_restaurants(
        _build_restaurants(_read_reports(spark, data_dir))
    )


def restaurant_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every restaurant with the districts that contain it, if any."""
    return geography.map_sites_to_districts(
        _build_restaurants(_read_reports(spark, data_dir)),
        _read_districts(spark, data_dir),
    )


def district_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the districts with the most and fewest restaurants."""
    return geography.district_extremes(
        _build_restaurants(_read_reports(spark, data_dir)),
        _read_districts(spark, data_dir),
    )


def district_yearly_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean check by district, type and year."""
    raw = _read_reports(spark, data_dir)
    districts = _read_districts(spark, data_dir)
    return reports.district_yearly_checks(
        model.daily_checks(raw), _build_restaurants(raw), districts, on="name"
    )


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cafe_reports")


def _read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "districts")


def _build_restaurants(raw: DataFrame) -> DataFrame:
    return model.build_restaurants(
        model.build_sites(raw), model.validate_menus(model.parse_menus(raw)).accepted
    )


def _build_staffing_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    assignments = checkpoint_reliably(
        model.aggregate_assignments(_read_reports(spark, data_dir))
    )
    return (
        assignments,
        model.build_managers(assignments),
        _build_restaurants(assignments),
    )


def _summarize_restaurants(snapshot: Snapshot, batch_id: int) -> DataFrame:
    measures_by_table = {
        "daily_sales": {"sales_rows": count("*"), "check_sum": F.sum("avg_check")},
        "tenures": {
            "tenure_rows": count("*"),
            "tenure_days": F.sum(datediff("end_date", "begin_date")),
        },
    }
    restaurants = snapshot["cafe_restaurants"].select(
        "restaurant_uuid", *model.SITE_COLUMNS, "sections"
    )
    for table, measures in measures_by_table.items():
        totals = (
            snapshot[table]
            .groupBy("restaurant_uuid")
            .agg(*(agg_expr.alias(name) for name, agg_expr in measures.items()))
        )
        restaurants = restaurants.join(totals, "restaurant_uuid", "left").fillna(
            0, list(measures)
        )
    return restaurants.select(lit(batch_id).alias("batch"), "*")
