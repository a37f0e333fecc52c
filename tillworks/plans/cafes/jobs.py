"""Restaurant ETL jobs. Functions that take a transaction are steps for ``Store.publish``, which makes them atomic."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.operators.constraints import enforce_keys
from tillworks.operators.joins import join_skewed
from tillworks.plans.cafes import geography, menus, model, reports, staffing
from tillworks.plans.maintenance import purge
from tillworks.session import run_in_parallel, checkpoint_reliably
from tillworks.sources.folders import HadoopDirectory
from tillworks.sources.store import Transaction, Snapshot, Store
from tillworks.sources.tables import read_tables
from tillworks.sources.views import register_view

TABLES = ("cafe_managers", "cafe_restaurants", "daily_sales", "tenures")
VIEWS = ("top_restaurants_by_type", "yearly_check_change")
ANALYSES = (
    *VIEWS,
    "most_manager_changes",
    "largest_pizza_menu",
    "priciest_pizza",
    "closest_restaurant_pair",
    "district_extremes",
)
# State and audit tables stored alongside the four core tables and extended by each incremental batch.
_INCREMENTAL_TABLES = (
    "postings",
    "menus",
    "counted_checks",
    "superseded_reports",
    "rejected_menus",
    "rejected_reports",
)


def run_cafes(
    spark: SparkSession, input_folder: str, output_folder: str, today: date
) -> Snapshot:
    """Rebuild the four tables and seven analyses from all reports, and register two of the analyses as views.

    The job is idempotent: each run overwrites the previous output, and keys are derived only from row content.
    """
    raw, districts = read_tables(spark, input_folder, "cafe_reports", "districts")

    def load_and_analyse(draft: Transaction) -> None:
        draft.drop(*TABLES, *_INCREMENTAL_TABLES)
        load_reports(draft, raw)
        write_analyses(draft, districts, today)

    snapshot = Store(spark, output_folder).publish(None, load_and_analyse)
    for view in VIEWS:
        register_view(snapshot[view], view)
    return snapshot


def merge_reports(
    spark: SparkSession, input_folder: str, output_folder: str, today: date
) -> Snapshot:
    """Merge an incremental batch of reports into the stored tables and recompute the seven analyses.

    A batch is identified by its input folder and is skipped if it has already been merged.
    """

    def load_and_analyse(draft: Transaction) -> None:
        raw, districts = read_tables(spark, input_folder, "cafe_reports", "districts")
        load_reports(draft, raw)
        write_analyses(draft, districts, today)

    return Store(spark, output_folder).publish(
        f"merge {HadoopDirectory(spark, input_folder).uri()}", load_and_analyse
    )


def load_reports(draft: Transaction, raw: DataFrame) -> None:
    """Merge reports into managers, restaurants, daily sales and tenures, and record excluded rows with their reasons.

    Missing tables are created, and the result matches a full load of all reports received so far. Earlier reports are
    not reread because their assignments, menus and deduplicated checks are persisted, even for cafes that have no
    restaurant row yet. Keys are derived only from row content, so they are stable across loads.
    """
    existing_restaurants = draft.get("cafe_restaurants")
    assignments, checks = run_in_parallel(
        draft.spark,
        lambda: load_restaurants(draft, raw),
        lambda: _upsert_daily_checks(draft, raw),
    )
    draft.replace("cafe_managers", model.build_managers(assignments))

    managers = draft["cafe_managers"]
    restaurants = draft["cafe_restaurants"]
    if existing_restaurants is None:
        sales = model.build_daily_sales(checks, restaurants)
    else:
        new_restaurants = restaurants.join(
            existing_restaurants, "restaurant_uuid", "left_anti"
        )
        sales = model.build_daily_sales(checks, existing_restaurants).union(
            model.build_daily_sales(draft["counted_checks"], new_restaurants)
        )
    draft.upsert("daily_sales", sales, ["restaurant_uuid", "report_date"])
    tenures = staffing.build_manager_tenures(assignments, managers, restaurants)
    draft.replace(
        "tenures", staffing.resolve_tenure_keys(tenures, managers, restaurants)
    )
    draft.replace("shared_phones", managers.filter(col("name_count") > 1))
    draft.replace("unloaded_cafes", model.unloaded_cafes(assignments, restaurants))
    draft.check(enforce_keys, model.UNIQUE_KEYS + model.FOREIGN_KEYS)


def load_restaurants(draft: Transaction, raw: DataFrame) -> DataFrame:
    """Write the restaurant dimension, quarantine invalid menus and reports, and return the cumulative assignments."""
    draft.append("rejected_reports", model.find_invalid_reports(raw))
    assignments = checkpoint_reliably(model.aggregate_assignments(raw))
    valid_menus, rejected_menus = model.validate_menus(
        checkpoint_reliably(model.parse_menus(assignments))
    )
    draft.append("rejected_menus", rejected_menus)
    assignments = assignments.drop("menu")
    if "postings" in draft:
        assignments = checkpoint_reliably(
            model.merge_assignments(assignments.unionByName(draft["postings"]))
        )
        valid_menus = valid_menus.unionByName(draft["menus"]).dropDuplicates(
            ["name", "menu"]
        )
    draft.replace("postings", assignments)
    draft.replace("menus", valid_menus)
    draft.replace(
        "cafe_restaurants",
        model.build_restaurants(model.build_sites(assignments), valid_menus),
    )
    return assignments


def write_analyses(draft: Transaction, districts: DataFrame, today: date) -> None:
    """Recompute and overwrite the seven analyses from the stored tables."""
    restaurants = draft["cafe_restaurants"]

    def analyse_menus_sales_and_staff() -> None:
        draft.replace(
            "largest_pizza_menu",
            menus.find_largest_menu_section(restaurants).toDF("name", "pizza_count"),
        )
        draft.replace(
            "priciest_pizza", menus.find_most_expensive_items(restaurants).drop("item")
        )
        sales = draft["daily_sales"]
        draft.replace(
            "top_restaurants_by_type",
            reports.top_restaurants_by_type(sales, restaurants),
        )
        draft.replace(
            "yearly_check_change",
            reports.yearly_check_change(sales, restaurants, today),
        )
        tenures = join_skewed(draft["tenures"], restaurants, "restaurant_uuid")
        draft.replace(
            "most_manager_changes",
            staffing.most_manager_changes(tenures, manager="manager_uuid"),
        )

    run_in_parallel(
        draft.spark,
        lambda: draft.replace(
            "closest_restaurant_pair",
            geography.find_closest_restaurant_pair(restaurants),
        ),
        lambda: draft.replace(
            "district_extremes", geography.district_extremes(restaurants, districts)
        ),
        analyse_menus_sales_and_staff,
    )


def delete_dimension_rows(draft: Transaction, conditions: Mapping[str, Column]) -> None:
    """Delete the restaurants and managers matching ``conditions``, cascading to their daily sales and tenures."""
    purge(draft, conditions, model.FOREIGN_KEYS)


def _upsert_daily_checks(draft: Transaction, raw: DataFrame) -> DataFrame:
    """Upsert and return the latest check per cafe and date in the batch, deduplicating against stored checks."""
    if "counted_checks" in draft:
        stored_checks = draft.lookup(
            "counted_checks", raw.withColumnRenamed("cafe_name", "name")
        )
        raw = raw.unionByName(
            stored_checks.withColumnRenamed("name", "cafe_name"),
            allowMissingColumns=True,
        )
    checks = checkpoint_reliably(model.daily_checks(raw))
    draft.append("superseded_reports", model.superseded_reports(raw, checks))
    draft.upsert(
        "counted_checks", checks.drop("is_correction"), ["name", "report_date"]
    )
    return checks
