"""The restaurant data model and the transformations that build its tables from the cafes' daily reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    posexplode_outer,
    struct,
    when,
)

from tillworks.operators.constraints import (
    ForeignKey,
    ValidationResult,
    UniqueKey,
    validate_rows,
    all_not_null,
    within_max_lengths,
)
from tillworks.operators.joins import join_skewed
from tillworks.operators.keys import assign_uuid_keys
from tillworks.operators.ranking import max_by_with_tiebreak
from tillworks.plans.cafes.menus import parse_menu

RESTAURANT_TYPES = ("coffee_shop", "restaurant", "bar", "pizzeria")
# Maximum lengths, in characters, of cafe and manager names and of phone numbers.
MAX_NAME_LENGTH = 50
MAX_PHONE_LENGTH = 30

SITE_COLUMNS = ("name", "type", "longitude", "latitude")
ASSIGNMENT_COLUMNS = (
    "cafe_name",
    "type",
    "longitude",
    "latitude",
    "manager",
    "manager_phone",
)

UNIQUE_KEYS = (
    UniqueKey("cafe_managers", ("manager_uuid",), primary=True),
    UniqueKey("cafe_managers", ("phone",)),
    UniqueKey("cafe_restaurants", ("restaurant_uuid",), primary=True),
    UniqueKey("daily_sales", ("restaurant_uuid", "report_date"), primary=True),
    UniqueKey("tenures", ("restaurant_uuid", "manager_uuid"), primary=True),
)

FOREIGN_KEYS = (
    ForeignKey("daily_sales", "restaurant_uuid", "cafe_restaurants", "restaurant_uuid"),
    ForeignKey("tenures", "restaurant_uuid", "cafe_restaurants", "restaurant_uuid"),
    ForeignKey("tenures", "manager_uuid", "cafe_managers", "manager_uuid"),
)


def site_rules() -> dict[str, Column]:
    """Return the validation rules for a report's restaurant fields."""
    return {
        "bad_name": all_not_null("cafe_name")
        & within_max_lengths({"cafe_name": MAX_NAME_LENGTH}),
        "bad_type": all_not_null("type") & col("type").isin(*RESTAURANT_TYPES),
    }


def manager_rules() -> dict[str, Column]:
    """Return the validation rules for a report's manager fields."""
    max_lengths = {"manager": MAX_NAME_LENGTH, "manager_phone": MAX_PHONE_LENGTH}
    return {"bad_manager": all_not_null(*max_lengths) & within_max_lengths(max_lengths)}


def sales_rules() -> dict[str, Column]:
    """Return the validation rules for a report's daily sales fields."""
    return {
        "missing_name": all_not_null("cafe_name"),
        "missing_date": all_not_null("report_date"),
        "missing_check": all_not_null("avg_check"),
    }


def find_invalid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that fail any validation rule, with the ``reasons``. Their valid parts are still loaded."""
    rules = {
        **site_rules(),
        "bad_location": _has_valid_coordinates(),
        **manager_rules(),
        **sales_rules(),
    }
    return validate_rows(reports, rules).rejected


def aggregate_assignments(reports: DataFrame) -> DataFrame:
    """Group reports by cafe, site, manager and raw ``menu``, with a ``reports`` count and the distinct ``days``.

    This small aggregate can replace the raw reports wherever check amounts are not needed. The size of each ``days``
    array is bounded by the number of calendar days.
    """
    return reports.groupBy(*ASSIGNMENT_COLUMNS, "menu").agg(
        count("*").alias("reports"), collect_set("report_date").alias("days")
    )


def merge_assignments(assignments: DataFrame) -> DataFrame:
    """Merge assignments with the same cafe, site and manager into one row, across menus and batches."""
    exploded = assignments.select(
        *ASSIGNMENT_COLUMNS, "reports", posexplode_outer("days").alias("place", "day")
    )
    report_count = F.sum(when(coalesce("place", lit(0)) == 0, col("reports")))
    return exploded.groupBy(*ASSIGNMENT_COLUMNS).agg(
        report_count.alias("reports"), collect_set("day").alias("days")
    )


def parse_menus(reports: DataFrame) -> DataFrame:
    """Return each distinct cafe ``name`` and menu ``text``, with the fields extracted by :func:`parse_menu`."""
    raw_menus = reports.filter(all_not_null("menu")).select(
        col("cafe_name").alias("name"), col("menu").alias("text")
    )
    return (
        raw_menus.distinct()
        .withColumn("parsed", parse_menu(col("text")))
        .select("name", "text", "parsed.*")
    )


def validate_menus(parsed_menus: DataFrame) -> ValidationResult:
    """Split menus into valid ones, deduplicated per ``name``, and rejected texts that are not JSON objects."""
    validation = validate_rows(
        parsed_menus, {"not_a_json_object": all_not_null("menu")}
    )
    valid_menus = validation.accepted.drop("text").dropDuplicates(["name", "menu"])
    return ValidationResult(
        valid_menus, validation.rejected.select("name", "text", "reasons")
    )


def build_sites(reports: DataFrame) -> DataFrame:
    """Return the distinct names, types and locations. Incomplete or out-of-range locations are set to null."""
    is_valid_location = _has_valid_coordinates()
    location_cols = [
        when(is_valid_location, col(col_name)).alias(col_name)
        for col_name in ("longitude", "latitude")
    ]
    valid_reports = validate_rows(reports, site_rules()).accepted
    return valid_reports.select(
        col("cafe_name").alias("name"), "type", *location_cols
    ).distinct()


def build_restaurants(sites: DataFrame, menus: DataFrame) -> DataFrame:
    """Build one restaurant per site and menu, joined on ``name``. Names without a menu are dropped."""
    return assign_uuid_keys(
        join_skewed(sites, menus, "name"), "restaurant_uuid", [*SITE_COLUMNS, "menu"]
    )


def unloaded_cafes(assignments: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return report counts for cafes that have no restaurant row because they lack a valid name, type or menu."""
    report_counts = (
        assignments.filter(all_not_null("cafe_name"))
        .groupBy("cafe_name")
        .agg(F.sum("reports").alias("row_count"))
    )
    return report_counts.join(restaurants, col("cafe_name") == col("name"), "left_anti")


def build_managers(assignments: DataFrame) -> DataFrame:
    """Build one manager per phone number, with its most frequently reported name and its count of distinct names."""
    valid_assignments = validate_rows(assignments, manager_rules()).accepted
    name_frequencies = valid_assignments.groupBy(
        col("manager_phone").alias("phone"), col("manager").alias("name")
    )
    name_frequencies = name_frequencies.agg(F.sum("reports").alias("count"))
    managers = name_frequencies.groupBy("phone").agg(
        max_by_with_tiebreak("name", "count"), count("*").alias("name_count")
    )
    return assign_uuid_keys(
        managers.select("name", "phone", "name_count"), "manager_uuid", ["phone"]
    )


def daily_checks(reports: DataFrame) -> DataFrame:
    """Deduplicate reports per ``name`` and date, keeping the latest received and breaking ties by highest check.

    ``is_correction`` is true if the retained report superseded a different version.
    """
    daily = _versions(reports).groupBy("name", "report_date")
    daily = daily.agg(
        F.max("version").alias("latest"),
        (F.min("version") != F.max("version")).alias("is_correction"),
    )
    return daily.select(
        "name", "report_date", "latest.avg_check", "latest.received_at", "is_correction"
    )


def superseded_reports(reports: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the distinct reports superseded by a row in ``checks``, with that row's check as ``counted_check``."""
    corrections = checks.filter("is_correction").select(
        "name", "report_date", _report_version().alias("counted")
    )
    superseded = (
        join_skewed(_versions(reports), corrections, ["name", "report_date"])
        .filter("version != counted")
        .distinct()
    )
    return superseded.select(
        "name",
        "report_date",
        "version.*",
        col("counted.avg_check").alias("counted_check"),
    )


def build_daily_sales(checks: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Join daily checks to restaurants on ``name``, producing one row per restaurant key and date."""
    sales = join_skewed(checks, restaurants.select("name", "restaurant_uuid"), "name")
    return sales.select("restaurant_uuid", "report_date", "avg_check")


def _versions(reports: DataFrame) -> DataFrame:
    valid_reports = validate_rows(reports, sales_rules()).accepted
    return valid_reports.select(
        col("cafe_name").alias("name"),
        "report_date",
        _report_version().alias("version"),
    )


def _report_version() -> Column:
    return struct("received_at", "avg_check")


def _has_valid_coordinates() -> Column:
    return expr(
        "(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90) IS TRUE"
    )
