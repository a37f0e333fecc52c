"""Derive restaurant manager tenures and handovers from the daily reports.

Window functions here run over one row per day, so partition size is bounded by the number of dates, regardless of
how many reports a phone or cafe has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_distinct,
    datediff,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    sort_array,
    try_element_at,
    when,
)

from tillworks.operators.joins import join_skewed
from tillworks.operators.ranking import top_n_per_group


def build_manager_tenures(
    postings_df: DataFrame, managers_df: DataFrame, restaurants_df: DataFrame
) -> DataFrame:
    """Return one tenure per restaurant ``name`` and manager ``phone``.

    A tenure begins with the manager's first report at the restaurant and ends with the report, at any restaurant,
    that follows their last one there. Repeat stints therefore merge into one tenure. A manager's final tenure ends
    on its own last report, or is open-ended if it has only one. Same-day reports are ordered by restaurant name,
    which can produce a zero-length tenure; these are kept, with ``is_valid`` set to false.
    """
    # collect_set deduplicates the report dates, so each set is bounded by the number of calendar days.
    report_dates_df = _select_manager_reports(
        postings_df.withColumn("report_date", explode("days"))
    ).groupBy("name", "phone")
    report_dates_df = report_dates_df.agg(
        sort_array(collect_set("report_date")).alias("days")
    )
    report_dates_df = join_skewed(
        report_dates_df, restaurants_df.select("name"), "name", "left_semi"
    )

    # Only the last report per phone and day is followed by a later date; the rest are followed by a same-day report.
    daily_df = (
        report_dates_df.withColumn("day", explode_outer("days"))
        .groupBy("phone", "day")
        .agg(F.max("name").alias("name"))
    )
    daily_df = daily_df.withColumn(
        "next_day", lead("day").over(Window.partitionBy("phone").orderBy("day"))
    )
    transitions_df = daily_df.groupBy("name", "phone").agg(
        F.max("next_day").alias("moved_on"),
        bool_or(isnull("next_day")).alias("is_final"),
    )
    last_date_with_successor = try_element_at(
        "days", when(col("is_final"), -2).otherwise(-1)
    )
    tenures_df = report_dates_df.join(transitions_df, ["name", "phone"], "left").select(
        "name",
        "phone",
        col("days")[0].alias("begin_date"),
        greatest("moved_on", last_date_with_successor).alias("end_date"),
    )
    matched_df = join_skewed(
        tenures_df, managers_df.select("phone"), "phone", "left_semi"
    ).select(tenures_df.columns)
    return matched_df.withColumn(
        "is_valid", ~col("end_date").eqNullSafe(col("begin_date"))
    )


def get_restaurant_manager_pairs(
    postings_df: DataFrame, managers_df: DataFrame, restaurants_df: DataFrame
) -> DataFrame:
    """Return the ``name`` and ``phone`` pairs of :func:`build_manager_tenures` without computing tenure dates."""
    pairs_df = (
        _select_manager_reports(postings_df.withColumn("report_date", get("days", 0)))
        .select("name", "phone")
        .distinct()
    )
    pairs_df = join_skewed(pairs_df, restaurants_df.select("name"), "name", "left_semi")
    return join_skewed(pairs_df, managers_df.select("phone"), "phone", "left_semi")


def resolve_tenure_keys(
    tenures_df: DataFrame, managers_df: DataFrame, restaurants_df: DataFrame
) -> DataFrame:
    """Replace each tenure's phone and name with surrogate keys, producing one row per restaurant with that name."""
    keyed_df = join_skewed(
        tenures_df, restaurants_df.select("name", "restaurant_uuid"), "name"
    )
    keyed_df = join_skewed(
        keyed_df, managers_df.select("phone", "manager_uuid"), "phone"
    )
    return keyed_df.select(
        "restaurant_uuid", "manager_uuid", "begin_date", "end_date", "is_valid"
    )


def find_manager_handovers(reports_df: DataFrame) -> DataFrame:
    """Return each date on which a cafe's manager phone changed, with the outgoing manager's days in post."""
    daily_df = top_n_per_group(
        _select_manager_reports(reports_df),
        ["name", "report_date"],
        [desc("received_at"), "phone"],
    )
    cafe_window = Window.partitionBy("name").orderBy("report_date")
    daily_df = daily_df.withColumn("from_phone", lag("phone").over(cafe_window))
    changes_df = daily_df.filter(~col("phone").eqNullSafe(col("from_phone")))
    handovers_df = changes_df.select(
        "name",
        col("report_date").alias("handover_date"),
        "from_phone",
        col("phone").alias("to_phone"),
        datediff("report_date", lag("report_date").over(cafe_window)).alias(
            "days_in_post"
        ),
    )
    return handovers_df.filter(isnotnull("days_in_post"))


def most_manager_changes(
    tenures_df: DataFrame, top_n: int = 3, manager: str = "phone"
) -> DataFrame:
    """Return the restaurant names with the most distinct managers. A returning manager counts once."""
    manager_counts_df = tenures_df.groupBy("name").agg(
        count_distinct(manager).alias("changed")
    )
    return manager_counts_df.orderBy(desc("changed"), "name").limit(top_n)


def _select_manager_reports(reports_df: DataFrame) -> DataFrame:
    renamed_df = reports_df.withColumnsRenamed(
        {"cafe_name": "name", "manager_phone": "phone"}
    )
    return renamed_df.dropna(subset=["name", "phone", "report_date"])
