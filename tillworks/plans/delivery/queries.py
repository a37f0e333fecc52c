"""Delivery queries over a directory of input tables. Queries that run a job write to a new scratch store."""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from tillworks.operators.keys import get_max_key
from tillworks.operators.ranking import max_by_with_tiebreak
from tillworks.plans.delivery import (
    event_log,
    jobs,
    lookups,
    orders,
    payments,
    preferences,
    redundancy,
    tastes,
    users,
)
from tillworks.session import scratch_folder
from tillworks.sources.store import Store
from tillworks.sources.tables import read_table, read_tables

NOW = datetime(2021, 5, 31, 12)
TODAY = NOW.date()
LOG_RANGE = (datetime(2021, 5, 1), datetime(2021, 5, 2, 23, 59, 59))
# Recommendations are trained on orders before this date; later orders are held out for evaluation.
TRAINING_CUTOFF_DATE = date(2021, 5, 17)


def delivery_run(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Run the full migration and return the row count of each table and report."""
    return jobs.run_migration(
        spark, data_dir, scratch_folder(spark, "delivery"), now
    ).row_counts(jobs.OUTPUTS)


def migrate_users(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Convert the user columns to their target types and return the stored table."""
    raw_users = read_table(spark, data_dir, "app_users")
    return _create_scratch_store(spark).publish(
        "users", jobs.migrate_users, raw_users, strict
    )["users"]


def migrate_and_append_orders(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Add a primary key to the orders, append the new orders, and return the stored table."""
    all_orders = read_table(spark, data_dir, "food_orders")
    return _create_scratch_store(spark).publish(
        "orders", jobs.migrate_orders, all_orders, now
    )["orders"]


def add_payments(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Record the pending payments and return each one joined to its paid status."""
    all_orders, statuses = read_tables(spark, data_dir, "food_orders", "order_statuses")
    paid_statuses = payments.build_paid_statuses(all_orders, now)
    max_payment_id = get_max_key(statuses, "payment_id")
    return jobs.join_payments_to_statuses(
        _create_scratch_store(spark).publish(
            "payments", jobs.add_payments, paid_statuses, max_payment_id
        )
    )


def partition_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the event log into three partitions by user and return the stored table."""
    return _create_scratch_store(spark).publish(
        "log", jobs.write_partitioned_log, read_table(spark, data_dir, "user_logs")
    )["user_logs"]


def dropped_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many values in the three columns dropped by the migration can be derived from the remaining data."""
    all_orders, events = read_tables(spark, data_dir, "food_orders", "user_logs")
    return redundancy.audit_dropped_columns(
        all_orders, _read_migrated_users(spark, data_dir), events
    )


def delivery_lookups(spark: SparkSession, data_dir: str, city_id: int = 1) -> DataFrame:
    """Write the lookup tables once, then query one city and the lowest and most frequent user and visitor IDs."""
    inputs = read_tables(spark, data_dir, "food_orders", "order_statuses", "user_logs")
    tables = _create_scratch_store(spark).publish(
        "lookups", lookups.write_lookup_tables, *inputs
    )
    first_position = lit(1).cast("long").alias("position")
    results = [
        (
            "city",
            str(city_id),
            lookups.count_unpaid_orders_in_city(tables, city_id).select(
                first_position, "*"
            ),
        )
    ]
    for user_id in _get_min_and_mode(tables["orders_by_city"], "user_id"):
        results.append(
            (
                "user",
                user_id,
                lookups.get_latest_user_order_status(tables, user_id).select(
                    first_position, "*"
                ),
            )
        )
    for visitor_uuid in _get_min_and_mode(tables["logs_by_visitor"], "visitor_uuid"):
        results.append(
            ("visitor", visitor_uuid, lookups.get_visitor_events(tables, visitor_uuid))
        )
    labelled_results = (
        df.select(
            lit(lookup_type).alias("lookup"),
            lit(lookup_key).cast("string").alias("subject"),
            "*",
        )
        for lookup_type, lookup_key, df in results
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_results
    )


def birthday_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the users in city 4 who were born on 31 December."""
    return _create_scratch_store(spark).materialize(
        "birthday_users", users.birthday_users(_read_migrated_users(spark, data_dir))
    )


def user_age_bands(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each user's age group."""
    return users.user_age_bands(_read_migrated_users(spark, data_dir), today)


def order_lines_by_age_band(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return all order lines through yesterday, with their dish flags and the buyer's age group."""
    all_orders, items, dishes = _read_sales_tables(spark, data_dir)
    order_lines = preferences.get_order_lines_before(
        all_orders, items, dishes, today, salt=True
    )
    return preferences.join_lines_to_age_bands(
        order_lines, user_age_bands(spark, data_dir, today), all_orders
    )


def preference_report(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Write and return the daily report of spicy, fish and meat dishes by age group."""
    return jobs.refresh_preference_report(
        spark, data_dir, scratch_folder(spark, "delivery"), today
    )


def preference_report_refresh(
    spark: SparkSession, data_dir: str, today: date = TODAY, num_days: int = 3
) -> DataFrame:
    """Refresh one stored report for each of the last ``num_days`` days and return each snapshot, tagged ``as_of``."""
    output_dir = scratch_folder(spark, "delivery")
    run_dates = [
        today - timedelta(days=days_ago) for days_ago in reversed(range(num_days))
    ]
    snapshots = (
        jobs.refresh_preference_report(spark, data_dir, output_dir, run_date).select(
            lit(run_date).alias("as_of"), "*"
        )
        for run_date in run_dates
    )
    return reduce(DataFrame.unionByName, snapshots)


def preference_shares_weighted(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the share of each age group's daily portions that were spicy, fish or meat."""
    aggregated_lines = preferences.aggregate_order_lines(
        *_read_sales_tables(spark, data_dir),
        user_age_bands(spark, data_dir, today),
        today
    )
    return preferences.compute_weighted_preferences(aggregated_lines)


def above_average_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dishes with an above-average number of portions sold."""
    return preferences.above_average_dishes(
        *read_tables(spark, data_dir, "order_items", "dishes")
    )


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's spicy, fish and meat shares and their assignment to one of four k-means segments."""
    return tastes.assign_taste_segments(
        tastes.compute_taste_shares(*_read_sales_tables(spark, data_dir))
    )


def dish_recommendations(
    spark: SparkSession, data_dir: str, cutoff_date: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Recommend five dishes per user that they had not purchased before the cutoff date."""
    all_orders, items, dishes = _read_sales_tables(spark, data_dir)
    return tastes.recommend_dishes(
        tastes.collect_purchased_dishes(all_orders, items, dishes, cutoff_date), dishes
    )


def unpaid_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unpaid orders per city."""
    return orders.unpaid_order_count(
        *read_tables(spark, data_dir, "food_orders", "order_statuses")
    )


def city_unpaid_orders(
    spark: SparkSession, data_dir: str, city_id: int = 1
) -> DataFrame:
    """Count the unpaid orders in one city without computing counts for the others."""
    return orders.unpaid_order_count(
        *read_tables(spark, data_dir, "food_orders", "order_statuses"), city_id
    )


def latest_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status across each user's orders."""
    return orders.latest_order_status(
        *read_tables(spark, data_dir, "food_orders", "order_statuses")
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's cost against its recorded payments."""
    return payments.reconcile_payments(
        *read_tables(spark, data_dir, "food_orders", "order_statuses")
    )


def user_sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded payments with their buyers."""
    return payments.build_sales_ledger(
        *read_tables(spark, data_dir, "food_orders", "order_statuses")
    )


def logs_between(
    spark: SparkSession,
    data_dir: str,
    time_range: tuple[datetime, datetime] = LOG_RANGE,
) -> DataFrame:
    """Return the app events within a time range."""
    return event_log.logs_between(read_table(spark, data_dir, "user_logs"), *time_range)


def visitor_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's events, numbered in chronological order."""
    return event_log.build_visitor_timelines(read_table(spark, data_dir, "user_logs"))


def approx_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of visitors and users per day and month."""
    return event_log.estimate_active_visitors(read_table(spark, data_dir, "user_logs"))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who account for at least 0.5% of the event log."""
    return event_log.find_heavy_hitter_users(read_table(spark, data_dir, "user_logs"))


def _create_scratch_store(spark: SparkSession) -> Store:
    return Store.scratch(spark, "delivery")


def _get_min_and_mode(df: DataFrame, column: str) -> set[str | None]:
    """Return the column's minimum and mode, or ``{None}`` (which matches no rows) if it has no non-null values."""
    counts = df.filter(isnotnull(column)).groupBy(column).count()
    return set(counts.agg(F.min(column), max_by_with_tiebreak(column, "count")).first())


def _read_migrated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.migrate_users(read_table(spark, data_dir, "app_users")).accepted


def _read_sales_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "food_orders", "order_items", "dishes")
