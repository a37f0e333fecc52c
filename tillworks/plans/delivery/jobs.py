"""Delivery jobs. Those that take a ``Transaction`` are steps for ``Store.publish``, which applies them exactly once."""

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tillworks.operators.constraints import (
    ConstraintViolation,
    UniqueKey,
    enforce_keys,
    require_no_violations,
)
from tillworks.operators.keys import get_max_key
from tillworks.plans.delivery import event_log, orders, payments, preferences, users
from tillworks.plans.delivery.sql_functions import register_preference_views
from tillworks.session import run_in_parallel
from tillworks.sources.buckets import write_hash_partitioned
from tillworks.sources.store import Transaction, Snapshot, Store
from tillworks.sources.tables import read_table, read_tables

OUTPUTS = (
    "orders",
    "rejected_orders",
    "users",
    "rejected_users",
    "user_logs",
    "rejected_user_logs",
    "order_statuses",
    "payments",
    "birthday_users",
    "preference_report",
)
ORDER_KEYS = (UniqueKey("orders", ("order_id",), primary=True),)


def run_migration(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    now: datetime,
    strict: bool = False,
) -> Snapshot:
    """Atomically migrate users and orders, record payments, partition the event log and write two reports.

    The migration is idempotent: rerunning it against the same output folder is a no-op.
    """
    accounts, all_orders, statuses, events = read_tables(
        spark, input_folder, "app_users", "food_orders", "order_statuses", "user_logs"
    )

    def write_users_and_reports(draft: Transaction) -> None:
        migrate_users(draft, accounts, strict)
        migrated_users = draft["users"]
        draft.replace("birthday_users", users.birthday_users(migrated_users))
        write_preference_report(draft, migrated_users, input_folder, now.date())

    def write_statuses_and_payments(draft: Transaction) -> None:
        draft.replace("order_statuses", statuses)
        draft.replace("payments", payments.extract_booked_payments(statuses))
        add_payments(
            draft,
            payments.build_paid_statuses(all_orders, now),
            get_max_key(statuses, "payment_id"),
        )

    def migrate(draft: Transaction) -> None:
        write_partitioned_log(draft, events)
        run_in_parallel(
            spark,
            partial(write_users_and_reports, draft),
            partial(migrate_orders, draft, all_orders, now),
            partial(write_statuses_and_payments, draft),
        )

    return Store(spark, output_folder).publish("migration", migrate)


def refresh_preference_report(
    spark: SparkSession, input_folder: str, output_folder: str, today: date
) -> DataFrame:
    """Overwrite the preference report as of ``today`` and return it. Readers see the previous one until the commit."""
    migrated_users = users.migrate_users(
        read_table(spark, input_folder, "app_users")
    ).accepted
    tables = Store(spark, output_folder).publish(
        None, write_preference_report, migrated_users, input_folder, today
    )
    return tables["preference_report"].orderBy("day", "age_group")


def write_preference_report(
    draft: Transaction, migrated_users: DataFrame, input_folder: str, today: date
) -> None:
    """Write the preference report, and register its underlying age bands and order lines as views."""
    sales_tables = read_tables(
        draft.spark, input_folder, "food_orders", "order_items", "dishes"
    )
    age_bands = users.user_age_bands(migrated_users, today)
    line_counts = preferences.aggregate_order_lines(*sales_tables, age_bands, today)
    draft.replace("preference_report", preferences.preference_report(line_counts))
    register_preference_views(
        preferences.get_order_lines_before(*sales_tables, today), age_bands
    )


def migrate_users(
    draft: Transaction, accounts: DataFrame, strict: bool = False
) -> None:
    """Write the migrated users and quarantine invalid rows. With ``strict``, any invalid row fails the job instead."""
    validated = users.migrate_users(accounts)
    if strict:
        require_no_violations(
            validated.rejected.select("user_id", "reasons"),
            "Users have values that cannot be retyped",
        )
    draft.replace("users", validated.accepted)
    draft.replace("rejected_users", validated.rejected)


def migrate_orders(draft: Transaction, all_orders: DataFrame, now: datetime) -> None:
    """Write the orders and enforce their primary key. New orders get a generated id and a null ``source_order_id``."""
    deduplicated = orders.deduplicate_stored_orders(all_orders)
    draft.replace("rejected_orders", deduplicated.rejected)
    existing_orders = deduplicated.accepted.select(
        "order_id",
        col("order_id").alias("source_order_id"),
        *deduplicated.accepted.columns[1:],
    )
    new_orders = all_orders.filter(isnull("order_id"))
    draft.replace(
        "orders",
        orders.append_orders(
            existing_orders, new_orders, now, after=get_max_key(all_orders, "order_id")
        ),
    )
    draft.check(enforce_keys, ORDER_KEYS)


def add_payments(draft: Transaction, requests: DataFrame, after: int) -> None:
    """Append a paid status and a payment per request, with ids above ``after`` and any previously assigned here."""
    statuses = draft.append_keyed("order_statuses", requests, "payment_id", after=after)
    draft.append("payments", payments.extract_booked_payments(statuses))


def join_payments_to_statuses(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join each stored payment to its status row on ``payment_id``."""
    return tables["payments"].join(
        tables["order_statuses"].drop("order_id", "payment_sum"), "payment_id"
    )


def write_partitioned_log(draft: Transaction, events: DataFrame) -> None:
    """Write the event log hash-partitioned by user, quarantine invalid rows and reconcile the row counts."""
    validated = event_log.migrate_events(events)
    write_hash_partitioned(
        draft, "user_logs", validated.accepted, "user_id", event_log.LOG_BUCKETS
    )
    draft.append("rejected_user_logs", validated.rejected)
    draft.check(_check_event_row_count, events)


def _check_event_row_count(tables: Snapshot, events: DataFrame) -> None:
    row_deltas = events.select(lit(1).alias("rows"))
    for table in ("user_logs", "rejected_user_logs"):
        row_deltas = row_deltas.union(tables.last_written(table).select(lit(-1)))
    missing_count = row_deltas.agg(F.sum("rows")).first()[0]
    if missing_count:
        raise ConstraintViolation(
            f"The written and rejected events fall short of the input by {missing_count} rows"
        )
