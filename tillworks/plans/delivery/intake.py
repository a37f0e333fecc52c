"""Incremental ingestion of orders, users and events into the migrated tables, with generated ids.

These are steps for ``Store.publish``. Publish each batch with a run name and batch number to ingest it exactly once.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tillworks.functions.dates import timestamp_ntz_literal
from tillworks.functions.uuids import deterministic_uuid
from tillworks.operators.constraints import enforce_keys
from tillworks.plans.delivery import event_log, jobs, payments, users
from tillworks.sources.buckets import write_hash_partitioned
from tillworks.sources.folders import HadoopDirectory
from tillworks.sources.store import Transaction, Snapshot, Store
from tillworks.sources.tables import read_table


def run_intake(
    spark: SparkSession, input_folder: str, output_folder: str, now: datetime
) -> Snapshot:
    """Atomically ingest a batch of new orders, sign-ups and events into a migrated folder, assigning new ids.

    The input may contain any of the three tables. A batch is identified by its folder and is ingested only once.
    """
    batch_dir = HadoopDirectory(spark, input_folder)
    steps = {
        "food_orders": lambda draft, df: ingest_orders(draft, df, now),
        "app_users": ingest_users,
        "user_logs": ingest_events,
    }
    available_tables = [
        table for table in steps if batch_dir.exists(f"{table}.parquet")
    ]
    if not available_tables:
        raise FileNotFoundError(
            f"{input_folder} holds none of the tables {', '.join(steps)}"
        )

    def ingest_batch(draft: Transaction) -> None:
        for table in available_tables:
            steps[table](draft, read_table(spark, input_folder, table))

    return Store(spark, output_folder).publish(
        f"intake {batch_dir.uri()}", ingest_batch
    )


def ingest_orders(draft: Transaction, new_orders: DataFrame, now: datetime) -> None:
    """Append each row as an order with the next serial id, and record its payment requests against that id.

    New ids also start above those that the migration rejected. A null ``order_dt`` defaults to ``now``, and any
    incoming id is preserved as ``source_order_id``.
    """
    max_order_id = max(
        draft.last_key(table, "order_id") for table in ("orders", "rejected_orders")
    )
    staged_orders = new_orders.withColumnRenamed(
        "order_id", "source_order_id"
    ).withColumn("order_dt", coalesce("order_dt", timestamp_ntz_literal(now)))
    keyed_orders = draft.next_keys(
        "orders", staged_orders, "order_id", after=max_order_id
    )
    draft.append(
        "orders",
        keyed_orders.select(
            "order_id",
            "source_order_id",
            "order_dt",
            "user_id",
            "device_type",
            "total_cost",
        ),
    )
    jobs.add_payments(
        draft,
        payments.build_paid_statuses(keyed_orders, now),
        draft.last_key("order_statuses", "payment_id"),
    )
    draft.check(enforce_keys, jobs.ORDER_KEYS)


def ingest_users(draft: Transaction, accounts: DataFrame) -> None:
    """Cast accounts as the migration does, and append each as a user with a new UUID. Duplicates are not merged.

    The UUID is a hash of the account and its sign-up sequence number, so it is stable across task retries.
    """
    validated = users.migrate_users(
        accounts.withColumn("user_id", lit(None).cast("string"))
    )
    draft.append("rejected_users", validated.rejected)
    keyed_users = draft.next_keys("users", validated.accepted, "_sign_up")
    draft.append(
        "users",
        keyed_users.withColumn(
            "user_id", deterministic_uuid(*keyed_users.columns)
        ).drop("_sign_up"),
    )


def ingest_events(draft: Transaction, events: DataFrame) -> None:
    """Append events to the user-partitioned log with the next serial ids. Rejected events do not consume ids."""
    validated = event_log.migrate_events(
        events.withColumn("log_id", lit(None).cast("long"))
    )
    draft.append("rejected_user_logs", validated.rejected)
    max_log_id = draft.last_key("user_logs", "log_id")
    keyed_events = draft.next_keys(
        "user_logs", validated.accepted.drop("log_id"), "log_id", after=max_log_id
    )
    write_hash_partitioned(
        draft, "user_logs", keyed_events, "user_id", event_log.LOG_BUCKETS
    )
