"""Order deduplication, id assignment and status queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    isnull,
    lit,
    struct,
    when,
)

from tillworks.functions.dates import timestamp_ntz_literal
from tillworks.operators.constraints import ValidationResult, all_not_null
from tillworks.operators.joins import join_salted, join_skewed
from tillworks.operators.keys import assign_serial_keys
from tillworks.operators.mutations import append_rows
from tillworks.session import checkpoint_reliably

# Status names in status_id order, starting from 1.
STATUS_NAMES = ("created", "paid", "cooking", "on_the_way", "delivered", "cancelled")
CREATED = 1
PAID = 2

_NEW_ORDER_COLUMNS = ("user_id", "device_type", "total_cost")


def deduplicate_stored_orders(orders: DataFrame) -> ValidationResult:
    """Deduplicate the orders that have an ``order_id``, and drop the derivable columns.

    Identical rows collapse to one. If the rows for an id conflict, all are rejected, as the correct one is unknown.
    """
    stored_orders = orders.filter(all_not_null("order_id"))
    payload = struct("order_dt", *_NEW_ORDER_COLUMNS)
    orders_by_id = checkpoint_reliably(
        stored_orders.groupBy("order_id").agg(
            F.min(payload).alias("row"),
            (F.min(payload) == F.max(payload)).alias("agreed"),
        )
    )
    conflicting = join_salted(
        stored_orders,
        orders_by_id.filter("NOT agreed").select("order_id"),
        "order_id",
        "left_semi",
    )
    rejected = conflicting.withColumn("reasons", lit(["conflicting_id"]))
    return ValidationResult(
        orders_by_id.filter("agreed").select("order_id", "row.*"), rejected
    )


def append_orders(
    orders: DataFrame, new_orders: DataFrame, now: datetime, after: int
) -> DataFrame:
    """Append new orders with serial ids above ``after``, keeping only their user, device and cost columns."""
    keyed_orders = assign_serial_keys(
        new_orders.select(*_NEW_ORDER_COLUMNS), "order_id", after=after
    ).rows
    return append_rows(
        orders, keyed_orders, defaults={"order_dt": timestamp_ntz_literal(now)}
    )


def unpaid_order_count(
    orders: DataFrame, statuses: DataFrame, city_id: int | None = None
) -> DataFrame:
    """Count created minus paid statuses per city. Rows are counted, so an order paid twice offsets an unpaid one.

    Both sides are pre-aggregated per order before the join, which also collapses null order ids to one row per city.
    With ``city_id``, only that city's statuses are counted and one row is returned, even if the city has no orders.
    """
    status = col("status_id")
    status_deltas = statuses.filter(status.isin(CREATED, PAID))
    status_deltas = status_deltas.select(
        "order_id", when(status == CREATED, 1).otherwise(-1).alias("balance")
    )
    order_counts = (
        orders.filter(all_not_null("city_id"))
        .groupBy("order_id", "city_id")
        .agg(count("*").alias("copies"))
    )
    unpaid = coalesce(F.sum(col("copies") * col("balance")), lit(0)).alias("unpaid")
    if city_id is not None:
        city_deltas = join_skewed(
            status_deltas, order_counts.filter(col("city_id") == city_id), "order_id"
        )
        return city_deltas.agg(lit(city_id).cast("long").alias("city_id"), unpaid)
    balances = status_deltas.groupBy("order_id").agg(F.sum("balance").alias("balance"))
    return (
        order_counts.join(balances, "order_id", "left").groupBy("city_id").agg(unpaid)
    )


def current_order_status(statuses: DataFrame) -> DataFrame:
    """Return each order's latest valid status and whether it was ever paid. Supports streaming input.

    A null timestamp counts as the latest, and ties are broken by the highest ``status_id``.
    """
    valid_statuses = statuses.filter(
        all_not_null("order_id") & col("status_id").between(1, len(STATUS_NAMES))
    )
    latest_status = F.max(
        struct(isnull("status_dt").alias("undated"), "status_dt", "status_id")
    )
    current = valid_statuses.groupBy("order_id").agg(
        latest_status.alias("newest"), F.max(col("status_id") == PAID).alias("is_paid")
    )
    return current.select("order_id", "newest.status_id", "newest.status_dt", "is_paid")


def latest_order_status(
    orders: DataFrame, statuses: DataFrame, user_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return each user's most recently updated order with its status, breaking ties by the highest ``order_id``.

    With ``user_ids``, statuses are filtered to those users' orders before aggregation.
    """
    if user_ids is None:
        orders_with_status = join_salted(
            orders.filter(all_not_null("user_id")),
            current_order_status(statuses),
            "order_id",
        )
    else:
        user_orders = orders.filter(col("user_id").isin(list(user_ids)))
        user_statuses = join_skewed(
            statuses, user_orders.select("order_id"), "order_id", "left_semi"
        )
        orders_with_status = join_skewed(
            user_orders, current_order_status(user_statuses), "order_id"
        )
    sort_key = struct(
        isnull("status_dt"),
        "status_dt",
        "order_id",
        "status_id",
        "order_dt",
        "final_cost",
    )
    latest = orders_with_status.groupBy("user_id").agg(F.max(sort_key).alias("latest"))
    status_name = element_at(lit(list(STATUS_NAMES)), col("latest.status_id")).alias(
        "status_name"
    )
    return latest.select(
        "user_id",
        "latest.order_id",
        "latest.order_dt",
        "latest.final_cost",
        status_name,
    )
