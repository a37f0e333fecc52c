"""Point lookups by city, user or visitor, served from tables sorted by those ids.

Each lookup's filter is pushed down to the Parquet scan, which uses statistics to skip non-matching files and pages.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillworks.operators.keys import assign_serial_keys
from tillworks.plans.delivery import event_log, orders
from tillworks.sources.store import Transaction


def write_lookup_tables(
    draft: Transaction, all_orders: DataFrame, statuses: DataFrame, events: DataFrame
) -> None:
    """Overwrite the three lookup tables.

    Each sort key ends with a high-cardinality column, so a hot city or visitor is spread across many tasks.
    """
    validated = event_log.migrate_events(events)
    draft.replace(
        "orders_by_city", all_orders.orderBy("city_id", "user_id", "order_id")
    )
    draft.replace("statuses_by_order", statuses.orderBy("order_id", "status_dt"))
    draft.replace(
        "logs_by_visitor",
        validated.accepted.orderBy("visitor_uuid", "datetime", "log_id"),
    )
    draft.replace("rejected_visitor_logs", validated.rejected)


def count_unpaid_orders_in_city(
    tables: Mapping[str, DataFrame], city_id: int
) -> DataFrame:
    """Return one row with the city's ``unpaid`` order count, which is 0 if the city has no orders."""
    city_count = orders.unpaid_order_count(
        tables["orders_by_city"], tables["statuses_by_order"], city_id
    )
    return city_count.select("unpaid")


def get_latest_user_order_status(
    tables: Mapping[str, DataFrame], user_id: str
) -> DataFrame:
    """Return the user's most recently updated order with its status, or no rows if there is none."""
    return orders.latest_order_status(
        tables["orders_by_city"], tables["statuses_by_order"], [user_id]
    ).drop("user_id")


def get_visitor_events(tables: Mapping[str, DataFrame], visitor_uuid: str) -> DataFrame:
    """Return all of a visitor's timestamped events, with no row limit, and their chronological ``position``."""
    return assign_serial_keys(
        event_log.get_visitor_timeline(tables["logs_by_visitor"], visitor_uuid),
        "position",
    ).rows
