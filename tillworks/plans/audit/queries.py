"""Queries that find unique and foreign key violations in the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from tillworks.operators.constraints import ForeignKey, UniqueKey, audit_keys
from tillworks.plans.delivery.users import migrate_users
from tillworks.sources.tables import read_table

UNIQUE_KEYS = (
    UniqueKey("car_sales_raw", ("id",), primary=True, label="car_sale_id"),
    UniqueKey("food_orders", ("order_id",), primary=True, label="order_id"),
    UniqueKey(
        "cafe_reports", ("cafe_name", "report_date"), primary=True, label="cafe_day"
    ),
    UniqueKey("order_statuses", ("payment_id",), label="payment_id"),
    UniqueKey("managers", ("manager_phone",), label="manager_phone"),
)

FOREIGN_KEYS = (
    ForeignKey("work_logs", "employee_id", "employees", "id"),
    ForeignKey("work_logs", "project_id", "projects", "id"),
    ForeignKey("order_items", "order_id", "food_orders", "order_id"),
    ForeignKey("order_items", "item", "dishes", "object_id"),
    ForeignKey("order_statuses", "order_id", "food_orders", "order_id"),
    ForeignKey("food_orders", "user_id", "app_users", "user_id"),
    ForeignKey("user_logs", "user_id", "app_users", "user_id"),
)


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value that violates one of ``UNIQUE_KEYS``, as strings, with its row count."""
    source_table_names = {key.table for key in UNIQUE_KEYS} - {"managers"}
    tables = {name: read_table(spark, data_dir, name) for name in source_table_names}
    tables["managers"] = (
        tables["cafe_reports"].select("manager", "manager_phone").distinct()
    )
    value_columns = (
        get("key_value", index).alias(f"value{index + 1}") for index in range(2)
    )
    return audit_keys(tables, UNIQUE_KEYS).select(
        "key_name", *value_columns, "row_count"
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value that violates one of ``FOREIGN_KEYS``, as a string.

    Only users accepted by the user migration count as parent rows.
    """
    table_names = {name for key in FOREIGN_KEYS for name in (key.table, key.parent)}
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    tables["app_users"] = migrate_users(tables["app_users"]).accepted
    orphans = audit_keys(tables, FOREIGN_KEYS).withColumn(
        "key_value", get("key_value", 0)
    )
    return orphans.toDF("child_column", "missing_key", "row_count")
