"""Schemas and readers for the input tables. Schemas are always declared, never inferred."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "car_sales_raw": """
        id bigint, auto string, gasoline_consumption double, price double, date date,
        person string, phone string, discount smallint, brand_origin string""",
    "cafe_reports": """
        report_date date, cafe_name string, type string, avg_check decimal(9,2), manager string,
        manager_phone string, longitude double, latitude double, menu string, received_at timestamp_ntz""",
    "districts": "district_name string, district_geom array<array<struct<lon: double, lat: double>>>",
    "employees": "id string, name string, rate int, rate_changes string, rate_changes_at timestamp_ntz",
    "projects": "id string, is_active boolean, estimated_time int, close_requested_at timestamp_ntz",
    "work_logs": """
        log_id bigint, employee_id string, project_id string, work_date date, work_hours int,
        required_review boolean, is_paid boolean, logged_at timestamp_ntz""",
    "app_users": """
        user_id string, first_name string, last_name string, city_id bigint, gender string,
        birth_date string, registration_date string""",
    "food_orders": """
        order_id bigint, order_dt timestamp_ntz, user_id string, device_type string, city_id bigint,
        total_cost decimal(18,2), final_cost decimal(18,2),
        payment_requests array<struct<requested_at: timestamp_ntz, amount: decimal(18,2)>>""",
    "order_items": "order_id bigint, item bigint, count int",
    "dishes": "object_id bigint, name string, spicy int, fish int, meat int",
    "order_statuses": """
        order_id bigint, status_id int, status_dt timestamp_ntz, payment_id bigint, payment_sum decimal(18,2)""",
    "user_logs": """
        log_id bigint, visitor_uuid string, user_id string, event string, datetime timestamp_ntz, log_date date""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return an input table's path, ``<name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
