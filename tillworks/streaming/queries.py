"""Queries that backfill each stream from historical input into a new scratch store and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.delivery.jobs import join_payments_to_statuses
from tillworks.plans.delivery.queries import NOW
from tillworks.plans.payroll.jobs import read_submitted_entries
from tillworks.plans.payroll.queries import TODAY
from tillworks.session import scratch_folder
from tillworks.sources.store import Snapshot
from tillworks.sources.tables import read_table
from tillworks.streaming import delivery, payroll, sales
from tillworks.streaming.feeds import replay_table
from tillworks.streaming.sink import StreamJob


def stream_car_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car buyer's surrogate key, purchase count, total paid and last sale date."""
    return _backfill(sales.car_sales(replay_table(spark, data_dir, "car_sales_raw")))[
        "client_totals"
    ]


def stream_cafe_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported average check for each cafe and day."""
    return _backfill(sales.cafe_checks(replay_table(spark, data_dir, "cafe_reports")))[
        "daily_checks"
    ]


def stream_work_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every time entry with its validation outcome."""
    job = payroll.work_logs(
        replay_table(spark, data_dir, "work_logs"),
        read_table(spark, data_dir, "projects"),
    )
    return read_submitted_entries(_backfill(job))


def stream_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a history record for every employee row with a non-null rate."""
    return _backfill(
        payroll.rate_history(replay_table(spark, data_dir, "employees"), TODAY)
    )["rate_history"]


def stream_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's rate after applying all accepted changes."""
    job = payroll.rate_changes(
        replay_table(spark, data_dir, "employees"),
        read_table(spark, data_dir, "employees"),
    )
    return _backfill(job)["rates"]


def stream_monthly_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's payable hours and salary per month."""
    job = payroll.monthly_salary(
        replay_table(spark, data_dir, "work_logs"),
        read_table(spark, data_dir, "employees"),
    )
    return _backfill(job)["monthly_salaries"]


def stream_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every newly recorded payment joined to its paid status."""
    statuses_df = read_table(spark, data_dir, "order_statuses")
    return join_payments_to_statuses(
        _backfill(
            delivery.payments(
                replay_table(spark, data_dir, "food_orders"), statuses_df, NOW
            )
        )
    )


def stream_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitioned, deduplicated event log."""
    return _backfill(delivery.user_logs(replay_table(spark, data_dir, "user_logs")))[
        "user_logs"
    ]


def stream_current_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest status and whether it has been paid."""
    return _backfill(
        delivery.order_status(replay_table(spark, data_dir, "order_statuses"))
    )["current_statuses"]


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return created, paid and unpaid order counts per city and day."""
    input_streams = (
        replay_table(spark, data_dir, table)
        for table in ("food_orders", "order_statuses")
    )
    return _backfill(delivery.unpaid_orders(*input_streams))["unpaid_counts"]


def _backfill(job: StreamJob) -> Snapshot:
    return job.catch_up(scratch_folder(job.rows.sparkSession, job.name))
