"""Registry of streaming jobs and an entry point to run them on a directory of input tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillworks.sources.tables import read_tables, table_path
from tillworks.streaming import delivery, payroll, sales
from tillworks.streaming.feeds import read_file_stream
from tillworks.streaming.sink import StreamJob


class StreamSpec(NamedTuple):
    """A job builder and its inputs: streaming tables (``arriving``) followed by static tables (``fixed``)."""

    build: Callable[..., StreamJob]
    arriving: tuple[str, ...]
    fixed: tuple[str, ...] = ()


STREAMS = {
    "car-sales": StreamSpec(sales.car_sales, ("car_sales_raw",)),
    "cafe-checks": StreamSpec(sales.cafe_checks, ("cafe_reports",)),
    "work-logs": StreamSpec(payroll.work_logs, ("work_logs",), ("projects",)),
    "rate-history": StreamSpec(payroll.rate_history, ("employees",)),
    "rate-changes": StreamSpec(payroll.rate_changes, ("employees",), ("employees",)),
    "monthly-salary": StreamSpec(
        payroll.monthly_salary, ("work_logs",), ("employees",)
    ),
    "payments": StreamSpec(delivery.payments, ("food_orders",), ("order_statuses",)),
    "user-logs": StreamSpec(delivery.user_logs, ("user_logs",)),
    "order-status": StreamSpec(delivery.order_status, ("order_statuses",)),
    "unpaid-orders": StreamSpec(
        delivery.unpaid_orders, ("food_orders", "order_statuses")
    ),
}


def run_stream(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    name: str,
    every: str | None = None,
) -> None:
    """Process the input files that have arrived since the stream last ran.

    If ``every`` is set, such as ``"5 minutes"``, the stream keeps running with that trigger interval.
    """
    spec = STREAMS[name]
    input_streams = [
        read_file_stream(spark, table_path(input_folder, table), table)
        for table in spec.arriving
    ]
    job = spec.build(*input_streams, *read_tables(spark, input_folder, *spec.fixed))
    if every:
        job.start(output_folder, processingTime=every).awaitTermination()
    else:
        job.catch_up(output_folder)
