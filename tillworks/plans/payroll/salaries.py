"""Salary calculations for payable hours, meaning those that are neither already paid nor held for review."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct, trunc

from tillworks.operators.constraints import all_not_null

# The hours per period that are paid at the base rate, and the rate multiplier for hours beyond that.
NORM_HOURS = 160
OVERTIME_FACTOR = Decimal("1.25")

PAYABLE = "NOT required_review AND NOT is_paid"


def build_salary_sql(
    norm_hours: int = NORM_HOURS, overtime_factor: Decimal = OVERTIME_FACTOR
) -> str:
    """Build the SQL expression for salary from ``worked_hours`` and ``rate``. It yields null if either is null."""
    return f"CAST(rate * (worked_hours + ({overtime_factor} - 1) * greatest(worked_hours - {norm_hours}, 0)) AS DECIMAL(18,2))"


def period_salary(
    logs: DataFrame,
    employees: DataFrame,
    first_day: date,
    last_day: date,
    *extra_aggs: Column,
    norm_hours: int = NORM_HOURS,
    overtime_factor: Decimal = OVERTIME_FACTOR,
) -> DataFrame:
    """Return ``rate``, ``worked_hours``, any extra aggregates and ``salary`` per employee with payable logs in a period.

    The current rate applies throughout, and the overtime threshold applies once regardless of the period's length.
    """
    payable = logs.filter(PAYABLE).filter(col("work_date").between(first_day, last_day))
    hours = payable.groupBy(col("employee_id").alias("id")).agg(
        _worked_hours(), *extra_aggs
    )
    return (
        employees.select("id", "rate")
        .join(hours, "id")
        .withColumn("salary", expr(build_salary_sql(norm_hours, overtime_factor)))
    )


def aggregate_monthly_hours(logs: DataFrame) -> DataFrame:
    """Aggregate payable ``worked_hours`` by employee and ``month``. Supports streaming input."""
    payable = logs.filter(PAYABLE).filter(all_not_null("employee_id", "work_date"))
    return payable.groupBy(
        "employee_id", trunc("work_date", "month").alias("month")
    ).agg(_worked_hours())


def monthly_salary(monthly_hours: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute monthly salaries at each employee's current rate, dropping unknown employees."""
    hours_with_rates = monthly_hours.join(
        employees.select(col("id").alias("employee_id"), "rate"), "employee_id"
    )
    return hours_with_rates.withColumn("salary", expr(build_salary_sql())).drop("rate")


def compute_salary_at_historic_rates(logs: DataFrame, history: DataFrame) -> DataFrame:
    """Compute monthly pay, with each day's regular and overtime hours paid at the rate in effect on that day.

    Each day has a single rate, and its overtime depends only on its total hours, not on the order of its entries.
    Logs and history are therefore both aggregated to one row per employee and day, and a window over their union
    replaces an as-of join.
    """
    daily_hours = logs.filter(PAYABLE).filter(
        all_not_null("employee_id", "work_date", "work_hours")
    )
    daily_hours = daily_hours.groupBy("employee_id", col("work_date").alias("day")).agg(
        F.sum("work_hours").alias("hours")
    )
    daily_rates = history.groupBy("employee_id", col("from_date").alias("day"))
    daily_rates = daily_rates.agg(F.max(struct("step", "rate")).alias("entry"))

    employee_window = Window.partitionBy("employee_id").orderBy("day")
    timeline = daily_hours.unionByName(
        daily_rates, allowMissingColumns=True
    ).withColumns(
        {
            "rate": F.max("entry").over(employee_window)["rate"],
            "month": trunc("day", "month"),
        }
    )
    cumulative_hours = F.sum("hours").over(
        Window.partitionBy("employee_id", "month").orderBy("day")
    )
    timeline = timeline.filter(all_not_null("hours", "rate")).withColumn(
        "so_far", cumulative_hours
    )
    norm_hours = lit(NORM_HOURS)
    overtime_hours = greatest("so_far", norm_hours) - greatest(
        col("so_far") - col("hours"), norm_hours
    )
    daily_pay = col("rate") * (col("hours") + overtime_hours * (OVERTIME_FACTOR - 1))
    return timeline.groupBy("employee_id", "month").agg(
        F.sum("hours").alias("worked_hours"),
        F.sum(daily_pay).cast("decimal(18,2)").alias("salary"),
    )


def _worked_hours() -> Column:
    return F.sum("work_hours").alias("worked_hours")
