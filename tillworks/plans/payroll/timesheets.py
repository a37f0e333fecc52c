"""Validation of submitted time entries. All functions support both batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
)

from tillworks.operators.constraints import all_not_null
from tillworks.operators.joins import join_salted, join_skewed
from tillworks.plans.payroll.salaries import PAYABLE

# The valid range of hours per entry, and the thresholds for hours and days late above which it requires review.
MIN_WORK_HOURS = 1
MAX_WORK_HOURS = 24
MAX_UNREVIEWED_HOURS = 16
MAX_DAYS_LATE = 7

ENTRY_COLUMNS = ("log_id", "employee_id", "project_id", "work_date", "work_hours")


def validate_time_entries(
    entries: DataFrame, projects: DataFrame, honour_requests: bool = False
) -> DataFrame:
    """Add an ``outcome`` to every entry and recompute ``required_review`` for accepted entries.

    An entry is rejected as ``project_closed`` or ``invalid_hours``, in that order of precedence. Only definite
    violations are rejected, so unknown projects and null values pass. With ``honour_requests``, a project also
    counts as closed from the time of its close request.
    """
    is_closed = col("is_active").eqNullSafe(False)
    cutoff_time = (
        col("close_requested_at")
        if honour_requests
        else lit(None).cast("timestamp_ntz")
    )
    project_status = projects.select(
        col("id").alias("project_id"),
        is_closed.alias("closed"),
        cutoff_time.alias("shut_from"),
    )
    # A streaming DataFrame cannot be sampled to detect hot keys.
    join_fn = join_skewed if entries.isStreaming else join_salted
    joined = join_fn(
        entries,
        project_status.filter(col("closed") | isnotnull("shut_from")),
        "project_id",
        "left",
    )
    outcome = (
        when(col("closed") | (col("logged_at") >= col("shut_from")), "project_closed")
        .when(
            ~col("work_hours").between(MIN_WORK_HOURS, MAX_WORK_HOURS), "invalid_hours"
        )
        .otherwise("accepted")
    )
    joined = joined.withColumn("outcome", outcome)
    review_flag = when(is_accepted(), _requires_review()).alias("required_review")
    return joined.select(*ENTRY_COLUMNS, "outcome", review_flag, "is_paid", "logged_at")


def find_duplicate_entries(logs: DataFrame) -> DataFrame:
    """Find entries that were submitted more than once under different ids, which validation does not reject.

    ``excess_hours`` is the number of payable hours that would be overpaid, given that each entry should be paid
    only once in total.
    """
    groups = logs.filter(all_not_null(*ENTRY_COLUMNS)).groupBy(
        "employee_id", "project_id", "work_date", "work_hours"
    )
    duplicates = groups.agg(
        F.min("log_id").alias("first_log_id"),
        count("*").alias("submissions"),
        count_if("is_paid").alias("paid"),
        count_if(expr(PAYABLE)).alias("payable"),
    ).filter(col("submissions") > 1)
    excess_count = when(col("paid") > 0, col("payable")).otherwise(
        greatest(col("payable") - 1, lit(0))
    )
    return duplicates.withColumn("excess_hours", excess_count * col("work_hours"))


def is_accepted() -> Column:
    return col("outcome") == "accepted"


def _requires_review() -> Column:
    """Flag entries that exceed the hours threshold, are future-dated at submission, or were submitted too late."""
    days_late = datediff(col("logged_at").cast("date"), "work_date")
    return (
        (col("work_hours") > MAX_UNREVIEWED_HOURS)
        | ~days_late.between(0, MAX_DAYS_LATE)
    ).eqNullSafe(True)
