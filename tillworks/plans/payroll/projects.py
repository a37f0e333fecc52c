"""Project closure, closure bonuses, and reports on project hours and cost.

Logs are pre-aggregated by project and employee, or by project and day, so that an overhead project with a large
share of all entries does not cause data skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_first,
    least,
    lit,
    when,
)

from tillworks.functions.numeric import integer_divide
from tillworks.operators.constraints import (
    ValidationResult,
    validate_rows,
    all_not_null,
)
from tillworks.operators.joins import join_skewed
from tillworks.operators.mutations import update_where
from tillworks.operators.ranking import top_n_per_group

# The percentage of the saved hours that is paid out as bonus, and the cap on bonus hours per worker.
BONUS_PERCENT = 75
MAX_BONUS_HOURS = 16


def with_close_requests(projects: DataFrame, requests: DataFrame) -> DataFrame:
    """Merge close requests (``id``, ``close_requested_at``) into the projects, keeping the earliest timestamp."""
    earliest_requests = requests.groupBy("id").agg(
        F.min("close_requested_at").alias("asked_at")
    )
    joined = projects.join(earliest_requests, "id", "left")
    return joined.withColumn(
        "close_requested_at", least("close_requested_at", "asked_at")
    ).drop("asked_at")


def validate_close_requests(projects: DataFrame) -> ValidationResult:
    """Validate pending close requests, rejecting those for projects that are already closed."""
    requests = projects.filter(all_not_null("close_requested_at")).withColumnRenamed(
        "id", "project_id"
    )
    return validate_rows(requests, {"already_closed": col("is_active")})


def close_projects(projects: DataFrame) -> DataFrame:
    """Mark projects with a pending close request as inactive and clear the request."""
    return update_where(
        projects,
        all_not_null("close_requested_at"),
        {"is_active": False, "close_requested_at": None},
    )


def aggregate_project_workers(logs: DataFrame) -> DataFrame:
    """Aggregate total ``hours`` and the number of ``entries`` by project and employee."""
    grouped = logs.groupBy("project_id", "employee_id")
    return grouped.agg(F.sum("work_hours").alias("hours"), count("*").alias("entries"))


def closures(
    requests: DataFrame, workers: DataFrame, per_worker: bool = False
) -> DataFrame:
    """Compute the closing date, ``bonus`` hours and number of ``bonus_logs`` for each close request.

    The saved hours are divided by the project's number of entries with a non-null employee, or with ``per_worker``
    by its number of employees. A project without an estimate, hours or savings has a bonus of 0.
    """
    share_count = when(all_not_null("employee_id"), 1 if per_worker else col("entries"))
    totals = workers.groupBy("project_id").agg(
        F.sum("hours").alias("hours"),
        F.sum(share_count).alias("shares"),
        count("*").alias("workers"),
    )
    uncapped_bonus = integer_divide(
        (col("estimated_time") - col("hours")) * BONUS_PERCENT, col("shares") * 100
    )
    bonus = when(
        uncapped_bonus > 0, least(uncapped_bonus, lit(MAX_BONUS_HOURS))
    ).otherwise(0)
    return requests.join(totals, "project_id", "left").select(
        "project_id",
        col("close_requested_at").cast("date").alias("closed_on"),
        bonus.cast("int").alias("bonus"),
        when(uncapped_bonus > 0, col("workers")).otherwise(0).alias("bonus_logs"),
    )


def bonus_logs(closed_projects: DataFrame, workers: DataFrame) -> DataFrame:
    """Build a payable bonus log, with a null ``log_id``, for each worker of each closed project that has a bonus."""
    return join_skewed(
        workers, closed_projects.filter(col("bonus") > 0), "project_id"
    ).select(
        lit(None).cast("long").alias("log_id"),
        "employee_id",
        "project_id",
        col("closed_on").alias("work_date"),
        col("bonus").alias("work_hours"),
        lit(False).alias("required_review"),
        lit(False).alias("is_paid"),
        lit(True).alias("is_bonus"),
    )


def summarize_project_entries(
    projects: DataFrame, entries: DataFrame, closed_projects: DataFrame
) -> DataFrame:
    """Summarize each project's entry counts by outcome, its accepted hours and, if it closed, its bonus."""
    outcome = col("outcome")
    counts = entries.groupBy("project_id").agg(
        count_if(outcome == "accepted").alias("accepted"),
        count_if(outcome == "project_closed").alias("rejected_closed"),
        count_if(outcome == "invalid_hours").alias("rejected_hours"),
        F.sum(when(outcome == "accepted", col("work_hours"))).alias("accepted_hours"),
    )
    summary = projects.select(_project_id()).join(counts, "project_id", "left")
    return summary.join(closed_projects.drop("closed_on"), "project_id", "left").fillna(
        0
    )


def top_project_workers(logs: DataFrame, employees: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` employee names by hours for each project.

    Employees with the same name are aggregated together, and a name with only null hours ranks first.
    """
    names = employees.select(
        col("id").alias("employee_id"), col("name").alias("employee")
    )
    workers = join_skewed(
        aggregate_project_workers(logs.filter(all_not_null("project_id"))),
        names,
        "employee_id",
    )
    totals = workers.groupBy("project_id", "employee").agg(
        F.sum("hours").alias("work_hours")
    )
    order = [desc_nulls_first("work_hours"), asc_nulls_last("employee")]
    return top_n_per_group(totals, ["project_id"], order, n).select(
        "project_id", "place", "employee", "work_hours"
    )


def compute_budget_burn(
    projects: DataFrame, logs: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compute each project's hours, worker count, cost at base rates and the date it first exceeded its estimate."""
    rates = employees.select(col("id").alias("employee_id"), "rate")
    actuals = (
        join_skewed(aggregate_project_workers(logs), rates, "employee_id", "left")
        .groupBy("project_id")
        .agg(
            F.sum("hours").alias("logged_hours"),
            count("employee_id").alias("workers"),
            F.sum(col("hours") * col("rate")).alias("labour_cost"),
        )
    )
    estimates = projects.select(_project_id(), "estimated_time")
    daily_hours = (
        logs.filter(all_not_null("work_date"))
        .groupBy("project_id", "work_date")
        .agg(F.sum("work_hours").alias("hours"))
    )
    daily_hours = daily_hours.withColumn(
        "so_far",
        F.sum("hours").over(Window.partitionBy("project_id").orderBy("work_date")),
    )
    over_budget = daily_hours.join(estimates, "project_id").filter(
        col("so_far") > col("estimated_time")
    )
    overruns = over_budget.groupBy("project_id").agg(
        F.min("work_date").alias("overrun_date")
    )
    burn = estimates.join(actuals, "project_id", "left").join(
        overruns, "project_id", "left"
    )
    return burn.fillna(0, ["logged_hours", "workers", "labour_cost"])


def _project_id() -> Column:
    return col("id").alias("project_id")
