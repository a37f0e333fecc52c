"""Payroll queries over a directory of input tables. Queries that run jobs write to a new scratch store."""

from calendar import monthrange
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, trunc

from tillworks.operators.constraints import enforce_keys
from tillworks.plans.payroll import (
    jobs,
    projects,
    rates,
    salaries,
    sql_functions,
    timesheets,
)
from tillworks.session import scratch_folder
from tillworks.sources.store import Transaction, Store
from tillworks.sources.tables import read_table, read_tables

TODAY = date(2023, 6, 15)
PAY_PERIOD = (date(2023, 5, 1), date(2023, 5, 31))
INDEXATION_PERCENT = 10
# The first day of each quarter from April 2021 to April 2023.
QUARTER_START_DATES = tuple(
    date(2021 + quarter // 4, quarter % 4 * 3 + 1, 1) for quarter in range(1, 10)
)
QUARTERLY_INDEXATION_PERCENT = 2
# Maps the first day of each month to close to its rate indexation percentage, or None for no indexation.
INDEXATION_PERCENT_BY_MONTH = {
    date(2023, 3, 1): None,
    date(2023, 4, 1): INDEXATION_PERCENT,
    date(2023, 5, 1): None,
    date(2023, 6, 1): None,
}


def payroll_month_close(
    spark: SparkSession,
    data_dir: str,
    period: tuple[date, date] = PAY_PERIOD,
    percent: int = INDEXATION_PERCENT,
) -> DataFrame:
    """Run the full month-end close and return the stored salaries."""
    tables = jobs.run_month_close(
        spark, data_dir, scratch_folder(spark, "payroll"), *period, percent, TODAY
    )
    return tables["salaries"].drop("month")


def payroll_consecutive_months(
    spark: SparkSession,
    data_dir: str,
    months: Mapping[date, int | None] = INDEXATION_PERCENT_BY_MONTH,
) -> DataFrame:
    """Close consecutive months incrementally and return every employee's rate, history and pay after each close."""
    employees, all_projects, entries = read_tables(
        spark, data_dir, "employees", "projects", "work_logs"
    )
    event_sources = (
        (entries, "logged_at"),
        (employees, "rate_changes_at"),
        (all_projects, "close_requested_at"),
    )

    def clamp_month(time_col: str) -> Column:
        """Truncate a timestamp to its month, clamped to the range of ``months``. Nulls map to the last month."""
        return greatest(
            least(trunc(col(time_col).cast("date"), "month"), lit(max(months))),
            lit(min(months)),
        )

    store = _create_scratch_store(spark)
    summaries = []
    store.publish(
        "enrolment", jobs.insert_new_employees_and_projects, employees, all_projects
    )
    for first_day, percent in sorted(months.items()):
        last_day = first_day.replace(day=monthrange(first_day.year, first_day.month)[1])
        pay_period = jobs.PayPeriod(
            first_day,
            last_day,
            *(
                df.filter(clamp_month(time_col) == first_day)
                for df, time_col in event_sources
            ),
            percent,
        )
        tables = store.publish(
            f"close {first_day}", jobs.run_month_end_close, pay_period, last_day
        )
        summaries.append(jobs.build_employee_summary(tables, first_day))
    return reduce(DataFrame.union, summaries)


def apply_rate_changes(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Apply all requested rate changes and return each employee's stored rate before and after."""
    tables = _create_scratch_store(spark).publish(
        "changes",
        jobs.process_rate_changes,
        read_table(spark, data_dir, "employees"),
        today,
    )
    return tables["employees"].select("id", "old_rate", "rate", "changes")


def index_rates(
    spark: SparkSession, data_dir: str, percent: int = INDEXATION_PERCENT
) -> DataFrame:
    """Apply indexation to all rates and return each employee's stored rate before and after."""
    employees = read_table(spark, data_dir, "employees")
    tables = _create_scratch_store(spark).publish(
        "indexation", jobs.apply_rate_indexation, employees, percent, TODAY
    )
    return tables["employees"].select("id", "old_rate", "rate")


def rate_history(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Initialize the rate history, apply the requested changes, and return the stored history."""
    employees = read_table(spark, data_dir, "employees")

    def build_history(txn: Transaction) -> None:
        jobs.initialize_rate_history(txn, employees)
        jobs.process_rate_changes(txn, employees, today)
        txn.check(enforce_keys, jobs.HISTORY_FOREIGN_KEYS)

    return _create_scratch_store(spark).publish("changes", build_history)[
        "rate_history"
    ]


def rate_replay_with_indexation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's rate after replaying all requested changes interleaved with quarterly indexation."""
    employees = read_table(spark, data_dir, "employees")
    changes = rates.validate_rate_requests(employees).accepted
    replayed = rates.replay_with_indexation(
        employees.select("id", "rate"),
        changes,
        QUARTER_START_DATES,
        QUARTERLY_INDEXATION_PERCENT,
    )
    return replayed.select("id", "rate", "times_below_mean")


def log_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store all time entries, and return each with its outcome."""
    validated = timesheets.validate_time_entries(
        *read_tables(spark, data_dir, "work_logs", "projects")
    )
    return jobs.read_submitted_entries(
        _create_scratch_store(spark).publish("entries", jobs.write_work_logs, validated)
    )


def repeated_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate time entries and the hours that would be overpaid."""
    return timesheets.find_duplicate_entries(read_table(spark, data_dir, "work_logs"))


def close_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the close requests and return, for each, its bonus logs or a single closed or rejected status row."""
    inputs = read_tables(spark, data_dir, "projects", "work_logs")
    tables = _create_scratch_store(spark).publish(
        "closures", jobs.close_projects, *inputs
    )
    results = tables["logs"].select(
        "project_id", _outcome_column("bonus"), "employee_id", "work_date", "work_hours"
    )
    for status_rows in (
        tables["closures"]
        .filter(col("bonus") == 0)
        .select("project_id", _outcome_column("closed")),
        tables["rejected_requests"].select("project_id", _outcome_column("rejected")),
    ):
        results = results.unionByName(status_rows, allowMissingColumns=True)
    return results


def replay_work_and_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay time entries and close requests in event-time order, and summarize the outcomes by project."""
    inputs = read_tables(spark, data_dir, "projects", "work_logs")
    tables = _create_scratch_store(spark).publish(
        "replay", jobs.replay_work_events, *inputs
    )
    return projects.summarize_project_entries(
        tables["projects"], jobs.read_submitted_entries(tables), tables["closures"]
    )


def top_project_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's top three employee names by hours, and register the SQL function of the same name."""
    return sql_functions.register_top_project_workers(
        *read_tables(spark, data_dir, "work_logs", "employees")
    )


def project_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's hours and cost against its estimate."""
    return projects.compute_budget_burn(
        *read_tables(spark, data_dir, "projects", "work_logs", "employees")
    )


def period_salary(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = PAY_PERIOD
) -> DataFrame:
    """Return each employee's pay for a period, and register the SQL function of the same name."""
    logs, employees = read_tables(spark, data_dir, "work_logs", "employees")
    sql_functions.register_period_salary(logs, employees)
    return salaries.period_salary(logs, employees, *period).drop("rate")


def salary_at_historic_rates(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return monthly pay at the rate in effect on each work date, derived from the requested rate changes."""
    logs, employees = read_tables(spark, data_dir, "work_logs", "employees")
    ledger = rates.apply_rate_changes(
        employees.select("id", "rate"), rates.validate_rate_requests(employees).accepted
    )
    history = rates.seed_rate_history(employees).unionByName(
        rates.build_rate_change_entries(ledger, today)
    )
    return salaries.compute_salary_at_historic_rates(logs, history)


def _create_scratch_store(spark: SparkSession) -> Store:
    return Store.scratch(spark, "payroll")


def _outcome_column(outcome: str) -> Column:
    return lit(outcome).alias("outcome")
