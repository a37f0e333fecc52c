"""Payroll jobs. Functions that take a transaction are steps for ``Store.publish``, which applies them exactly once."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillworks.operators.constraints import ForeignKey, enforce_keys
from tillworks.operators.joins import join_skewed
from tillworks.plans.payroll import projects, rates, salaries, timesheets
from tillworks.session import run_in_parallel, checkpoint_reliably
from tillworks.sources.store import Transaction, Snapshot, Store
from tillworks.sources.tables import read_tables

HISTORY_FOREIGN_KEYS = (ForeignKey("rate_history", "employee_id", "employees", "id"),)


class PayPeriod(NamedTuple):
    """A pay period's date range, its input data, and an optional ``percent`` by which to index all rates.

    ``calls`` holds rate change requests, with the submitter's ``id``, ``rate_changes`` and ``rate_changes_at``.
    ``close_requests`` holds the project's ``id`` and ``close_requested_at``.
    """

    first_day: date
    last_day: date
    entries: DataFrame
    calls: DataFrame
    close_requests: DataFrame
    percent: int | None = None


def run_month_close(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    first_day: date,
    last_day: date,
    percent: int | None,
    today: date,
) -> Snapshot:
    """Close a pay period: validate time entries, update and index rates, close projects, and compute salaries.

    The input folder holds the period's time entries, rate change requests and close requests. New employees and
    projects are inserted; existing ones keep their state from the previous close. All tables are published atomically,
    reruns are idempotent, and periods must be closed in order.
    """
    if last_day < first_day:
        raise ValueError(
            f"The period ends on {last_day}, before it begins on {first_day}"
        )
    employees, all_projects, entries = read_tables(
        spark, input_folder, "employees", "projects", "work_logs"
    )

    def close_period(draft: Transaction) -> None:
        if first_day.toordinal() <= max(draft.manifest.runs.values(), default=0):
            raise ValueError(
                f"{output_folder} already holds another run that closed {first_day} or a later day"
            )
        insert_new_employees_and_projects(
            draft,
            employees,
            all_projects,
            first_day if "employees" in draft else rates.HISTORY_START_DATE,
        )
        run_month_end_close(
            draft,
            PayPeriod(first_day, last_day, entries, employees, all_projects, percent),
            today,
        )

    run_id = f"close {first_day} to {last_day}" + (
        "" if percent is None else f" at {percent}%"
    )
    return Store(spark, output_folder).publish(
        run_id, close_period, batch=last_day.toordinal()
    )


def insert_new_employees_and_projects(
    draft: Transaction,
    employees: DataFrame,
    all_projects: DataFrame,
    from_date: date = rates.HISTORY_START_DATE,
) -> None:
    """Insert new employees and projects without their pending requests, and seed the new employees' rate history."""
    employee_records = employees.select(
        "id", "name", "rate", lit(0).cast("long").alias("changes")
    )
    project_records = all_projects.withColumn(
        "close_requested_at", lit(None).cast("timestamp_ntz")
    )
    for table, df in (("employees", employee_records), ("projects", project_records)):
        draft.append(
            table, df.join(draft[table], "id", "left_anti") if table in draft else df
        )
    append_rate_history(
        draft, rates.seed_rate_history(draft.last_written("employees"), from_date)
    )


def run_month_end_close(draft: Transaction, month: PayPeriod, today: date) -> None:
    """Apply a month's changes to the stored employees and projects, and append its rate history, logs and salaries.

    Bonuses are based on all of a project's logs to date. Salaries are computed from the logs stored at close time, so
    late-arriving entries do not change them.
    """

    def update_rates() -> None:
        process_rate_changes(draft, draft["employees"], today, month.calls)
        if month.percent is not None:
            apply_rate_indexation(draft, draft["employees"], month.percent, today)
        draft.check(enforce_keys, HISTORY_FOREIGN_KEYS)

    def process_entries_and_closures() -> None:
        write_work_logs(
            draft, timesheets.validate_time_entries(month.entries, draft["projects"])
        )
        unmatched_requests = month.close_requests.join(
            draft["projects"], "id", "left_anti"
        ).withColumnRenamed("id", "project_id")
        close_projects(
            draft,
            projects.with_close_requests(draft["projects"], month.close_requests),
            draft["logs"],
        )
        draft.append(
            "rejected_requests",
            unmatched_requests.withColumn("reasons", lit(["unknown_project"])),
        )

    run_in_parallel(draft.spark, update_rates, process_entries_and_closures)
    bonus_hours = F.sum(when(col("is_bonus"), col("work_hours")).otherwise(0)).alias(
        "bonus_hours"
    )
    monthly_salaries = salaries.period_salary(
        draft["logs"], draft["employees"], month.first_day, month.last_day, bonus_hours
    )
    draft.append("salaries", monthly_salaries.withColumn("month", lit(month.first_day)))


def build_employee_summary(tables: Mapping[str, DataFrame], month: date) -> DataFrame:
    """Return each employee's current rate, ``history_rows`` count, and salary for the closed ``month``, if any."""
    history_counts = (
        tables["rate_history"]
        .groupBy(col("employee_id").alias("id"))
        .agg(count("*").alias("history_rows"))
    )
    monthly_salaries = (
        tables["salaries"].filter(col("month") == month).drop("month", "rate")
    )
    summary = (
        tables["employees"]
        .select("id", "rate")
        .join(history_counts, "id", "left")
        .join(monthly_salaries, "id", "left")
    )
    return summary.fillna(0, ["history_rows", "bonus_hours"]).select(
        lit(month).alias("month"), "*"
    )


def initialize_rate_history(draft: Transaction, employees: DataFrame) -> None:
    """Seed the rate history with each employee's current rate."""
    append_rate_history(draft, rates.seed_rate_history(employees))


def append_rate_history(
    draft: Transaction, entries: DataFrame, several_each: bool = False
) -> None:
    """Append entries to the rate history, assigning the next ``history_id`` values.

    Set ``several_each`` if an employee can have multiple entries, so that their IDs increase with ``step``.
    """
    draft.append_keyed(
        "rate_history",
        entries,
        "history_id",
        ["employee_id", "step"] if several_each else [],
    )


def process_rate_changes(
    draft: Transaction,
    employees: DataFrame,
    today: date,
    filed: DataFrame | None = None,
) -> None:
    """Apply rate change requests, record every resulting rate in the history, and quarantine invalid requests.

    Requests are read from ``filed``, which defaults to ``employees``.
    """
    validated_requests = rates.validate_rate_requests(
        employees if filed is None else filed
    )
    draft.append("rejected_calls", validated_requests.rejected)
    rate_ledger = checkpoint_reliably(
        rates.apply_rate_changes(
            employees.drop("rate_changes", "rate_changes_at"),
            validated_requests.accepted,
        )
    )
    draft.replace("employees", rates.get_final_rates(rate_ledger))
    append_rate_history(
        draft, rates.build_rate_change_entries(rate_ledger, today), several_each=True
    )


def apply_rate_indexation(
    draft: Transaction, employees: DataFrame, percent: int, today: date
) -> None:
    """Apply indexation to all rates and record each in the history, even if unchanged."""
    draft.replace("employees", rates.index_rates(employees, percent))
    append_rate_history(
        draft, rates.build_current_rate_entries(draft["employees"], today)
    )


def write_work_logs(draft: Transaction, judged: DataFrame) -> None:
    """Append the entries accepted by :func:`timesheets.validate_time_entries` to the logs and quarantine the rest."""
    accepted = judged.filter(timesheets.is_accepted()).drop("outcome", "logged_at")
    draft.append("logs", accepted.withColumn("is_bonus", lit(False)))
    draft.append("rejected_entries", judged.filter(~timesheets.is_accepted()))


def read_submitted_entries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return all submitted time entries with their outcome, read from the logs and the quarantine table."""
    accepted = (
        tables["logs"].filter(~col("is_bonus")).withColumn("outcome", lit("accepted"))
    )
    columns = (*timesheets.ENTRY_COLUMNS, "outcome", "required_review")
    return accepted.select(*columns).unionByName(
        tables["rejected_entries"].select(*columns)
    )


def close_projects(
    draft: Transaction, all_projects: DataFrame, logs: DataFrame
) -> None:
    """Process pending close requests, log the bonuses, and quarantine requests for already closed projects."""
    validated_requests = projects.validate_close_requests(all_projects)
    draft.append("rejected_requests", validated_requests.rejected)
    draft.replace("projects", projects.close_projects(all_projects))
    closing_project_ids = validated_requests.accepted.select("project_id")
    project_workers = checkpoint_reliably(
        join_skewed(
            projects.aggregate_project_workers(logs),
            closing_project_ids,
            "project_id",
            "left_semi",
        )
    )
    draft.append(
        "closures", projects.closures(validated_requests.accepted, project_workers)
    )
    draft.append(
        "logs", projects.bonus_logs(draft.last_written("closures"), project_workers)
    )


def replay_work_events(
    draft: Transaction, all_projects: DataFrame, entries: DataFrame
) -> None:
    """Replay time entries and close requests in event-time order.

    Entries logged after a project's close request are rejected and do not affect its bonus.
    """
    write_work_logs(
        draft,
        timesheets.validate_time_entries(entries, all_projects, honour_requests=True),
    )
    close_projects(draft, all_projects, draft["logs"])
