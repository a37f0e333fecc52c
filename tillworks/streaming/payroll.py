"""Streaming jobs for time entries and employee updates."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from tillworks.operators.constraints import validate_rows, all_not_null
from tillworks.operators.joins import join_skewed
from tillworks.plans.payroll import jobs, rates, salaries, timesheets
from tillworks.session import checkpoint_reliably, get_shuffle_partitions
from tillworks.sources.slices import partition_by_hash, partition_by_month
from tillworks.sources.store import Transaction
from tillworks.streaming.sink import StreamJob


def work_logs(entries: DataFrame, projects: DataFrame) -> StreamJob:
    """Validate time entries and route each to ``logs`` or ``rejected_entries``. Late entries are only flagged."""
    return StreamJob(
        "work_logs",
        timesheets.validate_time_entries(entries, projects),
        jobs.write_work_logs,
    )


def rate_history(writes: DataFrame, today: date | None = None) -> StreamJob:
    """Append each incoming employee row's rate to ``rate_history``, dated ``today`` (default: the processing date)."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        validated = validate_rows(batch_df, {"missing_rate": all_not_null("rate")})
        txn.append("rejected_writes", validated.rejected)
        from_date = lit(today or datetime.now(UTC).date()).alias("from_date")
        jobs.append_rate_history(
            txn,
            validated.accepted.select(
                col("id").alias("employee_id"), "rate", from_date
            ),
        )

    return StreamJob("rate_history", writes.select("id", "name", "rate"), write_batch)


def rate_changes(filers: DataFrame, employees: DataFrame) -> StreamJob:
    """Maintain ``rates`` by applying all rate change requests received so far to the employees' initial rates.

    Requests can arrive out of order, so accepted changes are stored in ``rate_changes``. Employees who appear in a
    batch or are targeted by its requests are recomputed from their full change history.
    """

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        validated = rates.validate_rate_requests(batch_df)
        num_partitions = get_shuffle_partitions(txn.spark)
        txn.append(
            "rate_changes",
            validated.accepted,
            slice_by=partition_by_hash(num_partitions, "employee_id"),
        )
        txn.append("rejected_calls", validated.rejected)
        initial_rates_df = employees.select("id", "rate")
        changes_df = txn.last_written("rate_changes")
        if "rates" in txn:
            affected_ids_df = checkpoint_reliably(
                changes_df.select("employee_id")
                .union(batch_df.select(lower("id")))
                .distinct()
            )
            initial_rates_df = initial_rates_df.join(
                affected_ids_df, lower("id") == col("employee_id"), "left_semi"
            )
            changes_df = join_skewed(
                txn.near("rate_changes", affected_ids_df),
                affected_ids_df,
                "employee_id",
                "left_semi",
            )
        current_rates_df = rates.get_final_rates(
            rates.apply_rate_changes(initial_rates_df, changes_df)
        )
        txn.upsert("rates", current_rates_df.select("id", "rate", "changes"), ["id"])

    return StreamJob("rate_changes", filers, write_batch)


def monthly_salary(logs: DataFrame, employees: DataFrame) -> StreamJob:
    """Maintain each employee's payable hours and salary per month in ``monthly_salaries``."""

    def upsert_batch(txn: Transaction, updates_df: DataFrame) -> None:
        # Checkpoint first: the aggregation must be fully read to commit its state, and a join does not guarantee that.
        salaries_df = salaries.monthly_salary(
            checkpoint_reliably(updates_df), employees
        )
        txn.merge(
            "monthly_salaries",
            salaries_df,
            ["employee_id", "month"],
            partition_by_month("month"),
        )

    return StreamJob(
        "monthly_salary", salaries.aggregate_monthly_hours(logs), upsert_batch
    )
