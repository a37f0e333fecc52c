"""Hourly rate updates: requested percentage changes, indexation, and the history entries for both.

Every step truncates, so an employee's changes cannot be combined and must be applied sequentially. Sorting them
and grouping them into small chunks (the ``run`` column) is distributed across the cluster, even for a single
employee. The only sequential work is one streaming pass over those chunks, which carries just the current rate as
state. Employees without changes skip that pass.

The ``changes`` column counts the updates to an employee's rate so far, and defaults to 0 if the table lacks it.
"""

from collections.abc import Iterator, Sequence
from datetime import date, datetime, time
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    forall,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tillworks.functions.dates import timestamp_ntz_literal
from tillworks.functions.json_text import parse_object_array
from tillworks.functions.numeric import mean_ceiling, integer_divide
from tillworks.functions.uuids import CANONICAL_UUID_PATTERN
from tillworks.operators.constraints import (
    ValidationResult,
    validate_rows,
    all_not_null,
)
from tillworks.operators.joins import join_skewed
from tillworks.operators.mutations import with_columns_evaluated_once
from tillworks.operators.ranking import with_row_numbers
from tillworks.session import checkpoint_reliably, scratch_folder

# The effective date of the initial rates.
HISTORY_START_DATE = date(2020, 12, 26)
# The percentage points that an indexation adds for rates below the mean.
BELOW_MEAN_EXTRA_PERCENT = 2

_CHANGES_PER_CHUNK = 1000


def validate_rate_requests(employees: DataFrame) -> ValidationResult:
    """Validate rate change requests, returning one row per change for valid requests and one per rejected request.

    A request is a JSON array of ``{"employee_id": uuid, "rate_change": integer percentage}``. One invalid element
    rejects the whole request.
    """
    parsed = parse_object_array(
        col("rate_changes"), "employee_id: string, rate_change: string"
    )
    requests = employees.filter(all_not_null("rate_changes"))
    requests = requests.selectExpr(
        "id AS filed_by", "rate_changes_at AS filed_at", "rate_changes"
    )
    requests = with_columns_evaluated_once(requests, {"elements": parsed})

    def has_valid_employee_id(element: Column) -> Column:
        return lower(element.employee_id).rlike(CANONICAL_UUID_PATTERN).eqNullSafe(True)

    def has_valid_rate_change(element: Column) -> Column:
        return isnotnull(
            element.rate_change.try_cast("int")
        ) & element.rate_change.rlike(r"^[+-]?\d+\z")

    rules = {
        "not_an_array_of_objects": all_not_null("elements"),
        "bad_employee_id": forall("elements", has_valid_employee_id),
        "bad_rate_change": forall("elements", has_valid_rate_change),
    }
    validation = validate_rows(requests, rules)
    elements = validation.accepted.select(
        "filed_by", "filed_at", posexplode("elements").alias("element", "change")
    )
    changes = elements.select(
        lower("change.employee_id").alias("employee_id"),
        "filed_at",
        "filed_by",
        "element",
        col("change.rate_change").cast("int").alias("percent"),
    )
    return ValidationResult(changes, validation.rejected.drop("elements"))


def apply_rate_changes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes ordered by request time (nulls last), requester and array position. Unknown ids are ignored.

    Returns a ledger for :func:`get_final_rates` and :func:`build_rate_change_entries`; checkpoint it if both read
    it. A rate that overflows 64 bits fails the job.
    """
    initial_state = _init_rate_state(employees)
    running_rates = _compute_running_rates(
        _chunk_changes(changes.withColumn("period", lit(0))), initial_state
    ).withColumn("is_run", lit(True))
    return initial_state.withColumn("is_run", lit(False)).unionByName(
        running_rates, allowMissingColumns=True
    )


def get_final_rates(ledger: DataFrame) -> DataFrame:
    """Return the employees with all changes applied and their previous rate in ``old_rate``."""
    return _merge_final_rates(
        ledger.filter("NOT is_run").drop("is_run", "run", "days", "rates"),
        ledger.filter("is_run"),
    )


def build_rate_change_entries(ledger: DataFrame, today: date) -> DataFrame:
    """Build a history entry for every change to a non-null rate, dated ``today`` if its request has no timestamp."""
    # Chunks are independent once their rates are computed, so repartition before exploding to spread out hot keys.
    chunks = ledger.filter("is_run").repartition("id", "run")
    prior_change_count = col("changes") - size("rates")
    entries = chunks.select(
        "id",
        prior_change_count.alias("before"),
        posexplode(arrays_zip("days", "rates")),
    )
    from_date = coalesce("col.days", lit(today))
    return _build_history_entries(
        entries, col("before") + col("pos") + 1, col("col.rates"), from_date
    )


def build_current_rate_entries(employees: DataFrame, from_date: date) -> DataFrame:
    """Build a history entry for each employee's current rate, skipping null rates."""
    return _build_history_entries(
        _with_change_count(employees), col("changes"), col("rate"), lit(from_date)
    )


def seed_rate_history(
    employees: DataFrame, from_date: date = HISTORY_START_DATE
) -> DataFrame:
    """Build the initial entries of the rate history."""
    return build_current_rate_entries(employees, from_date)


def index_rates(employees: DataFrame, percent: int) -> DataFrame:
    """Raise all rates by ``percent``, plus two percentage points for rates strictly below the pre-raise mean."""
    flagged = _with_change_count(employees).withColumn(
        "below_mean", _is_below_mean(employees)
    )
    updates = {
        "old_rate": col("rate"),
        "rate": _indexed_rate(percent),
        "changes": col("changes") + 1,
    }
    return flagged.withColumns(updates).drop("below_mean")


def replay_with_indexation(
    employees: DataFrame,
    changes: DataFrame,
    indexation_dates: Sequence[date],
    percent: int,
) -> DataFrame:
    """Apply the changes with an indexation at the start of each indexation date, counting ``times_below_mean``.

    Each indexation depends on the mean rate after all earlier updates, so there is one pass per period. The chunks
    are written once, partitioned by period. Each pass reads its own partition and checkpoints one narrow row per
    employee.
    """
    period_starts = array(
        *(
            timestamp_ntz_literal(datetime.combine(day, time.min))
            for day in indexation_dates
        )
    )
    period_index = size(
        F.filter(
            period_starts, lambda start: isnull("filed_at") | (start <= col("filed_at"))
        )
    )
    chunks, staging_dir = _chunk_changes(
        changes.withColumn("period", period_index)
    ), scratch_folder(employees.sparkSession, "rate-runs")
    chunks.write.partitionBy("period").parquet(staging_dir)
    chunks = employees.sparkSession.read.schema(chunks.schema).parquet(staging_dir)

    def apply_period_changes(state: DataFrame, period: int) -> DataFrame:
        return _merge_final_rates(
            state,
            _compute_running_rates(
                chunks.filter(col("period") == period).drop("days"), state
            ),
        )

    state = _init_rate_state(employees).select(
        "id", "rate", "changes", lit(0).alias("times_below_mean")
    )
    updates = {
        "rate": _indexed_rate(percent),
        "times_below_mean": col("times_below_mean")
        + col("below_mean").eqNullSafe(True).cast("int"),
    }
    for period in range(len(indexation_dates)):
        state = checkpoint_reliably(apply_period_changes(state, period))
        state = (
            state.withColumn("below_mean", _is_below_mean(state))
            .withColumns(updates)
            .drop("below_mean")
        )
    return apply_period_changes(state, len(indexation_dates))


def _init_rate_state(employees: DataFrame) -> DataFrame:
    return _with_change_count(employees).withColumns(
        {"old_rate": col("rate"), "rate": col("rate").cast("long")}
    )


def _chunk_changes(changes: DataFrame) -> DataFrame:
    """Group each employee's changes by ``period`` into ordered chunks of ``percents`` and request ``days``."""
    order = [asc_nulls_last("filed_at"), "filed_by", "element"]
    step = struct("position", "percent", col("filed_at").cast("date").alias("filed_on"))
    return (
        with_row_numbers(checkpoint_reliably(changes), "employee_id", order)
        .groupBy(
            "employee_id",
            "period",
            integer_divide(col("position"), _CHANGES_PER_CHUNK).alias("run"),
        )
        .agg(sort_array(collect_list(step)).alias("steps"))
        .selectExpr(
            "employee_id",
            "period",
            "run",
            "steps.percent AS percents",
            "steps.filed_on AS days",
        )
    )


def _compute_running_rates(chunks: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute each chunk's running ``rates`` and its final ``rate`` and ``changes``, dropping unknown employees."""
    joined = join_skewed(
        chunks,
        employees.select(lower("id").alias("employee_id"), "id", "rate", "changes"),
        "employee_id",
    )
    sorted_chunks = joined.repartition("id").sortWithinPartitions("id", "period", "run")
    udf_input = sorted_chunks.withColumn(
        "rates", col("percents").cast("array<bigint>")
    ).drop("employee_id", "period", "percents")
    return udf_input.mapInArrow(_compound_rates, udf_input.schema.toNullable())


def _merge_final_rates(employees: DataFrame, running_rates: DataFrame) -> DataFrame:
    latest = running_rates.groupBy("id").agg(
        max_by("rate", "changes").alias("new_rate"),
        F.max("changes").alias("new_changes"),
    )
    updates = {name: coalesce(f"new_{name}", name) for name in ("rate", "changes")}
    return (
        employees.join(latest, "id", "left")
        .withColumns(updates)
        .select(employees.columns)
    )


def _compound_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the percentages in each row's ``rates`` with compounded rates, carrying state across rows and batches.

    An employee's chunks are adjacent, so their percentages form a contiguous slice of the batch's flattened values.
    """
    last_id, last_rate, last_change_count = None, 0, 0
    for batch in batches:
        ids = batch["id"]
        initial_rates = batch["rate"].fill_null(0).to_numpy().tolist()
        end_offsets = np.cumsum(batch["rates"].value_lengths().to_numpy())
        offsets = np.append(0, end_offsets)
        group_starts = np.flatnonzero(
            np.append(
                True, pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)
            )
        )
        base_counts = batch["changes"].to_numpy()[group_starts] - offsets[group_starts]
        if ids[0] == last_id:
            initial_rates[0], base_counts[0] = last_rate, last_change_count

        values = batch["rates"].flatten().to_numpy().tolist()
        for first_row, (start, end) in zip(
            group_starts.tolist(),
            pairwise([*offsets[group_starts].tolist(), len(values)]),
        ):
            values[start] = _apply_percent_change(
                initial_rates[first_row], values[start]
            )
            values[start:end] = accumulate(values[start:end], _apply_percent_change)

        null_mask = np.repeat(
            batch["rate"].is_null().to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        rates = pa.array(np.array(values, np.int64), mask=null_mask)
        change_counts = end_offsets + np.repeat(
            base_counts, np.diff(group_starts, append=len(ids))
        )
        last_id = ids[-1]
        last_rate = values[-1]
        last_change_count = change_counts[-1]
        updates = {
            "rate": rates.take(end_offsets - 1),
            "changes": change_counts,
            "rates": pa.ListArray.from_arrays(offsets, rates),
        }
        yield pa.record_batch(
            {name: updates.get(name, batch[name]) for name in batch.schema.names}
        )


def _apply_percent_change(rate: int, percent: int) -> int:
    """Apply one percentage change to a rate, truncating the delta toward zero."""
    delta_hundredths = rate * percent
    new_rate = rate + (
        delta_hundredths // 100
        if delta_hundredths >= 0
        else -(-delta_hundredths // 100)
    )
    if not -(2**63) <= new_rate < 2**63:
        raise OverflowError(f"Changing the rate {rate} by {percent}% overflows 64 bits")
    return new_rate


def _with_change_count(employees: DataFrame) -> DataFrame:
    return (
        employees
        if "changes" in employees.columns
        else employees.withColumn("changes", lit(0).cast("long"))
    )


def _is_below_mean(employees: DataFrame) -> Column:
    return col("rate") < employees.agg(mean_ceiling(col("rate"))).scalar()


def _indexed_rate(percent: int) -> Column:
    effective_percent = when(
        col("below_mean"), percent + BELOW_MEAN_EXTRA_PERCENT
    ).otherwise(percent)
    return col("rate") + integer_divide(
        col("rate").cast("decimal(20,0)") * effective_percent, 100
    )


def _build_history_entries(
    df: DataFrame, step: Column, rate: Column, from_date: Column
) -> DataFrame:
    entries = df.select(col("id"), step.cast("int"), rate.cast("long"), from_date)
    return entries.toDF("employee_id", "step", "rate", "from_date").filter(
        all_not_null("rate")
    )
