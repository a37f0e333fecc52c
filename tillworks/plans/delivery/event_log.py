"""Migration and queries for the app event log, the largest table. It can be heavily skewed by terminal or account."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    spark_partition_id,
    struct,
    trunc,
)

from tillworks.functions.dates import timestamp_ntz_literal
from tillworks.functions.uuids import is_uuid, parse_uuid
from tillworks.operators.constraints import ValidationResult, all_not_null
from tillworks.operators.mutations import make_length_validator, migrate_columns
from tillworks.operators.ranking import with_row_numbers
from tillworks.sources.buckets import read_hash_partition

LOG_BUCKETS = 3
LONGEST_EVENT = 128

# Log2 of the HyperLogLog register count. This value gives distinct counts a standard error under 1%.
_REGISTER_BITS = 14
# Per-task frequent-item sketches are merged into this many groups, so that no single task has to merge them all.
_SKETCHES = 512


def migrate_events(events: DataFrame) -> ValidationResult:
    """Parse the visitor UUID, validate the event length and drop the redundant date. Invalid rows are rejected."""
    validated = migrate_columns(
        events,
        {"visitor_uuid": parse_uuid, "event": make_length_validator(LONGEST_EVENT)},
    )
    migrated = validated.accepted.select(
        *events.drop("log_id", "log_date").columns, "log_id"
    )
    return ValidationResult(migrated, validated.rejected)


def get_user_events(partitioned_log: DataFrame, user_id: str | None) -> DataFrame:
    """Return one user's events, scanning only that user's hash partition."""
    return read_hash_partition(partitioned_log, "user_id", user_id, LOG_BUCKETS)


def logs_between(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the events between ``start`` and ``end``, inclusive."""
    return events.filter(
        col("datetime").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    )


def get_visitor_timeline(migrated_log: DataFrame, visitor_uuid: str) -> DataFrame:
    """Return one visitor's timestamped events in chronological order. The UUID need not be in canonical form."""
    visitor_events = migrated_log.filter(
        all_not_null("datetime")
        & (col("visitor_uuid") == parse_uuid(lit(visitor_uuid)))
    )
    return visitor_events.orderBy("datetime", "log_id").select("event", "datetime")


def build_visitor_timelines(events: DataFrame) -> DataFrame:
    """Return all timestamped events that have a valid visitor id, with their ``position`` in the visitor's timeline."""
    numbered = with_row_numbers(
        _select_valid_visitor_events(events), "visitor_uuid", ["datetime", "log_id"]
    )
    return numbered.select("visitor_uuid", "position", "event", "datetime")


def estimate_active_visitors(events: DataFrame) -> DataFrame:
    """Return event counts and approximate distinct visitor and user counts, per day and per month.

    The log is scanned once to build daily HyperLogLog sketches, which are unioned for the monthly estimates.
    """

    def build_sketch(value: Column) -> Column:
        return hll_sketch_agg(value, _REGISTER_BITS)

    daily = events.filter(all_not_null("datetime")).groupBy(
        col("datetime").cast("date").alias("day")
    )
    daily = daily.agg(
        count("*").alias("events"),
        build_sketch(parse_uuid(col("visitor_uuid"))).alias("visitors"),
        build_sketch(col("user_id")).alias("users"),
    )
    period_starts = create_map(lit("day"), "day", lit("month"), trunc("day", "month"))
    by_period = daily.select(
        "*", explode(period_starts).alias("period", "period_start")
    ).groupBy("period", "period_start")
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("visitors", "users")
    )
    return by_period.agg(F.sum("events").alias("events"), *estimates)


def find_heavy_hitter_users(
    events: DataFrame, share: float = 0.005, tolerance: float = 0.0005
) -> DataFrame:
    """Find the users with at least ``share`` of the signed-in events, in one pass with bounded memory.

    The error in ``estimated_rows`` is at most ``tolerance * total_rows``. There are no false negatives, and any
    false positive is within twice the tolerance of ``share``.
    """
    # Half the tolerance covers users omitted from a sketch's top k. The other half covers the sketch's estimation
    # error, which is at most 3.5 * rows / slots, with a load factor of 0.75.
    top_k = math.ceil(2 / tolerance)
    top_users = expr(f"approx_top_k(user_id, {top_k}, {math.ceil(3.5 * 0.75 * top_k)})")
    total_entry = array(
        struct(lit(None).cast("string").alias("item"), count("*").alias("count"))
    )
    sketch_groups = events.filter(all_not_null("user_id")).groupBy(
        spark_partition_id() % _SKETCHES
    )
    partial_counts = sketch_groups.agg(
        concat(top_users, total_entry).alias("counts")
    ).select(inline("counts"))
    user_counts = partial_counts.groupBy(col("item").alias("user_id")).agg(
        F.sum("count").alias("estimated_rows")
    )
    total_rows = user_counts.filter(isnull("user_id")).select("estimated_rows").scalar()
    candidates = user_counts.filter(all_not_null("user_id")).withColumn(
        "total_rows", total_rows
    )
    return candidates.filter(
        col("estimated_rows") >= col("total_rows") * (share - tolerance)
    )


def _select_valid_visitor_events(events: DataFrame) -> DataFrame:
    visitor_uuid = parse_uuid(col("visitor_uuid")).alias("visitor_uuid")
    return events.filter(
        all_not_null("datetime") & is_uuid(col("visitor_uuid"))
    ).select(visitor_uuid, "event", "datetime", "log_id")
