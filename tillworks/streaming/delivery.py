"""Streaming jobs for orders, order statuses and app events."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tillworks.operators.constraints import all_not_null
from tillworks.operators.keys import get_max_key
from tillworks.plans.delivery import event_log, jobs
from tillworks.plans.delivery.orders import CREATED, PAID, current_order_status
from tillworks.plans.delivery.payments import build_paid_statuses
from tillworks.sources.buckets import write_hash_partitioned
from tillworks.sources.slices import partition_by_range
from tillworks.sources.store import Transaction
from tillworks.streaming.sink import StreamJob

# Tables are range-partitioned by ID, so a late row touches only its own partition rather than all later history.
IDS_PER_PARTITION = 5_000_000


def payments(
    orders: DataFrame, booked_statuses: DataFrame, now: datetime | None = None
) -> StreamJob:
    """Write incoming payment requests to ``order_statuses`` and ``payments``, continuing from the highest payment ID.

    A missing request timestamp defaults to ``now`` if given, otherwise to the micro-batch's processing time.
    """
    last_id = get_max_key(booked_statuses, "payment_id")

    def write_batch(draft: Transaction, batch_df: DataFrame) -> None:
        jobs.add_payments(
            draft,
            build_paid_statuses(
                batch_df, now or datetime.now(UTC).replace(tzinfo=None)
            ),
            last_id,
        )

    return StreamJob(
        "payments", orders.select("order_id", "payment_requests"), write_batch
    )


def user_logs(events: DataFrame, ids_per_slice: int = IDS_PER_PARTITION) -> StreamJob:
    """Append events to the partitioned ``user_logs`` table, deduplicating redeliveries however late they arrive."""
    return StreamJob(
        "user_logs",
        events,
        partial(
            _append_new_events, slice_by=partition_by_range("log_id", ids_per_slice)
        ),
    )


def order_status(
    statuses: DataFrame, ids_per_slice: int = IDS_PER_PARTITION
) -> StreamJob:
    """Upsert each order's latest status into ``current_statuses``, rewriting only the affected partitions."""

    def upsert_batch(draft: Transaction, updates_df: DataFrame) -> None:
        draft.merge(
            "current_statuses",
            updates_df,
            ["order_id"],
            partition_by_range("order_id", ids_per_slice),
        )

    return StreamJob("order_status", current_order_status(statuses), upsert_batch)


def unpaid_orders(
    orders: DataFrame, statuses: DataFrame, ids_per_slice: int = IDS_PER_PARTITION
) -> StreamJob:
    """Maintain created, paid and unpaid order counts per city and day in ``unpaid_counts``.

    A status can arrive long before or after its order, so a stream-stream join could never evict its state. The
    streams are unioned instead, and only per-order counts are stored, in ``order_tallies``.
    """
    orders_df = orders.filter(all_not_null("order_id", "city_id", "order_dt"))
    orders_df = orders_df.select(
        "order_id", "city_id", col("order_dt").cast("date").alias("day")
    )
    statuses_df = statuses.filter(
        all_not_null("order_id") & col("status_id").isin(CREATED, PAID)
    ).select("order_id", "status_id")
    write_batch = partial(
        _update_unpaid_counts, slice_by=partition_by_range("order_id", ids_per_slice)
    )
    return StreamJob(
        "unpaid_orders",
        orders_df.unionByName(statuses_df, allowMissingColumns=True),
        write_batch,
    )


def _append_new_events(draft: Transaction, events: DataFrame, slice_by: str) -> None:
    validated = event_log.migrate_events(events)
    draft.append("rejected_user_logs", validated.rejected)
    # Rows with the same log_id are exact duplicates.
    new_events_df = validated.accepted.dropDuplicates(["log_id"])
    if "user_logs" in draft:
        # Deduplicate against the stored table to avoid unbounded streaming state.
        new_events_df = new_events_df.join(
            draft.near("user_logs", events), "log_id", "left_anti"
        )
    write_hash_partitioned(
        draft,
        "user_logs",
        new_events_df,
        "user_id",
        event_log.LOG_BUCKETS,
        slice_by=slice_by,
    )


def _update_unpaid_counts(
    draft: Transaction, arrivals: DataFrame, slice_by: str
) -> None:
    status = col("status_id")
    previous_df = (
        draft.near("order_tallies", arrivals) if "order_tallies" in draft else None
    )
    order_counts_df = arrivals.groupBy("order_id", "city_id", "day").agg(
        count("day").alias("orders"),
        count_if(status == CREATED).alias("created"),
        count_if(status == PAID).alias("paid"),
    )
    draft.append("order_tallies", order_counts_df, slice_by=slice_by)
    order_counts_df = draft.last_written("order_tallies").withColumn("earlier", lit(0))
    if previous_df is not None:
        affected_df = previous_df.join(order_counts_df, "order_id", "left_semi")
        order_counts_df = order_counts_df.unionByName(
            affected_df.withColumn("earlier", lit(1))
        )

    counts_df = _get_new_order_status_pairs(order_counts_df)
    if "unpaid_counts" in draft:
        counts_df = counts_df.unionByName(draft["unpaid_counts"].drop("unpaid"))
    counts_df = counts_df.groupBy("city_id", "day").agg(
        F.sum("created").alias("created"), F.sum("paid").alias("paid")
    )
    draft.replace(
        "unpaid_counts", counts_df.withColumn("unpaid", col("created") - col("paid"))
    )


def _get_new_order_status_pairs(order_counts_df: DataFrame) -> DataFrame:
    """Count the (order, status) row pairs added by a batch: each order's current total minus its previous total."""

    def sum_current_and_previous(name: str) -> tuple[Column, Column]:
        return F.sum(name).alias(name), F.sum(col(name) * col("earlier")).alias(
            f"{name}_before"
        )

    orders_df = (
        order_counts_df.filter(all_not_null("day"))
        .groupBy("order_id", "city_id", "day")
        .agg(*sum_current_and_previous("orders"))
    )
    statuses_df = (
        order_counts_df.filter(isnull("day"))
        .groupBy("order_id")
        .agg(*sum_current_and_previous("created"), *sum_current_and_previous("paid"))
    )
    delta_exprs = (
        f"orders * {name} - orders_before * {name}_before AS {name}"
        for name in ("created", "paid")
    )
    return orders_df.join(statuses_df, "order_id").selectExpr(
        "city_id", "day", *delta_exprs
    )
