"""Streaming jobs for car sales and cafe reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillworks.operators.constraints import validate_rows, all_not_null
from tillworks.plans.cafes.model import daily_checks, sales_rules
from tillworks.plans.cars.staging import split_raw_sales
from tillworks.session import checkpoint_reliably, get_shuffle_partitions
from tillworks.sources.slices import partition_by_hash, partition_by_month
from tillworks.sources.store import Transaction
from tillworks.streaming.sink import StreamJob

_CLIENT_KEY = ["person", "phone"]


def car_sales(raw: DataFrame) -> StreamJob:
    """Stage incoming sales and maintain each buyer's totals in ``client_totals`` under a stable surrogate key."""
    return StreamJob("car_sales", raw, _ingest_car_sales)


def cafe_checks(reports: DataFrame) -> StreamJob:
    """Upsert the latest report per cafe and day into ``daily_checks``, handling out-of-order arrivals."""
    return StreamJob("cafe_checks", reports, _upsert_checks)


def _ingest_car_sales(draft: Transaction, raw: DataFrame) -> None:
    validated = split_raw_sales(raw)
    draft.append("staged", validated.accepted)
    draft.append("rejected", validated.rejected)
    purchases_df = draft.last_written("staged").select(
        lit(None).cast("long").alias("client_id"),
        *_CLIENT_KEY,
        lit(1).alias("purchases"),
        col("discounted_price").alias("total_paid"),
        col("sale_date").alias("last_sale_date"),
    )
    if "client_totals" in draft:
        purchases_df = purchases_df.unionByName(
            draft.lookup("client_totals", purchases_df)
        )
    totals_df = purchases_df.groupBy(_CLIENT_KEY).agg(
        F.max("client_id").alias("client_id"),
        F.sum("purchases").alias("purchases"),
        F.sum("total_paid").cast("decimal(19,2)").alias("total_paid"),
        F.max("last_sale_date").alias("last_sale_date"),
    )
    totals_df = checkpoint_reliably(totals_df)
    has_client_id = all_not_null("client_id")
    new_clients_df = draft.next_keys(
        "client_totals", totals_df.filter(~has_client_id).drop("client_id"), "client_id"
    )
    slice_by = partition_by_hash(get_shuffle_partitions(draft.spark), *_CLIENT_KEY)
    draft.upsert(
        "client_totals",
        new_clients_df.unionByName(totals_df.filter(has_client_id)),
        _CLIENT_KEY,
        slice_by=slice_by,
    )


def _upsert_checks(draft: Transaction, reports: DataFrame) -> None:
    draft.append("rejected_reports", validate_rows(reports, sales_rules()).rejected)
    checks_df = (
        daily_checks(reports)
        .drop("is_correction")
        .withColumnRenamed("name", "cafe_name")
    )
    merge_key = ["cafe_name", "report_date"]
    precedence_cols = ["received_at", "avg_check"]
    draft.merge(
        "daily_checks",
        checks_df,
        merge_key,
        partition_by_month("report_date"),
        precedence_cols,
    )
