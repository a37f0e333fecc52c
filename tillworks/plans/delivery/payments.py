"""Pending payment requests, payment reconciliation and the sales ledger."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, isnull, lit, when

from tillworks.functions.dates import timestamp_ntz_literal
from tillworks.operators.constraints import all_not_null
from tillworks.operators.joins import join_skewed
from tillworks.plans.delivery.orders import PAID


def build_paid_statuses(orders: DataFrame, now: datetime) -> DataFrame:
    """Build a paid status, without a payment id, per pending request. Requests are not validated or deduplicated."""
    requests = orders.select(
        "order_id", explode("payment_requests").alias("request")
    ).filter(all_not_null("request"))
    return requests.select(
        "order_id",
        lit(PAID).alias("status_id"),
        coalesce("request.requested_at", timestamp_ntz_literal(now)).alias("status_dt"),
        col("request.amount").alias("payment_sum"),
    )


def extract_booked_payments(statuses: DataFrame) -> DataFrame:
    """Return the payment from each status row that has a ``payment_id``."""
    return statuses.filter(all_not_null("payment_id")).select(
        "payment_id", "order_id", "payment_sum"
    )


def reconcile_payments(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compare each order's amount due with the sum of its distinct booked payments, and derive its ``state``."""
    amounts_due = (
        orders.filter(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(F.max("final_cost").alias("due"))
    )
    payment_totals = extract_booked_payments(statuses).distinct().groupBy("order_id")
    payment_totals = payment_totals.agg(
        count("*").alias("payments"), F.sum("payment_sum").alias("paid")
    )
    state = (
        when(col("payments") == 0, "unpaid")
        .when(isnull("due"), "unknown")
        .when(col("paid") < col("due"), "underpaid")
        .when(col("paid") > col("due"), "overpaid")
        .otherwise("settled")
    )
    return (
        amounts_due.join(payment_totals, "order_id", "left")
        .fillna(0, ["payments", "paid"])
        .withColumn("state", state)
    )


def build_sales_ledger(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Join each distinct booked payment to its order's buyer, dropping payments with no matching order.

    If an order's rows have conflicting user ids, the smallest is used.
    """
    sales = statuses.filter(all_not_null("payment_id")).select(
        "payment_id",
        "order_id",
        col("status_dt").alias("sale_dt"),
        col("payment_sum").alias("sale_sum"),
    )
    buyers = orders.groupBy("order_id").agg(F.min("user_id").alias("user_id"))
    return join_skewed(sales.distinct(), buyers, "order_id").select(
        "payment_id", "sale_dt", "user_id", "sale_sum"
    )
