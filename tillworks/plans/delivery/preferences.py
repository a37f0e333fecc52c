"""Reports on dish popularity and food preferences by age group."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from tillworks.functions.dates import date_sql_literal, is_before_today
from tillworks.functions.numeric import percentage
from tillworks.operators.joins import join_salted, join_skewed
from tillworks.session import checkpoint_reliably

DISH_FLAGS = ("spicy", "fish", "meat")


def orders_before(orders: DataFrame, today: date) -> DataFrame:
    """Return the id, user and ``day`` of the orders placed up to the last whole second of yesterday."""
    past_orders = orders.filter(is_before_today("order_dt", date_sql_literal(today)))
    return past_orders.select(
        "order_id", "user_id", col("order_dt").cast("date").alias("day")
    )


def with_dish_flags(items: DataFrame, dishes: DataFrame) -> DataFrame:
    """Inner-join order lines to dishes, replacing ``item`` with the dish flags and ``count`` with ``quantity``."""
    lines = join_skewed(
        items, dishes.select(col("object_id").alias("item"), *DISH_FLAGS), "item"
    )
    return lines.withColumn("quantity", col("count")).drop("item", "count")


def get_order_lines_before(
    orders: DataFrame,
    items: DataFrame,
    dishes: DataFrame,
    today: date,
    salt: bool = False,
) -> DataFrame:
    """Return all order lines through yesterday, enriched with the order's user and day and the dish flags.

    With ``salt``, the lines are sampled eagerly to detect hot order ids. Otherwise evaluation is lazy.
    """
    join_fn = join_salted if salt else join_skewed
    lines = with_dish_flags(
        join_fn(items, orders_before(orders, today), "order_id"), dishes
    )
    return lines.select("order_id", "user_id", "day", *DISH_FLAGS, "quantity")


def join_lines_to_age_bands(
    lines: DataFrame, age_bands: DataFrame, orders: DataFrame | None = None
) -> DataFrame:
    """Join order lines to age bands on ``user_id``, producing one row per line and matching age group.

    If the lines' ``orders`` are given, they are sampled eagerly to salt hot user ids. Otherwise evaluation is lazy.
    """
    if orders is None:
        joined = join_skewed(lines, age_bands, "user_id")
    else:
        joined = join_salted(lines, age_bands, "user_id", hot_in=orders)
    return joined.select(
        "order_id", "user_id", "day", "age_group", *DISH_FLAGS, "quantity"
    )


def aggregate_order_lines(
    orders: DataFrame,
    items: DataFrame,
    dishes: DataFrame,
    age_bands: DataFrame,
    today: date,
) -> DataFrame:
    """Count the ``lines`` that :func:`join_lines_to_age_bands` would return per day, age group, flags and quantity.

    Orders and lines are pre-aggregated and their counts multiplied, so duplicate join keys cause no row explosion.
    """
    orders_with_bands = join_salted(orders_before(orders, today), age_bands, "user_id")
    order_counts = orders_with_bands.groupBy("order_id", "day", "age_group").agg(
        count("*").alias("orders")
    )
    lines_per_order = (
        with_dish_flags(items, dishes)
        .groupBy("order_id", *DISH_FLAGS, "quantity")
        .agg(count("*").alias("lines"))
    )
    grouped = order_counts.join(lines_per_order, "order_id").groupBy(
        "day", "age_group", *DISH_FLAGS, "quantity"
    )
    return grouped.agg(F.sum(col("orders") * col("lines")).alias("lines"))


def preference_report(line_counts: DataFrame) -> DataFrame:
    """Return, per day and age group, the distinct lines with each flag as a percentage of all distinct lines.

    The denominator spans all days and age groups. Duplicate lines count once and are not weighted by quantity; see
    :func:`compute_weighted_preferences` for shares of portions.
    """
    flag_sums = (F.sum(flag).alias(flag) for flag in DISH_FLAGS)
    group_totals = checkpoint_reliably(
        line_counts.groupBy("day", "age_group").agg(
            count("*").alias("kinds"), *flag_sums
        )
    )
    grand_total = group_totals.agg(F.sum("kinds")).scalar()
    shares = (
        percentage(col(flag), col("all_kinds")).alias(flag) for flag in DISH_FLAGS
    )
    return (
        group_totals.withColumn("all_kinds", grand_total)
        .select("day", "age_group", *shares)
        .orderBy("day", "age_group")
    )


def compute_weighted_preferences(line_counts: DataFrame) -> DataFrame:
    """Return, per day and age group, the total ``portions`` and the percentage of them with each flag."""
    portions = col("quantity") * col("lines")
    portions_by_flag = {
        flag: F.sum(when(col(flag) == 1, portions).otherwise(0)) for flag in DISH_FLAGS
    }
    shares = (
        percentage(flag_portions, F.sum(portions)).alias(flag)
        for flag, flag_portions in portions_by_flag.items()
    )
    grouped = line_counts.filter(col("quantity") > 0).groupBy("day", "age_group")
    return grouped.agg(F.sum(portions).alias("portions"), *shares)


def above_average_dishes(items: DataFrame, dishes: DataFrame) -> DataFrame:
    """Sum portions by dish name for the items that sold above the mean of all ordered items, in descending order."""
    item_totals = checkpoint_reliably(
        items.groupBy("item").agg(F.sum("count").cast("decimal(20,0)").alias("total"))
    )
    overall_totals = item_totals.agg(
        struct(F.sum("total").alias("portions"), count("*").alias("items"))
    ).scalar()
    popular_items = item_totals.withColumn("overall", overall_totals).filter(
        "total * overall.items > overall.portions"
    )
    by_name = popular_items.join(dishes, col("item") == col("object_id")).groupBy(
        "name"
    )
    return by_name.agg(F.sum("total").cast("long").alias("orders_quantity")).orderBy(
        desc("orders_quantity"), "name"
    )
