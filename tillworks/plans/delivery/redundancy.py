"""Check whether the columns that the migration drops as redundant can be derived from the remaining data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tillworks.operators.constraints import all_not_null
from tillworks.operators.joins import join_skewed

AUDIT_OUTCOMES = ("empty", "no_source", "same", "differs")


def audit_dropped_columns(
    orders: DataFrame, users: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the ``row_count`` per ``dropped_column`` and ``verdict``, including zero counts.

    An order's city is derived from its user, provided that user's non-null cities all agree. Its final cost is derived
    from its total cost, and an event's date from its timestamp. Orders are pre-aggregated by user and city before the
    join to users.
    """
    user_cities = users.filter(all_not_null("user_id")).groupBy("user_id")
    user_cities = user_cities.agg(
        when(F.min("city_id") == F.max("city_id"), F.min("city_id")).alias("home")
    )
    order_counts = orders.groupBy(
        "user_id",
        "city_id",
        _classify_match("final_cost", col("total_cost")).alias("cost"),
    ).count()
    order_checks = {
        "food_orders.city_id": _classify_match("city_id", col("home")),
        "food_orders.final_cost": col("cost"),
    }
    event_checks = {
        "user_logs.log_date": _classify_match("log_date", col("datetime").cast("date"))
    }
    order_audit = _count_outcomes(
        join_skewed(order_counts, user_cities, "user_id", "left"),
        order_checks,
        col("count"),
    )
    return order_audit.union(_count_outcomes(events, event_checks, lit(1)))


def _classify_match(column: str, derived: Column) -> Column:
    actual = col(column)
    null_cases = when(actual.isNull(), "empty").when(derived.isNull(), "no_source")
    return null_cases.when(actual == derived, "same").otherwise("differs")


def _count_outcomes(
    df: DataFrame, checks: dict[str, Column], weight: Column
) -> DataFrame:
    def build_count_struct(column: str, outcome: str) -> Column:
        row_count = coalesce(F.sum(when(checks[column] == outcome, weight)), lit(0))
        return struct(
            lit(column).alias("dropped_column"),
            lit(outcome).alias("verdict"),
            row_count.alias("row_count"),
        )

    count_structs = array(
        *(
            build_count_struct(column, outcome)
            for column in checks
            for outcome in AUDIT_OUTCOMES
        )
    )
    return df.agg(count_structs.alias("lines")).select(inline("lines"))
