"""Daily check forecasting: a per-cafe level and trend, multiplied by global weekday and month seasonal factors."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    dayofweek,
    exp,
    explode,
    isnull,
    least,
    lit,
    log,
    month,
    when,
)

from tillworks.operators.joins import join_skewed
from tillworks.operators.trends import fit_trends
from tillworks.session import checkpoint_reliably

# Shrinks each cafe's slope toward the pooled slope. Its own slope dominates after about two years of history.
_SLOPE_SHRINKAGE = 12.0
_MAX_PREDICTED_CHECK = 9_999_999.99


def forecast_checks(checks: DataFrame, start_date: date) -> DataFrame:
    """Train on the daily checks before ``start_date`` and return the remaining rows with a ``predicted_check``.

    Cafes with no training rows are excluded. Cafes with no positive check in the training data are forecast at zero.
    """
    features = checkpoint_reliably(
        checks.select("name", "report_date", "avg_check")
    ).withColumns(
        {
            "years": datediff("report_date", lit(start_date)) / 365.25,
            "log_check": log("avg_check"),
        }
    )
    train_df = features.filter(col("report_date") < start_date)
    seasonality = _fit_seasonality(
        join_skewed(
            train_df,
            fit_trends(train_df, ["name"], "years", "log_check", _SLOPE_SHRINKAGE),
            "name",
        )
    )
    deseasonalized = train_df.withColumn("log_check", col("log_check") - seasonality)
    trends = fit_trends(
        deseasonalized, ["name"], "years", "log_check", _SLOPE_SHRINKAGE
    )

    forecast_df = join_skewed(
        features.filter(col("report_date") >= start_date), trends, "name"
    )
    capped_check = exp(
        least(_trend_value() + seasonality, lit(math.log(_MAX_PREDICTED_CHECK)))
    )
    predicted = when(isnull("level"), 0.0).otherwise(F.round(capped_check, 2))
    return forecast_df.select(
        "name", "report_date", "avg_check", predicted.alias("predicted_check")
    )


def _fit_seasonality(fitted: DataFrame) -> Column:
    """Return the sum of a row's weekday and month effects: 19 mean trend residuals, computed in a single pass."""
    slot_indices = (dayofweek("report_date") - 1, month("report_date") + 6)
    by_slot = fitted.withColumn("slot", explode(array(*slot_indices))).groupBy("slot")
    mean_residuals = dict(by_slot.agg(avg(col("log_check") - _trend_value())).collect())
    effects = lit([mean_residuals.get(slot) or 0.0 for slot in range(7 + 12)])
    return effects[slot_indices[0]] + effects[slot_indices[1]]


def _trend_value() -> Column:
    return col("level") + col("slope") * col("years")
