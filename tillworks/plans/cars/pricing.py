"""Log-linear list price model with an intercept and an annual growth rate for each car model."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, exp, lit, log, struct, when

from tillworks.operators.joins import join_skewed
from tillworks.operators.trends import fit_trends

# Prices mostly move together, so a car model needs several hundred sales before its own slope outweighs the pooled one.
_SLOPE_SHRINKAGE = 2000.0
# Minimum and maximum list price that the shop's tables accept.
_PRICE_RANGE = (0.01, 9_999_999.99)


def predict_list_prices(staged_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on the sales before ``cutoff_date`` and return those on or after it with a ``predicted_price``.

    A car model with no training data falls back to its brand's trend, and an unseen brand to the global trend.
    """
    features_df = staged_df.withColumn(
        "years", datediff("sale_date", lit(cutoff_date)) / 365.25
    )
    train_df = features_df.filter(col("sale_date") < cutoff_date).withColumn(
        "log_price", log("price")
    )
    trends_df = fit_trends(
        train_df, ["car_brand", "car_model"], "years", "log_price", _SLOPE_SHRINKAGE
    )
    model_trends_df = trends_df.select(
        "car_brand", "car_model", struct("level", "slope").alias("model_line")
    )
    brand_trends_df = trends_df.groupBy("car_brand").agg(
        _weighted_mean_trend().alias("brand_line")
    )

    scoring_df = join_skewed(
        features_df.filter(col("sale_date") >= cutoff_date),
        model_trends_df,
        ["car_brand", "car_model"],
        "left",
    )
    scoring_df = join_skewed(scoring_df, brand_trends_df, "car_brand", "left")
    scoring_df = scoring_df.withColumn(
        "line",
        coalesce(
            "model_line", "brand_line", trends_df.agg(_weighted_mean_trend()).scalar()
        ),
    )
    log_price = col("line.level") + col("line.slope") * col("years")
    log_min, log_max = (math.log(price) for price in _PRICE_RANGE)
    clamped_log_price = (
        when(log_price < log_min, log_min)
        .when(log_price > log_max, log_max)
        .otherwise(log_price)
    )
    predicted_price = F.round(exp(clamped_log_price), 2).alias("predicted_price")
    return scoring_df.select(
        "id", "car_brand", "car_model", "sale_date", "price", predicted_price
    )


def _weighted_mean_trend() -> Column:
    """Return an aggregate expression for the mean level and slope across car models, weighted by sales count."""
    weight = col("points")
    return struct(
        *(
            (F.sum(col(term) * weight) / F.sum(weight)).alias(term)
            for term in ("level", "slope")
        )
    )
