"""Linear trends for any number of groups, fitted from sufficient statistics in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_sxx,
    regr_sxy,
)

from tillworks.session import checkpoint_reliably


def fit_trends(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, pooling: float
) -> DataFrame:
    """Return each group's least-squares intercept (``level``), ``slope`` and observation count (``points``).

    Each slope is shrunk toward the pooled slope of all groups, as if ``pooling`` extra observations one time unit
    from the group's mean time had that slope. Short histories follow the pooled trend and long ones their own.
    """
    group_stats = df.groupBy(*keys).agg(
        regr_count(value_col, time_col).alias("points"),
        regr_avgx(value_col, time_col).alias("mean_time"),
        regr_avgy(value_col, time_col).alias("mean_value"),
        regr_sxx(value_col, time_col).alias("spread"),
        regr_sxy(value_col, time_col).alias("rise"),
    )
    group_stats = checkpoint_reliably(group_stats)
    pooled_slope = group_stats.agg(F.sum("rise") / (F.sum("spread") + 1)).scalar()
    fitted_df = group_stats.withColumn(
        "slope", (col("rise") + pooling * pooled_slope) / (col("spread") + pooling)
    )
    intercept = col("mean_value") - col("slope") * col("mean_time")
    return fitted_df.select(*keys, "points", intercept.alias("level"), "slope")
