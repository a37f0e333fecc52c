"""Slow query analysis for the app's databases, based on a query execution log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillworks.functions.numeric import integer_divide, ratio
from tillworks.operators.ranking import top_n_per_group


def find_slowest_queries(executions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` queries per database by mean execution time, ranked before rounding.

    ``executions`` must have the columns ``dbid``, ``query``, ``exec_ms`` (a decimal with scale 2) and ``rows``.
    """
    query_stats = executions.groupBy("dbid", "query").agg(
        ratio(F.sum("exec_ms"), count("*"), precision=18).alias("mean_ms"),
        F.sum("exec_ms").alias("total_ms"),
        F.min("exec_ms").alias("min_ms"),
        F.max("exec_ms").alias("max_ms"),
        count("*").alias("calls"),
        F.sum("rows").alias("rows"),
    )
    total_ms = col("total_ms")
    calls = col("calls")
    # Sort by the integer and fractional parts separately to keep more precision than a single decimal division.
    slowest_first = [
        integer_divide(total_ms, calls).desc(),
        (total_ms % calls / calls).desc(),
        "query",
    ]
    return top_n_per_group(query_stats, ["dbid"], slowest_first, top_n).drop("place")
