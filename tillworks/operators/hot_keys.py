"""Detection of hot keys, which have too many rows for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, col, desc, least, lit

from tillworks.session import get_shuffle_partitions

HOT_KEY_ROW_THRESHOLD = 100_000
# Expected number of sampled rows for a key that is exactly at the threshold.
_TARGET_SAMPLE_ROWS = 200


def find_hot_keys(
    df: DataFrame, key: Column, hot_key_rows: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame | None:
    """Return each ``_hot_key`` and its number of splits (``_shares``), with a broadcast hint, or None if no key is hot.

    The number of keys is capped at the shuffle partition count, as any further key is no larger than an average
    partition. Counts are estimated from a sample, so use them only to distribute work, never to determine results.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    fraction = min(1.0, _TARGET_SAMPLE_ROWS / hot_key_rows)
    sample_counts = (
        df.select(key.alias("_hot_key"))
        .sample(fraction, seed=0)
        .groupBy("_hot_key")
        .count()
    )
    num_splits = ceil(col("count") / (hot_key_rows * fraction))
    hot_keys = (
        sample_counts.filter(num_splits > 1)
        .orderBy(desc("count"))
        .limit(num_partitions)
    )
    hot_keys = hot_keys.select(
        "_hot_key", least(num_splits, lit(num_partitions)).alias("_shares")
    )
    arrow_table = hot_keys.toArrow()
    return (
        broadcast(spark.createDataFrame(arrow_table, hot_keys.schema))
        if arrow_table.num_rows
        else None
    )
