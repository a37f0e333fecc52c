"""Ranking and row numbering within groups, including groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id, struct

from tillworks.operators.hot_keys import HOT_KEY_ROW_THRESHOLD, find_hot_keys
from tillworks.session import checkpoint_reliably, get_shuffle_partitions


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int = 1,
    place: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based rank in the ``place`` column.

    Spark applies the limit before and after the shuffle, so a skewed group shuffles only ``count`` rows per task.
    """
    ranked_df = df.withColumn(
        place, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(place) <= count)


def max_by_with_tiebreak(value_col: str, score_col: str) -> Column:
    """Aggregate to the value with the highest score. Unlike ``max_by``, ties are broken by the smallest value."""
    return F.min(struct(-col(score_col), value_col))[value_col].alias(value_col)


def with_row_numbers(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    hot_key_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Add a 1-based row number within each key, in the given order.

    Regular keys use a window function. Hot keys are range-partitioned into slices that are numbered in parallel.
    """
    hot_keys = find_hot_keys(df, col(key), hot_key_rows)
    if hot_keys is None:
        return _number_rows_by_window(df, [key], order_by, output_col)
    is_hot = col(key).eqNullSafe(col("_hot_key"))
    regular_df = _number_rows_by_window(
        df.join(hot_keys, is_hot, "left_anti"), [key], order_by, output_col
    )
    return regular_df.unionByName(
        _number_rows_by_slice(
            df.join(hot_keys, is_hot, "left_semi"), key, order_by, output_col
        )
    )


def _number_rows_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    return df.withColumn(
        output_col,
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long"),
    )


def _number_rows_by_slice(
    df: DataFrame, key: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    # Use an explicit partition count, or AQE would coalesce slices whose identical rows compress very well.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Including the source partition id lets a range boundary fall inside a long run of identical rows.
    partitioned_df = df.withColumn("_slice", spark_partition_id()).repartitionByRange(
        num_partitions, key, *order_by, "_slice"
    )
    # Range boundaries are resampled on every evaluation, so checkpoint the slices before reading them twice.
    sliced_df = checkpoint_reliably(
        partitioned_df.withColumn(
            "_slice", struct(key, spark_partition_id().alias("index"))
        )
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(f"_slice.{key}").orderBy("_slice.index")
    )
    # At most two rows per shuffle partition: one for each hot key, and one for each range boundary.
    offsets = (
        sliced_df.groupBy("_slice")
        .count()
        .select("_slice", (cumulative_count - col("count")).alias("_offset"))
    )
    numbered_df = _number_rows_by_window(
        sliced_df.repartition(num_partitions, "_slice"),
        ["_slice"],
        order_by,
        output_col,
    )
    numbered_df = numbered_df.join(broadcast(offsets), "_slice")
    return numbered_df.select(
        *df.columns, (col(output_col) + col("_offset")).alias(output_col)
    )
