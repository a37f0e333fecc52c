"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillworks.operators.hot_keys import HOT_KEY_ROW_THRESHOLD, find_hot_keys

MAX_BROADCAST_ROWS = 500_000
# These join types never return unmatched lookup rows, so replicating lookup rows across salts is safe.
_LEFT_DRIVEN_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_skewed(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key of ``rows`` across tasks.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise AQE splits skewed partitions, but only when both
    sides come directly from a shuffle. A lookup that was just grouped by the join key does not: the join reuses
    its partitioning and the hot key silently ends up in one task. Wrapping the lookup's join keys in a no-op
    expression forces the required shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.join(
        lookup.withColumns({key: coalesce(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROW_THRESHOLD,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Salt the hot keys of ``rows``, then join with :func:`join_skewed`.

    AQE detects skew by compressed size, so it misses keys whose rows are very similar or duplicated. This function
    uses row counts instead. That costs an extra pass over the join keys, so ``rows`` should be a plain scan.
    If it is not, pass the source table of its keys as ``hot_in`` to detect hot keys there instead.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if (
        rows.select(join_keys).dtypes != lookup.select(join_keys).dtypes
        or how not in _LEFT_DRIVEN_JOIN_TYPES
    ):
        raise ValueError(
            f"A salted join needs keys of the same types on both sides, and one of {_LEFT_DRIVEN_JOIN_TYPES}"
        )
    key_hash = xxhash64(*join_keys)
    hot_keys = find_hot_keys(rows if hot_in is None else hot_in, key_hash, hot_key_rows)
    if hot_keys is None:
        return join_skewed(rows, lookup, join_keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, key_hash == col("_hot_key"), "left")
            .withColumn("_salt", salt)
            .drop(*hot_keys.columns)
        )

    num_salts = coalesce("_shares", lit(1))
    salted_rows = add_salt(rows, spark_partition_id() % num_salts)
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return join_skewed(salted_rows, replicated_lookup, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def broadcast_if_small(df: DataFrame, most_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``most_rows`` rows; otherwise leave its joins to shuffle.

    This triggers a count and ignores row width, so it is intended for narrow, materialized tables.
    """
    return broadcast(df) if df.count() <= most_rows else df


def anti_join_null_safe(
    rows: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in ``existing_df``, comparing the ``on`` columns with null-safe equality."""
    join_conditions = [
        col(f"rows.{column}").eqNullSafe(col(f"known.{column}")) for column in on
    ]
    return rows.alias("rows").join(
        existing_df.alias("known"), join_conditions, "left_anti"
    )
