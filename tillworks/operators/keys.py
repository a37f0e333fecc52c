"""Surrogate key generation."""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tillworks.functions.uuids import deterministic_uuid
from tillworks.session import checkpoint_reliably

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


class KeyAssignment(NamedTuple):
    """Rows with their assigned keys, and the high-water mark for the next assignment."""

    rows: DataFrame
    last_key: int


def assign_serial_keys(
    df: DataFrame, key_col: str, order_by: Sequence[Column | str] = (), after: int = 0
) -> KeyAssignment:
    """Prepend a column of consecutive keys starting at ``after + 1``.

    Each key is the row's index within its partition plus that partition's offset, so only one count per
    partition is collected to the driver. The rows are checkpointed first so that a retried task sees the same
    rows in the same order and assigns the same keys. With ``order_by``, keys follow that order regardless of
    partitioning; without it, the rows are not shuffled.
    """
    ordered_df = df.orderBy(*order_by) if order_by else df
    indexed_df = checkpoint_reliably(
        ordered_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_INDEX_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=after + 1,
        )
    )
    key = from_json(lit(json.dumps(offsets)), "array<bigint>")[partition_id] + col(
        "_place"
    ) % (1 << _ROW_INDEX_BITS)
    return KeyAssignment(
        indexed_df.select(key.alias(key_col), *df.columns),
        after + sum(row_counts.values()),
    )


def get_max_key(df: DataFrame, key_col: str) -> int:
    """Return the high-water mark for new serial keys: the column's maximum, or 0 if it has no values."""
    return df.agg(F.max(key_col)).first()[0] or 0


def assign_uuid_keys(
    df: DataFrame, key_col: str, natural_key: Sequence[str]
) -> DataFrame:
    """Prepend a deterministic UUID column derived only from the natural key."""
    return df.select(deterministic_uuid(*natural_key).alias(key_col), "*")
