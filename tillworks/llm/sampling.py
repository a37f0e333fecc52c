"""Deterministic, bounded-size sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 1 << 62


def bounded_sample(
    df: DataFrame, key: Column, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest hash of ``key``, independent of partitioning.

    A prefilter reduces the input to about twice ``max_rows``, so the final top-k task receives that many rows in total
    rather than ``max_rows`` from every partition. Pass ``row_count``, if known, to avoid counting the input.
    """
    row_count = df.count() if row_count is None else row_count
    if row_count <= max_rows:
        return df
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    return (
        df.filter(
            key_hash < min(_HASH_RANGE, _HASH_RANGE * (2 * max_rows + 32) // row_count)
        )
        .orderBy(key_hash)
        .limit(max_rows)
    )
