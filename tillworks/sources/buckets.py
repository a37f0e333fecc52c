"""Hash-partitioned tables, where a lookup by key reads a single partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillworks.sources.store import Transaction


def write_hash_partitioned(
    draft: Transaction,
    table: str,
    rows: DataFrame,
    key: str,
    buckets: int,
    **layout: object
) -> None:
    """Append rows to a table partitioned by ``bucket``, which is derived from the hash of ``key``.

    There is no shuffle unless ``layout`` partitions the table further: each task writes its own file in each bucket,
    so neither a hot key nor a low bucket count limits parallelism. Files are sorted by the key, which lets a lookup
    skip most of their pages.
    """
    bucketed = rows.withColumn("bucket", _bucket_id(col(key), buckets))
    draft.append(table, bucketed, partition_by=["bucket"], sort_by=[key], **layout)


def read_hash_partition(
    rows: DataFrame, key: str, value: object, buckets: int
) -> DataFrame:
    """Return the rows whose ``key`` equals ``value``, which may be None. Only the matching bucket is scanned."""
    lookup_value = lit(value).cast(rows.schema[key].dataType)
    return rows.filter(
        (col("bucket") == _bucket_id(lookup_value, buckets))
        & col(key).eqNullSafe(lookup_value)
    )


def _bucket_id(key: Column, buckets: int) -> Column:
    return pmod(xxhash64(key), lit(buckets)).cast("int")
