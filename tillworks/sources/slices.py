"""Partitioning strategies for stored tables, so that a batch reads and rewrites only the partitions of its keys.

Each function returns the SQL expression for a row's partition id, which is fixed at the table's first write.
Partition ids wrap around, so outlier keys cannot create more than :data:`MAX_PARTITIONS` directories.
"""

MAX_PARTITIONS = 4096


def partition_by_range(column: str, width: int) -> str:
    """Partition by ranges of ``width`` consecutive values. Suited to mostly increasing ids."""
    return _pmod_expr(f"{column} div {width}", MAX_PARTITIONS)


def partition_by_month(column: str) -> str:
    """Partition a date column by calendar month."""
    return _pmod_expr(f"year({column}) * 12 + month({column})", MAX_PARTITIONS)


def partition_by_hash(num_partitions: int, *columns: str) -> str:
    """Partition unordered keys by hash. Pruning only helps when a batch has fewer keys than there are partitions."""
    return _pmod_expr(
        f"xxhash64({', '.join(columns)})", min(num_partitions, MAX_PARTITIONS)
    )


def _pmod_expr(expr: str, num_partitions: int) -> str:
    return f"int(pmod(coalesce({expr}, 0), {num_partitions}))"
