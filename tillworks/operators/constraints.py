"""Batch validation of row-level rules, unique keys and foreign keys."""

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnotnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import IntegralType

_MAX_ERROR_EXAMPLES = 5


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint that must hold before publishing."""


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Rejected rows list the rules they failed in a ``reasons`` column."""

    accepted: DataFrame
    rejected: DataFrame


def all_not_null(*columns: str) -> Column:
    """Return a condition that checks that none of the columns is null."""
    return reduce(operator.and_, map(isnotnull, columns))


def within_max_lengths(max_lengths: Mapping[str, int]) -> Column:
    """Return a condition that checks that no column exceeds its maximum length in characters."""
    return reduce(
        operator.and_,
        (length(column) <= max_length for column, max_length in max_lengths.items()),
    )


def validate_rows(df: DataFrame, rules: Mapping[str, Column]) -> ValidationResult:
    """Split rows into accepted and rejected. ``rules`` maps each rejection reason to a condition that must hold.

    As with a SQL ``CHECK`` constraint, a condition that evaluates to null passes.
    """
    checks = {name: coalesce(condition, lit(True)) for name, condition in rules.items()}
    is_valid = reduce(operator.and_, checks.values())
    reasons = array_compact(
        array(*(when(~check, name) for name, check in checks.items()))
    )
    return ValidationResult(
        df.filter(is_valid), df.filter(~is_valid).withColumn("reasons", reasons)
    )


@dataclass(frozen=True)
class UniqueKey:
    """A uniqueness constraint on ``columns`` of ``table``.

    A key value that contains a null always violates a primary key, but never a non-primary unique key.
    """

    table: str
    columns: tuple[str, ...]
    primary: bool = False
    label: str | None = None

    @property
    def name(self) -> str:
        return self.label or f"{self.table}({', '.join(self.columns)})"


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every non-null ``column`` value in ``table`` exists in ``parent_column`` of ``parent``."""

    table: str
    column: str
    parent: str
    parent_column: str
    on_delete: Literal["cascade", "set null"] = "cascade"

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)


def audit_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[UniqueKey | ForeignKey]
) -> DataFrame:
    """Return the ``key_name``, ``key_value`` (an array of strings) and ``row_count`` of each key violation.

    Each table is scanned once, and all key values are counted in a single aggregation. There is no join, so hot
    values are partially aggregated before the only shuffle. Single-column integer keys are grouped as numbers.
    """
    entries_by_table = defaultdict(list)
    for index, key in enumerate(keys):
        sources = [(key.table, key.columns, False)]
        if isinstance(key, ForeignKey):
            sources.append((key.parent, [key.parent_column], True))
        data_types = [
            tables[table].schema[column].dataType
            for table, columns, _ in sources
            for column in columns
        ]
        is_integral = len(key.columns) == 1 and all(
            isinstance(data_type, IntegralType) for data_type in data_types
        )
        for table, columns, is_parent in sources:
            entries_by_table[table].append(
                _key_entry_sql(index, columns, is_parent, is_integral)
            )
    entry_dfs = (
        tables[table].selectExpr(f"inline(array({', '.join(entries)}))")
        for table, entries in entries_by_table.items()
    )
    counts = reduce(DataFrame.union, entry_dfs).groupBy("key", "number", "texts")
    counts = counts.agg(
        expr("count(*) AS row_count"), expr("bool_or(as_parent) AS has_parent")
    )
    counts = counts.withColumn(
        "key_value", coalesce("texts", array(col("number").cast("string")))
    )
    when_clauses = " ".join(
        f"WHEN {index} THEN {_violation_condition_sql(key)}"
        for index, key in enumerate(keys)
    )
    key_name = lit([key.name for key in keys])[col("key")]
    return counts.filter(f"CASE key {when_clauses} END").select(
        key_name.alias("key_name"), "key_value", "row_count"
    )


def _key_entry_sql(
    key_index: int, columns: Sequence[str], is_parent: bool, is_integral: bool
) -> str:
    string_casts = ", ".join(f"CAST(`{column}` AS STRING)" for column in columns)
    number_sql, texts_sql = (
        (f"`{columns[0]}`", "NULL")
        if is_integral
        else ("NULL", f"array({string_casts})")
    )
    value_sql = f"CAST({number_sql} AS BIGINT) AS number, CAST({texts_sql} AS ARRAY<STRING>) AS texts"
    return f"struct({key_index} AS key, {value_sql}, {is_parent} AS as_parent)"


def _violation_condition_sql(key: UniqueKey | ForeignKey) -> str:
    if isinstance(key, ForeignKey):
        return "key_value[0] IS NOT NULL AND NOT has_parent"
    not_null_sql = " AND ".join(
        f"key_value[{index}] IS NOT NULL" for index in range(len(key.columns))
    )
    return f"IF({not_null_sql}, row_count > 1, {key.primary})"


def check_unique(
    df: DataFrame, columns: Sequence[str], primary: bool = False
) -> DataFrame:
    """Return the ``key_value`` and ``row_count`` of each violation of a single unique or primary key."""
    return audit_keys({"rows": df}, [UniqueKey("rows", tuple(columns), primary)]).drop(
        "key_name"
    )


def check_foreign_key(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null ``column`` value that has no parent row, as a string, with its ``row_count``."""
    orphans = audit_keys(
        {"child": child_df, "parent": parent_df},
        [ForeignKey("child", column, "parent", parent_column)],
    )
    return orphans.select(col("key_value")[0].alias(column), "row_count")


def enforce_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[UniqueKey | ForeignKey]
) -> None:
    """Raise :class:`ConstraintViolation` if any key constraint is violated."""
    if keys:
        require_no_violations(audit_keys(tables, keys), "Keys are violated")


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise :class:`ConstraintViolation`, with a few examples, if there are any violations."""
    # Without the sort, take() would scan a few partitions at a time, which is slow in the usual case of no violations.
    examples = violations.orderBy(*violations.columns).take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise ConstraintViolation(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )
