"""Inserts, updates, migrations and deletes as transforms that take a table and return its next version."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tillworks.operators.constraints import ForeignKey, ValidationResult, validate_rows
from tillworks.operators.joins import join_skewed


def append_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Append ``source_df`` to ``target_df``, casting it to the target schema.

    Columns missing from ``source_df`` are filled with their default, or null. Explicit nulls are preserved.
    """
    unknown_columns = set(source_df.columns) - set(target_df.columns)
    if unknown_columns:
        raise ValueError(f"The target has no columns {sorted(unknown_columns)}")
    missing_columns = {
        name: lit((defaults or {}).get(name))
        for name in target_df.columns
        if name not in source_df.columns
    }
    cast_columns = [col(field.name).cast(field.dataType) for field in target_df.schema]
    return target_df.unionByName(
        source_df.withColumns(missing_columns).select(cast_columns)
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Update columns where the condition is true. All assignments are evaluated against the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns whose expressions are evaluated only once per row.

    With ``withColumns``, Spark inlines an expression into every downstream filter that references it. It cannot
    inline the output of a generator, so this uses one that emits exactly one row per input row.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def migrate_columns(
    df: DataFrame,
    conversions: Mapping[str, Callable[[Column], Column]],
    drop: Sequence[str] = (),
) -> ValidationResult:
    """Convert and drop columns. A conversion marks a value as invalid by returning null.

    Rows with an invalid value are rejected unchanged, with the failing columns listed in ``reasons``.
    """
    staged_df = with_columns_evaluated_once(
        df,
        {f"_new_{name}": convert(col(name)) for name, convert in conversions.items()},
    )
    converted_columns = {name: col(f"_new_{name}") for name in conversions}
    validation = validate_rows(
        staged_df,
        {
            name: isnull(name) | isnotnull(value)
            for name, value in converted_columns.items()
        },
    )
    accepted_df = (
        validation.accepted.withColumns(converted_columns)
        .select(df.columns)
        .drop(*drop)
    )
    return ValidationResult(
        accepted_df, validation.rejected.select(*df.columns, "reasons")
    )


def make_length_validator(max_length: int) -> Callable[[Column], Column]:
    """Return a conversion that maps strings longer than ``max_length`` characters to null."""
    return lambda text: when(length(text) <= max_length, text)


def delete_cascade(
    child_df: DataFrame, column: str, deleted_keys: DataFrame
) -> DataFrame:
    """Remove the rows of ``child_df`` whose ``column`` value appears in the same column of ``deleted_keys``."""
    return join_skewed(
        child_df, deleted_keys.select(column), column, "left_anti"
    ).select(child_df.columns)


def delete_set_null(
    child_df: DataFrame, column: str, deleted_keys: DataFrame
) -> DataFrame:
    """Set ``column`` of ``child_df`` to null where its value appears in the same column of ``deleted_keys``."""
    flagged_df = join_skewed(
        child_df,
        deleted_keys.select(column, lit(True).alias("_deleted")).distinct(),
        column,
        "left",
    )
    return update_where(flagged_df, col("_deleted"), {column: None}).select(
        child_df.columns
    )


def delete_where(
    tables: Mapping[str, DataFrame],
    conditions: Mapping[str, Column],
    foreign_keys: Iterable[ForeignKey],
) -> dict[str, DataFrame]:
    """Delete the rows matching each table's condition and apply foreign key ``on_delete`` actions transitively.

    Returns the new version of every table that can be affected. The foreign keys must not form a cycle.
    """
    foreign_keys = list(foreign_keys)
    sorter = TopologicalSorter({name: () for name in conditions})
    for key in foreign_keys:
        sorter.add(key.table, key.parent)

    delete_conditions = {
        name: coalesce(condition, lit(False)) for name, condition in conditions.items()
    }
    updated_tables = {
        name: tables[name].filter(~condition)
        for name, condition in delete_conditions.items()
    }
    deleted_rows = {
        name: tables[name].filter(condition)
        for name, condition in delete_conditions.items()
    }
    for parent in sorter.static_order():
        for key in (
            key
            for key in foreign_keys
            if key.parent == parent and parent in deleted_rows
        ):
            child_df = (
                updated_tables[key.table]
                if key.table in updated_tables
                else tables[key.table]
            )
            deleted_keys = deleted_rows[parent].select(
                col(key.parent_column).alias(key.column)
            )
            if key.on_delete == "set null":
                updated_tables[key.table] = delete_set_null(
                    child_df, key.column, deleted_keys
                )
                continue
            updated_tables[key.table] = delete_cascade(
                child_df, key.column, deleted_keys
            )
            cascaded_df = join_skewed(child_df, deleted_keys, key.column, "left_semi")
            deleted_rows[key.table] = (
                cascaded_df.unionByName(deleted_rows[key.table])
                if key.table in deleted_rows
                else cascaded_df
            )
    return updated_tables
