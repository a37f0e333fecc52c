"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in the text, delimited by ASCII whitespace. Return 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    An expression referenced directly inside a higher-order function's lambda is re-evaluated for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as a running sum or maximum.

    The stride doubles at each step, which costs O(n log n). Appending to an accumulator would cost O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return evaluate_once(
        values,
        lambda arr: aggregate(
            indices(ceil(log2(size(arr))).cast("int")), arr, scan_step
        ),
    )


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant array as a single literal. A Python list would produce one child expression per element."""
    return lit(np.fromiter(values, np.int64))


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and add ``temp_columns`` alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items())
    )


def unpack_columns(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Reverse :func:`pack_columns` and add ``result_columns``, replacing any input columns with the same names."""
    passthrough = [
        col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *passthrough, *(column.alias(name) for name, column in result_columns.items())
    )
