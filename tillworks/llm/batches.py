"""Helpers for running vectorised Python on Arrow batches inside tasks, in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructField, StructType

from tillworks.llm.columns import text_or_empty

SLICE_BYTES = 4 << 20


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, so that Python can decode the text."""
    return make_valid_utf8(text_or_empty(text))


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of a string or list array of about ``slice_size`` bytes or elements. Values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    bounds = run_offsets(starts // slice_size)
    yield from (values[start:end] for start, end in zip(bounds, bounds[1:]))
    # Arrow's memory pool would otherwise retain the freed memory, even while the Python worker is idle between tasks.
    pa.default_memory_pool().release_unused()


def map_column_in_arrow(
    df: DataFrame,
    column_name: str,
    input_expr: Column,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``column_name`` with the ``result_ddl`` columns, computed by ``func`` from slices of ``input_expr``.

    Other columns pass through unchanged, unless a result column has the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough = df.drop(column_name, *result_schema.names).schema
    input_df = df.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough.names), input_expr
    )
    # Use temporary positional names, because mapInArrow treats a dot in a column name as nested field access.
    temp_names = [f"_{i}" for i in range(len(passthrough) + len(result_schema))]
    schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(temp_names, [*passthrough, *result_schema])
        ]
    )

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for values in iter_slices(batch.columns[-1], slice_size):
                yield pa.record_batch(
                    [*batch.slice(offset, len(values)).columns[:-1], *func(values)],
                    temp_names,
                )
                offset += len(values)

    return (
        input_df.toDF(*temp_names[: len(passthrough) + 1])
        .mapInArrow(map_batches, schema)
        .toDF(*passthrough.names, *result_schema.names)
    )


def concat_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all strings, and their start offsets followed by the final end offset."""
    strings = strings.cast(pa.large_binary())
    offsets = np.frombuffer(
        strings.buffers()[1], np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        strings.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def code_points(utf8: bytes) -> np.ndarray:
    """Decode UTF-8 bytes into an array of Unicode code points."""
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting the values at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(offsets: np.ndarray, data) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting a buffer at the offsets, without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)
