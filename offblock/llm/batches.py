"""Helpers for processing Arrow batches in small slices to bound per-task memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from offblock.llm.frames import columns_except, column_names_except
from offblock.session import ship_package

MAX_SLICE_BYTES = 2**21
MAX_SLICE_ROWS = 2**10


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices within the size and row limits; an oversized row gets its own slice."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + MAX_SLICE_BYTES, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``target_bytes``; the last may be smaller."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in slices sized by the first input column."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        row_slices = iter_slices(columns[0])
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    ship_package(SparkSession.active())
    return arrow_udf(apply_in_slices, return_type)


def map_column_in_arrow(
    df: DataFrame,
    name: str,
    value: Column,
    func: Callable[[pa.Array], list[pa.Array]],
    result_ddl: str,
) -> DataFrame:
    """Replace column ``name`` with the columns that ``func`` computes from ``value``.

    Each slice is yielded to Spark immediately, which suits outputs much larger than their input.
    """
    result_schema = StructType.fromDDL(result_ddl)
    replaced_names = [name, *result_schema.names]
    # Alias columns by position, because some column names cannot be passed to Python.
    passthrough = [
        column.alias(f"_{i}")
        for i, column in enumerate(columns_except(df, replaced_names))
    ]
    input_df = df.select(value.alias("value"), *passthrough)
    schema = StructType(input_df.schema.fields[1:] + result_schema.fields)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["value"]):
                values, *passthrough_arrays = batch[row_slice].columns
                yield pa.record_batch(
                    [*passthrough_arrays, *func(values)], schema.names
                )

    ship_package(df.sparkSession)
    return input_df.mapInArrow(map_batches, schema).toDF(
        *column_names_except(df, replaced_names), *result_schema.names
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the numbers between consecutive offsets into one binary value each, without copying."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into flat numeric values and offsets; the inverse of ``pack``."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    packed = packed.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = packed.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode an array, returning the indices and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary
