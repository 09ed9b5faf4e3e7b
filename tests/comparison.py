"""Comparing a job's rows with what DuckDB makes of the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from offblock.sources.schemas import RAW_TABLES


def run_in_duckdb(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as database:
        for name in RAW_TABLES:
            database.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return database.sql(statement).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Same columns, types and rows in any order; doubles may differ in their last digits."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert list(actual.schema) == list(expected.schema)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        for place, (ours, theirs) in enumerate(pairs):
            assert _close(
                ours, theirs
            ), f"{name} of {actual[0][place]}: {ours!r} != {theirs!r}"


def _normalize_table(table: pa.Table) -> pa.Table:
    """Sorted by its exact columns, with instants as UTC wall times and everything nullable."""

    def plain_type(kind: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(kind):
            return pa.timestamp("us")
        return pa.list_(kind.value_type) if pa.types.is_list(kind) else kind

    schema = pa.schema([(field.name, plain_type(field.type)) for field in table.schema])
    inexact = (pa.types.is_floating, pa.types.is_list)
    keys = [
        field.name for field in schema if not any(test(field.type) for test in inexact)
    ]
    return table.cast(schema).sort_by([(name, "ascending") for name in keys])


def _close(ours, theirs) -> bool:
    if isinstance(ours, list) and isinstance(theirs, list):
        return len(ours) == len(theirs) and all(map(_close, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-10)
    return ours == theirs
