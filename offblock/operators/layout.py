"""Helpers to repartition, reshape and union DataFrames without changing their values."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    is_valid_utf8,
    lit,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
)

_SEPARATOR, _NULL_TEXT = "\x1f", "\x1e"


def rebalance_by_key(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Hash the key into a ``group_number`` bucket and cluster the rows by it.

    Rebalancing coalesces small buckets and splits skewed ones across partitions, so the result
    can be written with ``partitionBy("group_number")`` without straggler tasks.
    """
    return (
        rows.withColumn(
            "group_number", pmod(xxhash64(key), lit(num_buckets)).cast("int")
        )
        .hint("rebalance", "group_number")
        .sortWithinPartitions("group_number", key)
    )


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    Catalyst inlines a projected expression into every filter on it, but never a generator's output.
    """
    return rows.withColumn(name, explode(array(value)))


def pack_columns(
    rows: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each group of columns with one array column, at the position of the group's first column."""
    arrays = {
        columns[0]: array(*columns).alias(name)
        for name, columns in column_groups.items()
    }
    dropped_cols = {
        column for columns in column_groups.values() for column in columns[1:]
    }
    return rows.select(
        *[arrays.get(name, name) for name in rows.columns if name not in dropped_cols]
    )


def pack_strings(rows: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Pack short string columns into one array column to reduce shuffle size; see ``unpack_strings``.

    Each shuffled string takes at least 16 bytes, so the values are concatenated. If a row has reserved
    characters or invalid UTF-8, its values stay separate elements, marked by an extra trailing null.
    """
    content = concat_ws(" ", *columns)
    can_concat = (
        is_valid_utf8(content)
        & ~content.contains(_SEPARATOR)
        & ~content.contains(_NULL_TEXT)
    )
    delimited = concat_ws(
        _SEPARATOR, *[coalesce(column, lit(_NULL_TEXT)) for column in columns]
    )
    packed = when(can_concat, array(delimited)).otherwise(array(*columns, lit(None)))
    return rows.withColumn(name, packed).drop(*columns)


def unpack_strings(rows: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Unpack a ``pack_strings`` column into the given columns; a null input yields all nulls."""
    split = when(size(name) == 1, F.split(get(name, 0), _SEPARATOR)).otherwise(
        col(name)
    )
    parts = {column: get(name, index) for index, column in enumerate(columns)}
    is_verbatim = size(name) > len(columns)
    unpacked = {
        column: when(is_verbatim | (part != _NULL_TEXT), part)
        for column, part in parts.items()
    }
    return rows.withColumn(name, split).withColumns(unpacked).drop(name)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Union DataFrames like ``union_all``, prepending a column that holds each source's mapping key."""
    return union_all(
        df.select(lit(source).alias(name), "*") for source, df in dfs.items()
    )


def unpivot_by_position(rows: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot same-typed columns to ``place`` (index) and ``value`` rows for a single aggregation.

    An all-null row is appended so that every column appears in the aggregate, even for empty input.
    """
    null_row_df = rows.sparkSession.range(0, 1, numPartitions=1).select()
    padded_df = rows.unionByName(null_row_df, allowMissingColumns=True)
    return padded_df.select(
        *id_cols,
        posexplode(array(*rows.drop(*id_cols).columns)).alias("place", "value")
    )


def name_at_index(index_col: str, names: Sequence[str]) -> Column:
    """Return the element of ``names`` at the zero-based index in ``index_col``."""
    return get(lit(list(names)), col(index_col))
