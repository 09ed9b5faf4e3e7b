"""Deduplication, trimming and missing-value handling."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, trim, when

from offblock.operators.addresses import (
    ROW_ADDRESS_COLUMNS,
    with_row_address,
    filter_by_address,
)
from offblock.operators.joins import checked_lookup
from offblock.operators.ordering import ROWS_PER_SLICE, top_k

_SAMPLE_PER_PARTITION = 100


def estimate_partition_count(
    rows: DataFrame, keys: Sequence[Column | str]
) -> int | None:
    """Estimate the partition count that gives about ``ROWS_PER_SLICE`` rows each for these keys.

    Return None if the table fits in one such partition, or if sampling finds a key that exceeds one.
    """
    row_count = rows.count()
    if row_count <= ROWS_PER_SLICE:
        return None
    sampled = rows.sample(_SAMPLE_PER_PARTITION / ROWS_PER_SLICE, seed=0)
    key_counts = sampled.groupBy(*keys).agg(count("*").alias("_rows"))
    if not key_counts.where(col("_rows") > _SAMPLE_PER_PARTITION).isEmpty():
        return None
    return max(
        math.ceil(row_count / ROWS_PER_SLICE),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the first row for each key in the given order.

    Each task keeps only its first row per key before the shuffle, so hot keys do not cause skew.
    This sorts the task's entire input, which can be gigabytes for a compressed file. With
    ``num_partitions`` from ``estimate_partition_count``, rows are sorted only after the shuffle,
    in partitions of bounded size.
    """
    partitioned = rows.repartition(num_partitions, *keys) if num_partitions else rows
    return top_k(partitioned, 1, order, keys, "_place").drop("_place")


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Keep one row per key, assuming that rows with equal keys are exact duplicates.

    Unlike ``distinct`` this lets unused columns be pruned from the scan, and unlike
    ``dropDuplicates`` it does not aggregate every other column, which takes twice as long.
    """
    return first_per_key(rows, keys, keys, num_partitions)


def deduplicate_stored_table(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a wide file scan like ``deduplicate_by_key``, shuffling only the keys if it is large."""
    num_partitions = estimate_partition_count(rows, keys)
    addressed = with_row_address(rows)
    if addressed is None:
        return deduplicate_by_key(rows, keys, num_partitions)
    return filter_by_address(
        addressed,
        first_per_key(
            addressed.select(*keys, *ROW_ADDRESS_COLUMNS),
            keys,
            ROW_ADDRESS_COLUMNS,
            num_partitions,
        ),
    )


def trim_strings(rows: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Remove leading and trailing spaces from the string columns not in ``skip``."""
    string_columns = [
        name for name, dtype in rows.dtypes if dtype == "string" and name not in skip
    ]
    return rows.withColumns({name: trim(name) for name in string_columns})


def fill_missing_with_defaults(rows: DataFrame) -> DataFrame:
    """Replace null and NaN numbers with 0, and null strings with the empty string."""
    return rows.na.fill(0).na.fill("")


def codes_to_null(
    rows: DataFrame, columns: Sequence[str], codes: Sequence[int]
) -> DataFrame:
    """Replace missing-value codes with nulls, and count them per row in ``codes_found``."""
    is_code = {name: col(name).isin(*codes) for name in columns}
    code_count = sum(when(condition, 1).otherwise(0) for condition in is_code.values())
    cleaned_columns = {
        name: when(~condition, col(name)) for name, condition in is_code.items()
    }
    return rows.withColumns({**cleaned_columns, "codes_found": code_count})


def drop_rare_values(
    rows: DataFrame, key: str, min_rows: int, count_column: str
) -> DataFrame:
    """Keep the rows whose key occurs at least ``min_rows`` times, adding the count as ``count_column``."""
    key_counts = rows.groupBy(key).agg(count("*").alias(count_column))
    frequent_keys = checked_lookup(key_counts.where(col(count_column) >= min_rows))
    return rows.join(frequent_keys, key).select(*rows.columns, count_column)
