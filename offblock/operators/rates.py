"""Counts, rates and shares by group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

DIMENSION_KEYS = ("dimension", "group_value")


def explode_dimensions(
    df: DataFrame, dimensions: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot dimension columns into ``dimension`` and ``group_value`` rows, casting values to string.

    Grouping the result by ``DIMENSION_KEYS`` aggregates every dimension in a single scan, and
    partial aggregation collapses the extra rows before the shuffle.
    """
    string_cols = [col(name).cast("string").alias(name) for name in dimensions]
    return df.unpivot(list(keep), string_cols, *DIMENSION_KEYS)


def count_flags(
    df: DataFrame,
    keys: Sequence[Column | str],
    total_col: str,
    flags: Mapping[str, Column | str],
) -> DataFrame:
    """Count rows and sum each 0/1 flag per group. Groups with no flagged rows are kept, with a sum of 0."""
    flag_sums = [F.sum(flag).alias(name) for name, flag in flags.items()]
    return df.groupBy(*keys).agg(count("*").alias(total_col), *flag_sums)


def share_within_group(count_col: str, within: Sequence[str]) -> Column:
    """Return ``count_col`` as a fraction of its total over rows with the same ``within`` values."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*within))


def bin_number(value: Column, width: float | Column) -> Column:
    """Return the index of a value's fixed-width bin; boundary values go to the upper bin."""
    return floor(value / width)
