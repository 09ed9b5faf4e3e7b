"""Strict CSV parsing, one record per line, with malformed lines returned as rejects.

Spark's CSV reader repairs stray quotes and skips only a file's first header, so it cannot identify
malformed lines. Validating each line against the CSV grammar can, and requires no shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split_part,
    substring,
    when,
)

from offblock.functions.text import null_if

# A quoted or unquoted field. Possessive quantifiers prevent a regex stack overflow on very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


class ParsedLines(NamedTuple):
    """Records parsed from well-formed lines, and the rejected lines unmodified."""

    records: DataFrame
    rejects: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, folder or glob pattern into ``line_id`` and ``line`` columns."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"), col("value").alias("line")
    )


def parse_lines(lines_df: DataFrame, columns: Sequence[str]) -> ParsedLines:
    """Parse each ``line`` into string columns, converting empty fields to null.

    Any line whose first field equals the first column name is treated as a header and skipped.
    """
    is_well_formed = col("line").rlike(
        rf"\A(?:{_FIELD_PATTERN},){{{len(columns) - 1}}}{_FIELD_PATTERN}\z"
    )
    fields = regexp_extract_all(concat("line", lit(",")), lit(f"({_FIELD_PATTERN}),"))
    is_header = split_part("line", lit(","), lit(1)).isin(columns[0], f'"{columns[0]}"')
    records_df = (
        lines_df.where(is_well_formed & ~is_header)
        .select("line_id", fields.alias("fields"))
        .select(
            "line_id",
            *[
                _unquote_field(get("fields", index)).alias(name)
                for index, name in enumerate(columns)
            ],
        )
    )
    return ParsedLines(
        records_df, lines_df.where(~is_well_formed | col("line").isNull())
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return null_if(when(field.startswith('"'), unquoted).otherwise(field), "")
