"""Column expressions and DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

from offblock.sources.stored import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_BYTES = 2**20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def text_hash() -> Column:
    """Hash ``text`` to distinguish documents that share an id."""
    return xxhash64(sanitize_text()).alias("version")


def document_key() -> Column:
    """Return a document's composite key: a struct of ``doc_id`` and ``version``."""
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash())


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` uses it."""
    return transform(array(value), lambda bound: func(bound))[0]


def make_temp_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def column_names_except(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return all column names except the given ones."""
    excluded_names = {name.lower() for name in names}
    return [name for name in rows.columns if name.lower() not in excluded_names]


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except the given ones, backtick-quoted to allow special characters."""
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in column_names_except(rows, names)
    ]


def with_struct_fields(
    rows: DataFrame, struct_col: Column, dropping: Iterable[str] = ()
) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names.

    The struct is expanded by a generator, so a later filter on one field does not recompute it.
    """
    fields = inline(array(struct_col))
    return rows.select(
        *columns_except(rows, [*rows.select(fields).columns, *dropping]), fields
    )


def left_join_as_struct(
    rows: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join a lookup table as one struct column, returning the result and that column's name.

    The lookup must have one row per ``key``. It is the build side of a shuffle hash join, so the
    texts are streamed without being sorted.
    """
    name = make_temp_column_name(rows, "found")
    build_side = lookup_df.select(struct("*").alias(name)).hint("shuffle_hash")
    return rows.join(build_side, key == col(name)["key"], "left"), name


def working_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared directory and let Spark clean up its shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def with_join_hint(materialized_df: DataFrame) -> DataFrame:
    """Mark a working table of ids, optionally projected or filtered, as the build side of a join.

    Uses a broadcast join if the table's files are small, and a shuffle hash join otherwise.
    """
    file_bytes = (
        materialized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return materialized_df.hint(
        "broadcast" if file_bytes <= MAX_BROADCAST_BYTES else "shuffle_hash"
    )


def shuffle_partitions(rows: DataFrame, expected_bytes: int = 0) -> int:
    """Return the session's shuffle partition count, raised if partitions would exceed the advisory size."""
    spark = rows.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(expected_bytes / advisory_bytes),
    )
