"""Filtering stored rows by file and row index, so that non-key columns need not be shuffled."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    floor,
    get,
    getbit,
    lit,
    when,
    xxhash64,
)

from offblock.operators.joins import checked_lookup

ROW_ADDRESS_COLUMNS = ("_file", "_row")
# Below this row count, shuffling full rows is faster than scanning the table twice.
MIN_ADDRESSED_ROWS = 1_000_000

_WORD_ROWS, _PAGE_WORDS = 64, 16


def with_row_address(rows: DataFrame) -> DataFrame | None:
    """Add ``ROW_ADDRESS_COLUMNS`` to a Parquet scan, or return None if it is small or not file-backed."""
    try:
        metadata = rows.metadataColumn("_metadata")
        addressed = rows.withColumns(
            {"_file": xxhash64(metadata["file_path"]), "_row": metadata["row_index"]}
        )
    except AnalysisException:
        return None
    return addressed if rows.count() >= MIN_ADDRESSED_ROWS else None


def filter_by_address(rows: DataFrame, addresses: DataFrame) -> DataFrame:
    """Keep the rows whose ``ROW_ADDRESS_COLUMNS`` appear in ``addresses``, and drop those columns.

    The selection is encoded as a bitmap with one bit per row. It can be broadcast for up to a few
    hundred million rows, and falls back to a shuffle join beyond that.
    """
    page = floor(col("_row") / (_WORD_ROWS * _PAGE_WORDS)).alias("_page")
    word_index = (floor(col("_row") / _WORD_ROWS) % _PAGE_WORDS).cast("int")
    bit_index = (col("_row") % _WORD_ROWS).cast("int")
    bitmask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    words = [
        bit_or(when(col("_word") == i, col("_mark")).otherwise(0))
        for i in range(_PAGE_WORDS)
    ]
    bitmap_pages = (
        addresses.select(
            "_file", page, word_index.alias("_word"), bitmask.alias("_mark")
        )
        .groupBy("_file", "_page")
        .agg(array(*words).alias("_marks"))
    )
    return (
        rows.select("*", page)
        .join(checked_lookup(bitmap_pages), ["_file", "_page"])
        .where(getbit(get("_marks", word_index), bit_index) == 1)
        .select(*rows.drop(*ROW_ADDRESS_COLUMNS).columns)
    )
