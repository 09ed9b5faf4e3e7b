"""Tests for stage table writes: concurrent writers in place of sorting, shuffle cleanup and compression."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from offblock.sources.stored import StoredTable
from tests.comparison import assert_same_rows

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def make_rows_with_years(spark, num_years: int):
    return spark.range(0, 300, numPartitions=2).selectExpr(
        "id", f"int(2000 + id % {num_years}) AS year"
    )


@pytest.mark.parametrize("years", [3, 40])
def test_partitioned_write_uses_concurrent_writers(spark, tmp_path, monkeypatch, years):
    df = make_rows_with_years(spark, years)
    table = StoredTable(spark, str(tmp_path))
    writer_limits = []
    original_write = type(df.write).parquet

    def spy_write(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)))
        original_write(*args, **kwargs)

    monkeypatch.setattr(type(df.write), "parquet", spy_write)
    assert_same_rows(table.read(table.write(df, ["year"])), df)
    assert (
        writer_limits[0] > 3
        and spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
    )


def test_write_preserves_session_concurrent_writer_limit(spark, tmp_path):
    spark.conf.set(MAX_CONCURRENT_WRITERS_KEY, 2)
    try:
        StoredTable(spark, str(tmp_path)).write(
            make_rows_with_years(spark, 3), ["year"]
        )
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "2"
    finally:
        spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)


def test_write_cleans_up_large_shuffle_files(spark, tmp_path):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    df = spark.range(0, 100_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS id", "2000 AS year"
    )
    StoredTable(spark, str(tmp_path)).write(df.repartition(3, "id"), ["year"])
    time.sleep(1)
    assert [
        file
        for file in list_shuffle_files() - existing_files
        if file.stat().st_size > 500_000
    ] == []


def test_stored_tables_use_zstd_compression(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).write(make_rows_with_years(spark, 3), ["year"])
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
