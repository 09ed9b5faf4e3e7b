"""Large stored tables are deduplicated without shuffling full rows."""

import pytest

from offblock.operators import addresses, joins
from offblock.operators.cleaning import deduplicate_stored_table
from offblock.plans import weather
from offblock.plans.flights import FLIGHTS
from offblock.plans.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.test_query_plans import capture_query_plan
from tests.test_shuffle_volume import count_column_shuffles


@pytest.mark.parametrize(
    "stage, column", [(FLIGHTS, "origin_city_name"), (weather.WEATHER, "report_type")]
)
def test_large_raw_tables_shuffle_only_their_keys(
    spark, odd_dir, monkeypatch, capsys, stage, column
):
    inputs = [Warehouse(spark, odd_dir).raw(name) for name in stage.inputs]
    shuffled_df = stage.build(*inputs)
    monkeypatch.setattr(addresses, "MIN_ADDRESSED_ROWS", 1)
    unshuffled_df = stage.build(*inputs)
    assert count_column_shuffles(column, capture_query_plan(unshuffled_df, capsys)) == 0
    assert_same_rows(unshuffled_df, shuffled_df)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_deduplicates_across_files_and_with_null_keys(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    keys_df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id % 4001) AS key"
    )
    df = keys_df.selectExpr("key", "string(key) AS text")
    df.write.option("parquet.block.size", 4096).parquet(f"{tmp_path}/rows")
    monkeypatch.setattr(addresses, "MIN_ADDRESSED_ROWS", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    for input_df in (spark.read.parquet(f"{tmp_path}/rows"), df):
        assert_same_rows(deduplicate_stored_table(input_df, ["key"]), df.distinct())


def test_deduplicates_readings_without_sort_or_shuffle(
    spark, odd_dir, monkeypatch, capsys
):
    shuffled_df = weather.missing_codes_to_null(spark, odd_dir)
    monkeypatch.setattr(addresses, "MIN_ADDRESSED_ROWS", 1)
    unshuffled_df = weather.missing_codes_to_null(spark, odd_dir)
    plan = capture_query_plan(unshuffled_df, capsys)
    assert ") Sort" not in plan and ") Exchange" not in plan
    assert_same_rows(unshuffled_df, shuffled_df)
