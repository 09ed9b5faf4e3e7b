"""Tests that wide rows are shuffled once per stage table and sorted only in partitions of bounded size."""

import re

import pytest
from pyspark.sql.functions import col, greatest, lit

from offblock.functions.times import utc_hour
from offblock.operators import cleaning, gaps
from offblock.operators.colocation import SLICE_COLUMN, colocate_hourly
from offblock.operators.joins import join_hourly
from offblock.operators.layout import pack_strings, unpack_strings
from offblock.plans import features, warehouse, weather
from offblock.plans.flights import FLIGHTS
from offblock.plans.joined import JOINED
from offblock.plans.warehouse import Warehouse
from offblock.sources.stored import StoredTable
from tests.comparison import assert_same_rows
from tests.test_query_plans import capture_query_plan


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_SLICE", 500)
    monkeypatch.setattr(warehouse, "MAX_GATHERED_BYTES", 0)


@pytest.fixture
def as_if_many_reports(as_if_large, monkeypatch):
    """Set the partition size below the report count (5,500) but above one report's 1,501 duplicates."""
    monkeypatch.setattr(cleaning, "ROWS_PER_SLICE", 4000)


@pytest.fixture
def stored_plan(spark, odd_dir, monkeypatch, capsys):
    """Return a function that rebuilds a stage and returns the query plan of the written DataFrame."""
    plans, original_write = [], StoredTable.write

    def spy_write(table, df, *args, **kwargs):
        plans.append(capture_query_plan(df, capsys))
        return original_write(table, df, *args, **kwargs)

    def get_plan(stage) -> str:
        Warehouse(spark, odd_dir).rebuild(stage)
        return plans[-1]

    monkeypatch.setattr(StoredTable, "write", spy_write)
    return get_plan


def count_column_shuffles(column: str, plan: str) -> int:
    return sum(
        column in columns
        for columns in re.findall(r"\(\d+\) Exchange\nInput (.*)", plan)
    )


def test_large_flight_table_is_shuffled_once_without_presorting(
    as_if_large, stored_plan
):
    plan = stored_plan(FLIGHTS)
    assert (
        count_column_shuffles("origin_city_name", plan) == 1
        and "row_number(), 1, Partial" not in plan
    )


def test_large_weather_table_is_shuffled_once_with_same_result(
    spark, odd_dir, request, stored_plan
):
    expected_df = Warehouse(spark, odd_dir).rebuild(weather.WEATHER)
    request.getfixturevalue("as_if_many_reports")
    plan = stored_plan(weather.WEATHER)
    assert (
        count_column_shuffles("report_type", plan) == 1
        and "row_number(), 1, Partial" not in plan
    )
    assert_same_rows(Warehouse(spark, odd_dir).table(weather.WEATHER), expected_df)


def test_both_weather_joins_share_one_shuffle(spark, stored_plan):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "-1")
    try:
        assert count_column_shuffles("origin_city_name", stored_plan(JOINED)) == 1
    finally:
        spark.conf.set(config_key, original_value)


def test_weather_join_does_not_shuffle_lookup_columns(stored_plan):
    plan = stored_plan(JOINED)
    assert count_column_shuffles("origin_city_name", plan) == 1
    for column in (
        "timezone",
        "local_timestamp",
        "dest_hour_utc",
        "origin_station",
        "elevation_ft",
    ):
        assert count_column_shuffles(column, plan) == 0


def test_colocation_splits_skewed_hour_without_losing_observations(spark):
    hour = "CASE id % 3 WHEN 0 THEN 50 WHEN 1 THEN id % 100 END"
    events = spark.range(6000).selectExpr(
        "id", "'a' AS at", f"timestamp_seconds({hour} * 3600) AS hour_utc"
    )
    reports = spark.range(100).selectExpr(
        "'a' AS station", "timestamp_seconds(id * 3600) AS hour_utc", "id"
    )

    def join_observations(df, observations, extra_keys=()):
        for name, offset in {"earlier": -1, "later": 2}.items():
            with_hour_df = df.withColumn("hour", utc_hour(col("hour_utc"), offset))
            df = join_hourly(
                with_hour_df, observations, "at", "hour", "id", {name: "id"}, extra_keys
            )
        return df.select("id", "earlier", "later")

    sliced_events, sliced_reports = colocate_hourly(
        events, reports, "id", [-1, 2], lit(None).cast("date"), 300
    )
    assert (
        max(size for _, size in sliced_events.groupBy(SLICE_COLUMN).count().collect())
        < 1000
    )
    assert_same_rows(
        join_observations(sliced_events, sliced_reports, [SLICE_COLUMN]),
        join_observations(events, reports),
    )


def test_pack_and_unpack_strings_round_trip(spark):
    # The control characters and the invalid UTF-8 byte are synthetic edge cases.
    values = [None, b"", b" 1.5 ", "é".encode(), b"a\x1fb", b"\x1e", b"\xff"]
    pairs = [(first, second) for first in values for second in values]
    raw_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "id int, a binary, b binary"
    )
    packed_df = pack_strings(
        raw_df.selectExpr("id", "string(a) AS a", "string(b) AS b"), "both", ["a", "b"]
    )
    unpacked_df = unpack_strings(packed_df, "both", ["a", "b"])
    assert_same_rows(
        unpacked_df.selectExpr("id", "binary(a) AS a", "binary(b) AS b"), raw_df
    )


@pytest.mark.parametrize(
    "stage", [features.MODEL, features.ANALYSIS], ids=lambda stage: stage.name
)
def test_aircraft_history_adds_no_shuffle_of_full_flight_rows(
    stage, stored_plan, monkeypatch
):
    monkeypatch.setattr(features, "checked_lookup", lambda df: df.hint("merge"))
    trailing_totals = features.trailing_totals
    monkeypatch.setattr(
        features, "trailing_totals", lambda *args: trailing_totals(*args).hint("merge")
    )
    assert count_column_shuffles("origin_city_name", stored_plan(stage)) == 1


@pytest.mark.parametrize("job", [weather.typed_weather, weather.missing_codes_to_null])
def test_large_weather_input_is_sorted_only_after_shuffle(
    spark, odd_dir, request, capsys, job
):
    dedup_first_df = job(spark, odd_dir)
    request.getfixturevalue("as_if_many_reports")
    shuffle_first_df = job(spark, odd_dir)
    assert (
        len(re.findall(r"\(\d+\) Sort\n", capture_query_plan(shuffle_first_df, capsys)))
        == 1
    )
    assert_same_rows(shuffle_first_df, dedup_first_df)


def test_partition_count_scales_with_row_count_unless_key_is_skewed(spark, as_if_large):
    df = spark.range(500_000)
    assert cleaning.estimate_partition_count(df, ["id"]) == 1000
    assert cleaning.estimate_partition_count(df, [greatest("id", lit(5000))]) is None


@pytest.mark.parametrize("width, slices", [(4, 8), (100, 20)])
def test_gap_filling_uses_more_partitions_for_wide_rows(
    spark, monkeypatch, width, slices
):
    exprs = [f"id AS value_{i}" for i in range(width - 3)]
    events = spark.range(2_000_000).selectExpr(
        "id", "id % 7 AS key", "timestamp_seconds(id) AS at", *exprs
    )
    partition_counts = []
    original_repartition = type(events).repartitionById

    def spy_repartition(df, num_partitions, column):
        partition_counts.append(num_partitions)
        return original_repartition(df, num_partitions, column)

    monkeypatch.setattr(type(events), "repartitionById", spy_repartition)
    gaps.forward_fill(events, {"key": ["value_0"]}, "at", "id", 60)
    gaps.backward_fill(events, "key", ["value_0"], "at", "id", 1)
    assert partition_counts == [slices] * 2
