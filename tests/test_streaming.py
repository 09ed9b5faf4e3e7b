"""Test that streaming results match batch results regardless of arrival order and restarts."""

import itertools
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    timestamp_seconds,
    to_date,
    unix_seconds,
    year,
)

from offblock.ml.models import CLASSIFIERS, fit, with_score
from offblock.plans.airports import AIRPORT_ZONES
from offblock.plans.clean import CLEAN
from offblock.plans.flights import DEPARTURE, FLIGHTS, with_outcomes
from offblock.plans.joined import JOINED
from offblock.plans.training import load_training_sets
from offblock.plans.warehouse import Warehouse
from offblock.plans.weather import HOURLY_COLUMNS, WEATHER, get_timestamped_reports
from offblock.sources.files import SharedPath
from offblock.sources.schemas import RAW_TABLES
from offblock.sources.upserts import UpsertTable
from offblock.streaming import flights, weather
from offblock.streaming.live import read_parquet_stream
from offblock.streaming.scoring import publish_model, score_departures
from tests import odd_tables
from tests.comparison import assert_same_rows

NUM_PARTS = 3


@pytest.fixture
def warehouse(spark, odd_dir):
    return Warehouse(spark, odd_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write parts of an edge-case table to its source directory and return a stream that reads it."""
    tables = odd_tables.build()

    def write_parts(name: str, *parts: int):
        (tmp_path / name).mkdir(exist_ok=True)
        for part in parts:
            odd_tables.write_table(
                tmp_path / name / f"{part}.parquet", name, tables[name][part::NUM_PARTS]
            )
        return read_parquet_stream(
            spark, f"{tmp_path}/{name}", RAW_TABLES[name], files_per_batch=1
        )

    return write_parts


@pytest.fixture
def die_after_commit(monkeypatch):
    """Make a job fail just after its nth table commit, before it can checkpoint its progress."""

    def inject_failure(commit_number: int):
        original_write = SharedPath.write_json
        commit_counter = itertools.count(1)

        def write_then_fail(path, content):
            original_write(path, content)
            if "batch" in content and next(commit_counter) == commit_number:
                raise ConnectionError("the job was stopped")

        monkeypatch.setattr(SharedPath, "write_json", write_then_fail)

    return inject_failure


def test_flights_are_labelled_exactly_once_across_restarts(
    warehouse, deliver, tmp_path
):
    query = flights.labelled_flights(deliver("flights", 2), f"{tmp_path}/out").follow(
        "1 second"
    )
    query.processAllAvailable()
    query.stop()
    flights_stream = deliver("flights", 0, 1)
    old_file_times = (1e9, 1e9)
    os.utime(tmp_path / "flights" / "0.parquet", old_file_times)
    table = flights.labelled_flights(flights_stream, f"{tmp_path}/out").catch_up()
    assert_same_rows(
        table, with_outcomes(warehouse.table(FLIGHTS)).select(*table.columns)
    )


@pytest.mark.parametrize("commits", [2, 3], ids=["after a batch", "between its tables"])
def test_daily_counts_recover_from_crash(
    warehouse, deliver, die_after_commit, tmp_path, commits
):
    die_after_commit(commits)
    with pytest.raises(StreamingQueryException):
        flights.daily_outcomes(deliver("flights", 1, 2), f"{tmp_path}/out").catch_up()
    table = flights.daily_outcomes(deliver("flights", 0), f"{tmp_path}/out").catch_up()
    dated_flights = with_outcomes(warehouse.table(FLIGHTS)).where("year IS NOT NULL")
    expected = dated_flights.groupBy("origin_airport_id", to_date("fl_date")).agg(
        count("*"), F.sum("dep_delay_15"), F.sum("cancelled")
    )
    assert_same_rows(table, expected.toDF(*table.columns))


def test_aircraft_status_recovers_from_crash_between_commits(
    warehouse, deliver, die_after_commit, tmp_path
):
    def run(*parts):
        zones = warehouse.table(AIRPORT_ZONES)
        return flights.aircraft_status(
            deliver("flights", *parts), zones, f"{tmp_path}/out"
        ).catch_up()

    die_after_commit(5)
    with pytest.raises(StreamingQueryException):
        run(0, 1, 2)
    table = run().withColumn("last_departure_utc", unix_seconds("last_departure_utc"))

    departure_seconds = unix_seconds(DEPARTURE).alias("second")
    columns = ["tail_num", departure_seconds, "flight_id", "dep_delay_15", "cancelled"]
    expected = []
    for tail, group in (
        warehouse.table(CLEAN).select(*columns).na.drop().toPandas().groupby("tail_num")
    ):
        latest, flight_id = max(zip(group.second, group.flight_id))
        last_24h = group[group.second >= latest - 24 * 3600]
        expected.append(
            (
                tail,
                latest,
                flight_id,
                len(last_24h),
                last_24h.dep_delay_15.sum(),
                last_24h.cancelled.sum(),
            )
        )
    assert sorted(table.collect()) == expected


@pytest.mark.parametrize(
    "deliveries",
    [[([0, 1, 2], []), ([], [2, 0, 1])], [([], [1]), ([2], [0, 2]), ([0, 1], [])]],
    ids=["flights first", "weather first"],
)
def test_flight_weather_join_is_independent_of_arrival_order(
    warehouse, deliver, tmp_path, deliveries
):
    for flight_parts, weather_parts in deliveries:
        streams = deliver("flights", *flight_parts), deliver("weather", *weather_parts)
        table = weather.flight_weather(
            *streams, warehouse, f"{tmp_path}/out"
        ).catch_up()
    assert_same_rows(table, warehouse.table(JOINED).select(*table.columns))


def test_late_weather_updates_flights_after_crash(
    warehouse, deliver, die_after_commit, tmp_path
):
    def run(flight_parts, weather_parts):
        streams = deliver("flights", *flight_parts), deliver("weather", *weather_parts)
        return weather.flight_weather(*streams, warehouse, f"{tmp_path}/out").catch_up()

    run([0, 1, 2], [0, 1])
    die_after_commit(1)
    with pytest.raises(StreamingQueryException):
        run([], [2])
    table = run([], [])
    assert_same_rows(table, warehouse.table(JOINED).select(*table.columns))


def test_weather_merge_is_resumable_and_idempotent(
    spark, warehouse, odd_dir, die_after_commit, tmp_path
):
    hourly = weather.open_hourly_table(spark, str(tmp_path))
    die_after_commit(3)
    with pytest.raises(ConnectionError):
        weather.merge_weather_deliveries(spark, odd_dir, hourly.path)
    assert 0 < hourly.read().count() < warehouse.table(WEATHER).count()

    weather.merge_weather_deliveries(spark, odd_dir, hourly.path)
    merged = hourly.read()
    assert_same_rows(merged.select(*HOURLY_COLUMNS), warehouse.table(WEATHER))
    assert not merged.where("revisions > 0").isEmpty()

    weather.upsert_hourly_reports(
        hourly,
        3000,
        get_timestamped_reports(warehouse.raw("weather"), warehouse.raw("zones")),
    )
    assert_same_rows(hourly.read(), merged)


def test_rerun_merges_reports_added_to_last_batch(spark, warehouse, tmp_path):
    recent_reports = warehouse.raw("weather").where(year("received_at") >= 2020)
    partial_reports = recent_reports.where(
        "year(received_at) = 2020 AND reading_id % 2 = 1"
    )
    for name, reports in {"part": partial_reports, "all": recent_reports}.items():
        reports.write.parquet(f"{tmp_path}/{name}/weather.parquet")
        warehouse.raw("zones").write.parquet(f"{tmp_path}/{name}/zones.parquet")
        resumed = weather.merge_weather_deliveries(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/hourly"
        )
        assert not resumed.isEmpty()
    assert_same_rows(
        resumed, weather.merge_weather_deliveries(spark, f"{tmp_path}/all")
    )


def test_late_report_rewrites_only_affected_hour_and_flights(
    spark, warehouse, deliver, tmp_path
):
    joined = warehouse.table(JOINED).where("origin_reading_id IS NOT NULL")
    late_id, num_affected = (
        joined.groupBy("origin_reading_id")
        .count()
        .orderBy("count", "origin_reading_id")
        .first()
    )
    deliver("flights", 0, 1, 2)
    for is_late in (False, True):
        reports = warehouse.raw("weather").where(
            (col("reading_id") == late_id) == is_late
        )
        reports.write.mode("append").parquet(f"{tmp_path}/weather")
        streams = [
            read_parquet_stream(spark, f"{tmp_path}/{name}", RAW_TABLES[name])
            for name in ("flights", "weather")
        ]
        table = weather.flight_weather(
            *streams, warehouse, f"{tmp_path}/out"
        ).catch_up()
    layers = [
        UpsertTable(spark, f"{tmp_path}/out/{name}").live_folders()
        for name in ("reports", "table")
    ]
    assert [spark.read.parquet(folders[1]).count() for folders in layers] == [
        1,
        num_affected,
    ]
    assert_same_rows(table, warehouse.table(JOINED).select(*table.columns))


def test_streamed_scores_equal_batch_scores(spark, warehouse, tmp_path):
    splits = load_training_sets(warehouse)
    model = fit(CLASSIFIERS["tree"], splits.train)
    publish_model(splits.train, f"{tmp_path}/model")
    for label in (0, 1):
        splits.test.where(col("label") == label).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        stream = read_parquet_stream(spark, f"{tmp_path}/inbox", splits.test.schema)
        table = score_departures(
            stream, f"{tmp_path}/model", f"{tmp_path}/out"
        ).catch_up()
    prediction_time = timestamp_seconds(unix_seconds(DEPARTURE) - 3600)
    expected = with_score(splits.test, model).withColumn(
        "predict_at_utc", prediction_time
    )
    assert_same_rows(table, expected.select(*table.columns))
