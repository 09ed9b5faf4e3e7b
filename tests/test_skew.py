"""Tests that tasks stay balanced when a third of the flights share an airport, aircraft and timestamp."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from offblock.functions.times import DAY, HOUR, utc_hour
from offblock.operators.gaps import backward_fill, forward_fill
from offblock.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, join_hourly
from offblock.operators.layout import rebalance_by_key
from offblock.plans.features import (
    AIRCRAFT_KEYS,
    with_monthly_history,
    with_trailing_history,
)
from offblock.plans.flights import DEPARTURE

NUM_FLIGHTS = 60_000

# Lower the thresholds so that Spark plans this small table as if it were large.
LARGE_SCALE_CONFIG = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def flights(spark):
    original_config = {key: spark.conf.get(key) for key in LARGE_SCALE_CONFIG}
    for key, value in LARGE_SCALE_CONFIG.items():
        spark.conf.set(key, value)
    yield spark.range(0, NUM_FLIGHTS, numPartitions=16).selectExpr(
        "id",
        "string(if(id % 3 = 0, 0, id % 97)) AS origin",
        "string(if(id % 3 = 0, 0, id % 89)) AS tail_num",
        f"timestamp_seconds(1500000000 + if(id % 3 = 0, 0, id * 600)) AS {DEPARTURE}",
        "int(id % 5 = 0) AS dep_delay_15",
        "int(id % 50 = 0) AS cancelled",
        "if(id % 7 = 0, NULL, md5(string(id))) AS reading",
    )
    for key, value in original_config.items():
        spark.conf.set(key, value)


def assert_no_skew(df):
    """Assert that the final stage's partitions are balanced, collecting all columns to prevent pruning."""
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
    assert (
        len(partition_ids) == NUM_FLIGHTS
        and partition_ids.value_counts().max() < NUM_FLIGHTS / 8
    )


def test_forward_fill_handles_skew(flights):
    assert_no_skew(
        forward_fill(flights, {"origin": ["reading"]}, DEPARTURE, "id", HOUR, 2000)
    )


def test_backward_fill_handles_skew(flights):
    assert_no_skew(
        backward_fill(flights, "origin", ["reading"], DEPARTURE, "id", 3, 2000)
    )


def test_trailing_history_handles_skew(flights):
    assert_no_skew(with_trailing_history(flights, flights, AIRCRAFT_KEYS, DAY, "{}"))


def test_monthly_history_handles_skew(flights):
    assert_no_skew(with_monthly_history(flights, flights, {"_month": 0}))


@pytest.mark.parametrize("timed", [True, False])
def test_weather_join_handles_skew(spark, flights, timed):
    reports = spark.range(100).selectExpr(
        "string(id) AS station", "timestamp_seconds(0) AS hour_utc", "id"
    )
    events = flights.withColumn(
        "hour", when((col("origin") != "0") | timed, utc_hour(col(DEPARTURE)))
    )
    assert_no_skew(
        join_hourly(events, reports, "origin", "hour", "id", {"report": "id"})
    )


def test_non_broadcast_lookup_join_handles_skew(spark, flights):
    lookup = broadcast_if_small(
        spark.range(100).selectExpr("string(id) AS origin"), MAX_BROADCAST_ROWS + 1
    )
    assert_no_skew(flights.join(lookup, "origin"))


def test_rebalance_by_key_handles_skew(flights):
    assert_no_skew(rebalance_by_key(flights, "origin", 1000))
