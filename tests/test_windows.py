"""Test range-bucketed and pre-aggregated windows against brute force, with skewed keys and timestamps."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, desc, exp, lit, timestamp_seconds, unix_seconds
from offblock.operators.gaps import backward_fill, forward_fill
from offblock.operators.history import monthly_totals, trailing_totals
from offblock.operators.ordering import (
    Slices,
    with_moving_averages,
    with_running_total,
    top_k,
)

HOUR = 3600
SCHEMA = "id long, key string, other string, second long, common double, rare int"


def make_events(seed: int, count: int = 600) -> list[dict]:
    rng = random.Random(seed)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hub", "hub", "hub", None, f"small{rng.randrange(12)}"]),
            "other": rng.choice("xy"),
            "second": rng.choice(
                [
                    50 * HOUR,
                    rng.randrange(-40, 200) * HOUR // 2,
                    rng.randrange(60 * HOUR),
                ]
            ),
            "common": rng.choice([None, rng.random()]),
            "rare": rng.randrange(100) if rng.random() < 0.1 else None,
        }
        for row_id in rng.sample(range(-(2**62), 2**62, 2**40), count)
    ]


def create_events_df(spark, events):
    return spark.createDataFrame(events, SCHEMA).withColumn(
        "time", timestamp_seconds("second")
    )


def get_sorted_partition_events(events, key, event):
    return sorted(
        (e for e in events if e[key] == event[key]),
        key=lambda e: (e["second"], e["id"]),
    )


def get_first_non_null(events, column):
    return next((event[column] for event in events if event[column] is not None), None)


@pytest.mark.parametrize("rows_per_slice", [1, 7, 90, 10_000])
def test_forward_fill(spark, rows_per_slice):
    events = make_events(rows_per_slice)

    def get_fill_value(event, key, column):
        partition = get_sorted_partition_events(events, key, event)
        earlier = reversed(partition[: partition.index(event) + 1])
        return get_first_non_null(
            (e for e in earlier if event["second"] - e["second"] <= 3 * HOUR), column
        )

    for groups in ({"key": ["common", "rare"]}, {"key": ["rare"], "other": ["common"]}):
        filled = forward_fill(
            create_events_df(spark, events),
            groups,
            "time",
            "id",
            3 * HOUR,
            rows_per_slice,
        )
        key_by_column = {
            column: key for key, columns in groups.items() for column in columns
        }
        expected = [
            (
                e["id"],
                *[get_fill_value(e, key_by_column[c], c) for c in ("common", "rare")],
            )
            for e in events
        ]
        assert sorted(filled.select("id", "common", "rare").collect()) == sorted(
            expected
        )


@pytest.mark.parametrize("rows_per_slice", [1, 7, 90, 10_000])
def test_backward_fill(spark, rows_per_slice):
    events = make_events(rows_per_slice)

    def get_fill_value(event, column):
        partition = get_sorted_partition_events(events, "key", event)
        return get_first_non_null(partition[partition.index(event) :][:4], column)

    columns = ["common", "rare"]
    filled = backward_fill(
        create_events_df(spark, events), "key", columns, "time", "id", 3, rows_per_slice
    )
    expected = [
        (event["id"], *[get_fill_value(event, column) for column in columns])
        for event in events
    ]
    assert sorted(filled.select("id", *columns).collect()) == sorted(expected)


def test_filled_values_do_not_propagate(spark):
    values = [1, None, None, None, None, 6]
    hourly = create_events_df(
        spark, [(n, "a", "x", n * HOUR, None, value) for n, value in enumerate(values)]
    )
    forward_filled = forward_fill(hourly, {"key": ["rare"]}, "time", "id", 3 * HOUR)
    backward_filled = backward_fill(hourly, "key", ["rare"], "time", "id", 3)
    assert [row.rare for row in forward_filled.orderBy("id").collect()] == [
        1,
        1,
        1,
        1,
        None,
        6,
    ]
    assert [row.rare for row in backward_filled.orderBy("id").collect()] == [
        1,
        None,
        6,
        6,
        6,
        6,
    ]


@pytest.mark.parametrize(
    ("span", "gap"), [(24 * HOUR, HOUR), (2 * HOUR, 0), (HOUR, HOUR)]
)
def test_trailing_totals(spark, span, gap):
    events = make_events(3)
    expected = set()
    for current in (event for event in events if event["key"]):
        window = [
            e
            for e in events
            if e["key"] == current["key"]
            and gap <= current["second"] - e["second"] <= span
        ]
        expected.add(
            (
                current["key"],
                current["second"],
                len(window),
                sum(e["rare"] or 0 for e in window),
            )
        )
    measures = {"events": lit(1), "total": col("rare")}
    totals = trailing_totals(
        create_events_df(spark, events), ["key"], "time", measures, span, gap
    )
    assert sorted(totals.withColumn("time", unix_seconds("time")).collect()) == sorted(
        expected
    )


def test_may_lookback_includes_february_except_in_leap_years(spark):
    days = [
        ("N1", date(year, month, 15)) for year in (2019, 2020) for month in (2, 3, 4, 5)
    ]
    events = spark.createDataFrame(
        days + [("N1", days[-1][1] + timedelta(5))], "key string, day date"
    )
    totals = monthly_totals(
        events, ["key"], "day", {"n": lit(1)}, {"_quarter": 89, "_month": 0}
    )
    actual = {row.day: (row.n_quarter, row.n_month) for row in totals.collect()}
    assert actual[date(2019, 5, 15)] == (4, 1)
    assert actual[date(2020, 5, 15)] == (4, 2)
    assert actual[date(2020, 4, 15)] == (3, 1)


def test_slices_are_balanced_for_skewed_values(spark):
    df = spark.range(20_000).select(exp(col("id") / 100).alias("value"))
    slices = Slices.fit(df, col("value"), 20_000, rows_per_slice=1000)
    sliced = slices.assign(df, col("value"), "slice")
    sizes = [row["count"] for row in sliced.groupBy("slice").count().collect()]
    assert len(sizes) == 20 and max(sizes) < 1600


def test_running_total_treats_null_as_a_key(spark):
    rows = [
        (key, position // 3, position, position + 1)
        for key in ("a", None)
        for position in range(10)
    ]
    counts = spark.createDataFrame(rows, "key string, part int, place int, n long")
    actual = with_running_total(counts, "n", "place", "part", ["key"]).collect()
    assert len(actual) == 20
    assert all(
        (row.before, row.total) == (row.place * (row.place + 1) // 2, 55)
        for row in actual
    )


def test_top_k_with_and_without_keys(spark):
    df = spark.range(20).withColumn("key", col("id") % 2)
    assert Counter(row.key for row in top_k(df, 3, ["id"], ["key"]).collect()) == {
        0: 3,
        1: 3,
    }
    assert top_k(df, 2, [desc("id")]).select("id", "rank").collect() == [
        (19, 1),
        (18, 2),
    ]


def test_moving_average_needs_a_full_window(spark):
    smoothed = with_moving_averages(spark.range(1, 9), ["id"], ["id"], 7).orderBy("id")
    assert [row.id_avg7 for row in smoothed.collect()] == [None] * 6 + [4.0, 5.0]
