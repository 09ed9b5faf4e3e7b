"""Tests for statistics and data profiling, using pandas, NumPy and MLlib as references."""

import numpy as np
import pandas as pd
import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql.functions import col, lit

from offblock import domain
from offblock.operators.correlation import correlations
from offblock.operators.profiling import drop_sparse, estimated_counts
from offblock.operators.statistics import chi_square, exact_percentiles
from offblock.plans import flights, quality, statistics, weather
from offblock.plans.warehouse import Warehouse
from tests.comparison import assert_same_rows


def test_correlations_exclude_nulls_pairwise(spark):
    rng = np.random.default_rng(1)
    trend = np.linspace(0, 50, 30_000)
    pdf = pd.DataFrame(
        {
            "far": 1e9 + trend + rng.normal(size=trend.size),
            "noisy": rng.normal(-trend, 9),
        }
    )
    pdf["constant"] = 0.1
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    pdf["early"] = np.where(trend < 5, trend, np.nan)
    pdf["constant_while_early"] = np.where(trend < 5, 29.92, trend)
    df = spark.createDataFrame(pdf).coalesce(2)

    actual = {
        (row.column_a, row.column_b): row
        for row in correlations(df, list(pdf)).collect()
    }
    expected = (pdf - pdf.median()).corr()
    non_null_mask = pdf.notna().astype(int)
    assert len(actual) == expected.size
    for (a, b), row in actual.items():
        assert row.pair_count == non_null_mask[a] @ non_null_mask[b]
        if "constant" in (a, b) or {a, b} == {"early", "constant_while_early"}:
            assert row.correlation is None
        else:
            assert row.correlation == pytest.approx(expected.loc[a, b], abs=1e-7)


def test_chi_square_matches_mllib_with_empty_cells(spark):
    df = spark.range(400).selectExpr(
        "id % 7 AS a", "int(id / 30) AS b", "int(id % 3 = 0 AND id > 99) AS y"
    )
    vectors = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    expected = (
        ChiSquareTest.test(vectors, "features", "y", flatten=True)
        .orderBy("featureIndex")
        .collect()
    )
    actual = chi_square(df, ["a", "b"], "y").orderBy("feature").collect()
    for row, mllib_row in zip(actual, expected, strict=True):
        assert row[1:] == pytest.approx(
            (mllib_row.statistic, mllib_row.degreesOfFreedom, mllib_row.pValue)
        )


def test_chi_square_with_zero_degrees_of_freedom(spark):
    df = spark.range(9).selectExpr("id AS a", "0 AS y")
    assert chi_square(df, ["a"], "y").collect() == [("a", 0.0, 0, 1.0)]


def test_exact_percentiles_interpolate(spark):
    groups = {"one": [4], None: [0, 10], "ties": [0, 0, 0, 0, 7, 90]}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame(rows, "key string, value int")
    actual = exact_percentiles(
        df, ["key"], "value", "n", {"p50": 0.5, "p75": 0.75}
    ).collect()
    assert set(actual) == {
        (key, len(v), *np.percentile(v, [50, 75])) for key, v in groups.items()
    }


def test_approximate_percentiles_are_within_rank_error(spark, sample_dir):
    delays_df = flights.with_outcomes(
        Warehouse(spark, sample_dir).view(flights.FLIGHTS)
    )
    non_null_pdf = (
        delays_df.select("origin_airport_id", "dep_delay_new").na.drop().toPandas()
    )
    delays_by_airport = dict(
        list(non_null_pdf.groupby("origin_airport_id").dep_delay_new)
    )
    estimates = statistics.delay_percentiles_approx(spark, sample_dir).collect()
    flight_counts = {
        airport: len(values) for airport, values in delays_by_airport.items()
    }
    assert {row.origin_airport_id: row.flights for row in estimates} == flight_counts
    for row in estimates:
        values = delays_by_airport[row.origin_airport_id]
        for name, quantile in statistics.PERCENTILES.items():
            assert (values < row[name]).sum() <= (quantile + 0.01) * row.flights + 1
            assert (values <= row[name]).sum() >= (quantile - 0.01) * row.flights - 1


def test_approximate_distinct_counts_are_accurate_and_ignore_duplicates(spark):
    cardinalities = {
        "few": 3,
        "some": 388,
        "many": 40_000,
        "most": 200_000,
        "all": 500_000,
    }
    df = spark.range(500_000).select(
        *[
            (col("id") % n).cast("string").alias(name)
            for name, n in cardinalities.items()
        ],
        lit(None).cast("string").alias("none"),
    )

    def estimate_cardinalities(input_df):
        return dict(
            estimated_counts(input_df, input_df.columns).drop("value_count").collect()
        )

    assert estimate_cardinalities(df) == pytest.approx(
        cardinalities | {"none": 0}, rel=0.03
    )
    assert estimate_cardinalities(
        df.union(df).repartition(5)
    ) == estimate_cardinalities(df)


def test_drop_sparse_removes_columns_and_preserves_rows(spark):
    df = spark.range(100).selectExpr(
        "id", "if(id < 88, NULL, 1) AS at_limit", "if(id < 87, NULL, 1) AS below"
    )
    result_df, _ = drop_sparse(df, ["at_limit", "below"], quality.MAX_NULL_SHARE)
    assert result_df.columns == ["id", "below"] and result_df.count() == 100


def test_holidays_match_pandas(spark):
    expected = USFederalHolidayCalendar().holidays(
        domain.CALENDAR_START, domain.CALENDAR_END
    )
    actual = flights.build_federal_calendar(spark).where("holiday = 1").collect()
    assert [row.calendar_date for row in actual] == list(expected.date) and len(
        actual
    ) == 72


def test_regrouping_preserves_rows_and_assigns_one_group_per_station(spark, sample_dir):
    reports = Warehouse(spark, sample_dir).raw("weather")
    assert_same_rows(
        weather.assign_station_groups(reports).drop("group_number"), reports
    )
    stations = weather.regroup_weather_by_station(spark, sample_dir).toPandas()
    assert stations.station.is_unique and stations.row_count.sum() == reports.count()
    assert stations.group_number.between(0, 999).all()
    assert stations.group_number.value_counts().max() <= len(stations) / 10
