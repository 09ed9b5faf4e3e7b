"""Summary statistics, correlations and independence tests for features and delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx

from offblock import domain
from offblock.operators.correlation import correlations, prune_correlated
from offblock.operators.profiling import count_missing_values
from offblock.operators.rates import DIMENSION_KEYS, explode_dimensions
from offblock.operators.statistics import (
    chi_square,
    column_statistics,
    exact_percentiles,
)
from offblock.plans.airports import AIRPORTS, with_airport_type
from offblock.plans.clean import CLEAN
from offblock.plans.flights import (
    FLIGHTS,
    load_departures,
    with_holidays,
    with_outcomes,
    with_tidy_text,
)
from offblock.plans.reports import filter_before_test_year
from offblock.plans.warehouse import Warehouse
from offblock.sources.tables import create_literal_table

PERCENTILES = {"p50": 0.5, "p75": 0.75}
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
REDUNDANT_CORRELATION = 0.7
TESTED_FEATURES = (
    "holiday",
    "holiday_in2dayrange",
    "c19",
    "distance_group",
    "op_unique_carrier",
    "type",
    *domain.prefix_with_sides(["airport_id", "city_name", "state_abr"]),
)

_OUTCOMES = ("dep_delay_new", "cancelled")
_CORRELATED_FEATURES = (
    "distance",
    "elevation_ft",
    *(name for name in domain.READINGS if name != "hourly_altimeter_setting"),
)


def _source_column(side: str, name: str) -> str:
    return f"{side}_{name}" if name in domain.READINGS else name


def _source_columns(names: tuple[str, ...]) -> list[str]:
    return sorted(
        {_source_column(side, name) for side in domain.SIDES for name in names}
    )


def _correlations_by_side(flights: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Compute the full origin and destination correlation matrices in a single pass."""
    pairs = [
        {
            "side": side,
            "name_a": a,
            "name_b": b,
            "column_a": _source_column(side, a),
            "column_b": _source_column(side, b),
        }
        for side in domain.SIDES
        for a in names
        for b in names
    ]
    matrix = create_literal_table(
        flights.sparkSession, pairs, ", ".join(f"{key} string" for key in pairs[0])
    )
    pair_correlations = correlations(flights, _source_columns(names))
    return matrix.join(pair_correlations, ["column_a", "column_b"], "left").select(
        "side",
        col("name_a").alias("column_a"),
        col("name_b").alias("column_b"),
        coalesce("pair_count", lit(0)).alias("pair_count"),
        "correlation",
    )


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation and range for numeric flight and weather columns."""
    columns = ["dep_delay", "dep_delay_new", "distance", "elevation_ft", "year"]
    flights = filter_before_test_year(Warehouse(spark, data_dir).view(CLEAN))
    return column_statistics(
        flights, columns + domain.prefix_with_sides(domain.READINGS)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of outcomes, distance, elevation and each side's weather."""
    flights = filter_before_test_year(Warehouse(spark, data_dir).view(CLEAN))
    return _correlations_by_side(flights, _OUTCOMES + _CORRELATED_FEATURES)


def prune_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the feature with fewer nulls from each highly correlated pair."""
    flights = filter_before_test_year(Warehouse(spark, data_dir).table(CLEAN))
    features = [
        {"side": side, "name": name, "column_name": _source_column(side, name)}
        for side in domain.SIDES
        for name in _CORRELATED_FEATURES
    ]
    null_counts = (
        create_literal_table(
            spark, features, "side string, name string, column_name string"
        )
        .join(
            count_missing_values(
                flights.select(*_source_columns(_CORRELATED_FEATURES))
            ),
            "column_name",
        )
        .select(
            "side",
            col("name").alias("column_name"),
            col("missing_count").alias("null_count"),
        )
    )
    pair_correlations = _correlations_by_side(flights, _CORRELATED_FEATURES)
    return prune_correlated(
        pair_correlations, null_counts, REDUNDANT_CORRELATION, by=["side"]
    )


def chi_square_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square independence test between each categorical feature and the delay flag."""
    flights = with_holidays(
        filter_before_test_year(load_departures(Warehouse(spark, data_dir)))
    )
    results = chi_square(flights, TESTED_FEATURES, "dep_delay_15")
    return results.withColumn("p_value", F.round("p_value", 6))


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of delay minutes by month, carrier, airport type and time block."""
    warehouse = Warehouse(spark, data_dir)
    flights = with_airport_type(warehouse.view(FLIGHTS), warehouse.table(AIRPORTS))
    exploded = explode_dimensions(
        flights.transform(with_outcomes).transform(with_tidy_text),
        ["month", "op_unique_carrier", "type", "dep_time_blk"],
        keep=["dep_delay_new"],
    )
    return exact_percentiles(
        exploded, DIMENSION_KEYS, "dep_delay_new", "flights", PERCENTILES
    )


def delay_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of delay minutes per origin, using bounded memory even for hub airports."""
    estimates = percentile_approx(
        "dep_delay_new", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        with_outcomes(Warehouse(spark, data_dir).view(FLIGHTS))
        .where(col("dep_delay_new").isNotNull())
        .groupBy("origin_airport_id")
        .agg(
            count("*").alias("flights"),
            *[estimates[i].alias(name) for i, name in enumerate(PERCENTILES)],
        )
    )
