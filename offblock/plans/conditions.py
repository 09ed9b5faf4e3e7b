"""Point-in-time weather lookups and missing weather imputation for flights."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    cos,
    explode,
    inline,
    lit,
    sin,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
    zip_with,
)

from offblock import domain
from offblock.functions.numbers import plain_decimal
from offblock.functions.times import DAY, HOUR
from offblock.ml.imputation import GaussianImputer
from offblock.operators.asof import get_observations_asof
from offblock.operators.cleaning import codes_to_null, first_per_key
from offblock.operators.joins import join_lookup, join_hourly
from offblock.plans.airports import AIRPORT_STATIONS, AIRPORTS, with_stations
from offblock.plans.clean import CLEAN
from offblock.plans.features import (
    PREDICTION_LEAD,
    WEATHER_MAX_AGE,
    with_recent_weather,
)
from offblock.plans.flights import DEPARTURE, load_flights_with_times
from offblock.plans.training import filter_training_years
from offblock.plans.warehouse import Warehouse
from offblock.plans.weather import (
    STATION_HOUR_KEYS,
    get_timestamped_reports,
    parse_readings,
)
from offblock.sources.stored import materialize

_YEAR_SECONDS = 365.2425 * DAY
_LOCATION_COLUMNS = ("latitude", "longitude", "elevation_ft")


def weather_at_prediction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's latest origin and destination weather as of an hour before departure.

    ``joined_looks_ahead`` flags flights whose origin report in the joined table is after that cutoff.
    """
    warehouse = Warehouse(spark, data_dir)
    stations = warehouse.table(AIRPORT_STATIONS)
    raw_df = get_timestamped_reports(
        warehouse.raw("weather"), warehouse.raw("zones")
    ).join(stations, "station", "semi")
    readings = array(
        *[value.cast("double") for value in parse_readings().values()]
    ).alias("readings")
    parsed_df = raw_df.select(*STATION_HOUR_KEYS, "date_utc", "reading_id", readings)
    reports = materialize(
        first_per_key(parsed_df, ["station", "date_utc"], ["reading_id"]), "reports"
    )

    predict_at = timestamp_seconds(unix_seconds(DEPARTURE) - PREDICTION_LEAD).alias(
        "predict_at_utc"
    )
    scheduled_df = with_stations(
        load_flights_with_times(warehouse).where(col(DEPARTURE).isNotNull()), stations
    )
    station_columns = domain.prefix_with_sides(["station"])
    scheduled_df = scheduled_df.select(
        "flight_id", predict_at, "origin_hour_utc", *station_columns
    )
    flights = materialize(scheduled_df, "flights")
    lookup_times = flights.select(
        explode(array(*station_columns)), "predict_at_utc"
    ).toDF("station", "date_utc")
    asof_reports = get_observations_asof(
        lookup_times, reports, "station", "date_utc", WEATHER_MAX_AGE
    )
    latest_reports = materialize(asof_reports, "latest-reports")

    hourly = reports.groupBy(*STATION_HOUR_KEYS).agg(
        F.min("date_utc").alias("date_utc")
    )
    column_mapping = {"joined_at": "date_utc"}
    flights = join_hourly(
        flights,
        hourly,
        "origin_station",
        "origin_hour_utc",
        "flight_id",
        column_mapping,
    )
    null_readings = array_repeat(lit(None).cast("double"), len(domain.READINGS))
    columns = []
    for side in domain.SIDES:
        join_keys = {f"{side}_station": "station", "predict_at_utc": "date_utc"}
        flights = join_lookup(flights, latest_reports, join_keys, {side: "observed"})
        report = col(side)
        age_seconds = unix_seconds("predict_at_utc") - unix_seconds(report["date_utc"])
        columns += [
            report["reading_id"].alias(f"{side}_reading_id"),
            age_seconds.cast("int").alias(f"{side}_age_seconds"),
            coalesce(report["readings"], null_readings).alias(f"{side}_readings"),
        ]
    has_lookahead = coalesce(col("joined_at") > col("predict_at_utc"), lit(False))
    return flights.select(
        "flight_id",
        "predict_at_utc",
        *columns,
        has_lookahead.alias("joined_looks_ahead"),
    )


def impute_weather_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute weather still missing after forward fill, using a model fit on the training years.

    Each value is estimated from the airport's other readings, its location, the season and the hour.
    """
    warehouse = Warehouse(spark, data_dir)
    flights = with_recent_weather(
        warehouse.table(CLEAN).where(col(DEPARTURE).isNotNull())
    )
    sides_df = flights.select(
        "flight_id", "year", inline(array(*map(_build_side_struct, domain.SIDES)))
    )
    # Location and time features derive from the airport and timestamp, so add them after materializing.
    sides_df = codes_to_null(
        sides_df, list(domain.READINGS), domain.MISSING_CODES
    ).drop("codes_found")
    sides_df = materialize(sides_df, "weather-by-side", compact=True)
    airports = warehouse.table(AIRPORTS).withColumns(
        {name: plain_decimal(col(name)) for name in _LOCATION_COLUMNS}
    )
    joined = join_lookup(
        sides_df,
        airports,
        {"airport": "iata_code"},
        dict(zip(_LOCATION_COLUMNS, _LOCATION_COLUMNS)),
    )
    covariates = _build_spatiotemporal_features()
    features_df = joined.withColumns(covariates)

    imputer = GaussianImputer.fit(
        filter_training_years(features_df), [*domain.WEATHER_FEATURES, *covariates]
    )
    readings = F.slice("estimates", 1, len(domain.READINGS))
    layer_counts = F.slice(
        "estimates", len(domain.READINGS) + 1, len(domain.SKY_COUNTS)
    )
    rounded_counts = transform(
        layer_counts, lambda count: when(count < 0, 0.0).otherwise(F.round(count))
    )
    known_values = array(
        *[col(name).cast("double") for name in domain.WEATHER_FEATURES]
    )
    return (
        imputer.transform(features_df)
        .withColumn("estimates", concat(readings, rounded_counts))
        .select("flight_id", "side", known_values.alias("known"), "estimates")
        .withColumn(
            "filled",
            zip_with(
                "known", "estimates", lambda value, estimate: coalesce(value, estimate)
            ),
        )
    )


def _build_side_struct(side: str) -> Column:
    """Build a struct of the airport, weather timestamp and weather for the origin or destination."""
    return struct(
        lit(side).alias("side"),
        col(side).alias("airport"),
        (unix_seconds(DEPARTURE) + domain.WEATHER_OFFSET_HOURS[side] * HOUR).alias(
            "second"
        ),
        *[col(f"{side}_{name}").alias(name) for name in domain.WEATHER_FEATURES],
    )


def _build_spatiotemporal_features() -> dict[str, Column]:
    """Return the airport location columns and cyclical encodings of the season and solar hour."""
    features = {name: col(name) for name in _LOCATION_COLUMNS}
    phases = {
        "season": col("second") / _YEAR_SECONDS,
        "hour": col("second") / DAY + features["longitude"] / 360,
    }
    for name, phase in phases.items():
        features |= {
            f"{name}_sine": sin(math.tau * phase),
            f"{name}_cosine": cos(math.tau * phase),
        }
    return features
