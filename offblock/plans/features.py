"""Build the model and analysis tables from aircraft history and imputed weather features.

The model table's features use only past data. The analysis table aggregates whole months and
backfills from later flights, so it leaks each flight's outcome and must not be used for training.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc, try_divide, when

from offblock import domain
from offblock.functions.times import DAY, HOUR, utc_date
from offblock.operators.gaps import backward_fill, forward_fill
from offblock.operators.history import monthly_totals, trailing_totals
from offblock.operators.joins import checked_lookup
from offblock.plans.clean import CLEAN, WEATHER_COLUMNS, packed_features
from offblock.plans.flights import DEPARTURE, load_departures
from offblock.plans.warehouse import AuditError, Stage, Warehouse

AIRCRAFT_KEYS = ("tail_num",)
ROUTE_KEYS = ("origin_airport_id", "dest_airport_id")

# Predictions are made this long before departure, which is also the cutoff for trailing windows.
PREDICTION_LEAD = HOUR
WEATHER_MAX_AGE = 3 * HOUR
WEATHER_ROWS_AHEAD = 3
QUARTER_LOOKBACK_DAYS = 89
UNKNOWN_HISTORY = -1

_ALL_WEATHER_COLUMNS = domain.prefix_with_sides(domain.WEATHER_FEATURES)
_TOTAL_COLUMNS = ("count_flights", "no_delays", "no_cancellation")
_RATE_COLUMNS = ("perc_delays", "perc_cancellation")
_LAST_DAY_PATTERN = "{}_last1d"


def get_history_columns(pattern: str) -> list[str]:
    """Return the five history column names, formatted with a pattern such as '{}_last1d'."""
    return [pattern.format(name) for name in (*_TOTAL_COLUMNS, *_RATE_COLUMNS)]


def with_trailing_history(
    flights: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    window_seconds: int,
    pattern: str,
) -> DataFrame:
    """Add trailing-window aggregates of ``history`` by key, ending at prediction time.

    ``history`` holds the same flights, in whatever form is cheapest to read. Windows use scheduled
    departure times, so a heavily delayed flight may be counted before its outcome was known.
    """
    joined = flights.join(
        _compute_trailing_totals(history, keys, window_seconds, pattern),
        [*keys, DEPARTURE],
        "left",
    )
    return joined.select(*flights.columns, *_build_history_features(pattern))


def with_monthly_history(
    flights: DataFrame, history: DataFrame, lookback_days: Mapping[str, int]
) -> DataFrame:
    """Add aircraft aggregates over whole UTC months for each column suffix and lookback period.

    The totals have only one row per aircraft and month, so the join rarely shuffles the flights.
    """
    month = trunc(utc_date(col(DEPARTURE)), "month")
    totals = monthly_totals(
        history.withColumn("_day", month),
        AIRCRAFT_KEYS,
        "_day",
        _build_measures(),
        lookback_days,
    )
    joined = flights.withColumn("_day", month).join(
        checked_lookup(totals), [*AIRCRAFT_KEYS, "_day"], "left"
    )
    history_columns = [
        column
        for suffix in lookback_days
        for column in _build_history_features("{}" + suffix)
    ]
    return joined.select(*flights.columns, *history_columns)


def _compute_trailing_totals(
    history: DataFrame, keys: Sequence[str], window_seconds: int, pattern: str
) -> DataFrame:
    measures = {
        pattern.format(name): value for name, value in _build_measures().items()
    }
    return trailing_totals(
        history, keys, DEPARTURE, measures, window_seconds, PREDICTION_LEAD
    )


def _build_measures() -> dict[str, Column]:
    return dict(zip(_TOTAL_COLUMNS, (lit(1), col("dep_delay_15"), col("cancelled"))))


def _build_history_features(pattern: str) -> list[Column]:
    """Build the three totals and two rates. Unmatched flights (e.g. no tail number) get a sentinel."""
    flight_count, delay_count, cancellation_count = (
        col(pattern.format(name)) for name in _TOTAL_COLUMNS
    )
    rates = [
        try_divide(count, flight_count) for count in (delay_count, cancellation_count)
    ]
    is_unmatched = flight_count.isNull()
    return [
        when(is_unmatched, UNKNOWN_HISTORY).otherwise(value).alias(name)
        for name, value in zip(
            get_history_columns(pattern),
            (flight_count, delay_count, cancellation_count, *rates),
        )
    ]


def with_recent_weather(
    flights: DataFrame, lookup: DataFrame | None = None
) -> DataFrame:
    """Forward-fill origin and destination weather from earlier flights at the respective airport."""
    columns_by_key = {
        f"{side}_airport_id": names for side, names in WEATHER_COLUMNS.items()
    }
    return forward_fill(
        flights, columns_by_key, DEPARTURE, "flight_id", WEATHER_MAX_AGE, lookup=lookup
    )


def backfill_weather(flights: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Backward-fill origin and destination weather from the next departures at the same origin."""
    return backward_fill(
        flights,
        "origin_airport_id",
        _ALL_WEATHER_COLUMNS,
        DEPARTURE,
        "flight_id",
        WEATHER_ROWS_AHEAD,
        lookup=lookup,
    )


def _filter_scheduled_flights(clean: DataFrame) -> DataFrame:
    return clean.where(col(DEPARTURE).isNotNull()).drop("taxi_out", "taxi_in")


def analysis_rows(clean: DataFrame) -> DataFrame:
    """Add monthly aircraft history, backward-fill weather and fill remaining gaps with sentinels."""
    flights = _filter_scheduled_flights(clean).drop("dep_delay")
    lookback_days = {"_last3m": QUARTER_LOOKBACK_DAYS}
    history = with_monthly_history(
        flights.select("flight_id", DEPARTURE, *AIRCRAFT_KEYS), flights, lookback_days
    )
    features_df = backfill_weather(flights, history.drop(*AIRCRAFT_KEYS))
    return features_df.na.fill({**domain.FLIGHT_SENTINELS, "dep_delay_new": -1})


def model_rows(clean: DataFrame) -> DataFrame:
    """Add 24-hour aircraft history, forward-fill weather and apply sentinels. Null targets stay null."""
    flights = _filter_scheduled_flights(clean)
    filled_df = with_recent_weather(
        flights,
        _compute_trailing_totals(flights, AIRCRAFT_KEYS, DAY, _LAST_DAY_PATTERN),
    )
    features_df = filled_df.select(
        *flights.columns, *_build_history_features(_LAST_DAY_PATTERN)
    )
    rate_sentinels = dict.fromkeys(
        map(_LAST_DAY_PATTERN.format, _RATE_COLUMNS), UNKNOWN_HISTORY
    )
    return features_df.na.fill(
        {**domain.FLIGHT_SENTINELS, **rate_sentinels, "dep_delay": -9999}
    )


def _audit_missing_features(stored: DataFrame, _clean: DataFrame) -> dict[str, int]:
    feature_columns = [*_ALL_WEATHER_COLUMNS, *get_history_columns(_LAST_DAY_PATTERN)]
    incomplete_count = stored.count() - stored.na.drop(subset=feature_columns).count()
    if incomplete_count:
        raise AuditError(
            f"{incomplete_count} flights have a null or NaN weather or history feature"
        )
    return {}


ANALYSIS = Stage("analysis", analysis_rows, (CLEAN,), clustered=True)
MODEL = Stage("model", model_rows, (CLEAN,), _audit_missing_features, clustered=True)


def aircraft_history_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's 24-hour aircraft history, up to an hour before departure."""
    flights = load_departures(Warehouse(spark, data_dir))
    features_df = with_trailing_history(
        flights, flights, AIRCRAFT_KEYS, DAY, _LAST_DAY_PATTERN
    )
    return features_df.select("flight_id", *get_history_columns(_LAST_DAY_PATTERN))


def aircraft_route_history_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's 90-day aircraft and route history."""
    features_df = flights = load_departures(Warehouse(spark, data_dir))
    history_columns = []
    for pattern, keys in {
        "aircraft_{}_last90d": AIRCRAFT_KEYS,
        "route_{}_last90d": ROUTE_KEYS,
    }.items():
        features_df = with_trailing_history(
            features_df, flights, keys, 90 * DAY, pattern
        )
        history_columns += get_history_columns(pattern)
    return features_df.select("flight_id", *history_columns)


def aircraft_history_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's aircraft history over its calendar month and over about three months."""
    flights = load_departures(Warehouse(spark, data_dir))
    features_df = with_monthly_history(
        flights, flights, {"_last3m": QUARTER_LOOKBACK_DAYS, "_month": 0}
    )
    return features_df.select(
        "flight_id", *get_history_columns("{}_last3m"), *get_history_columns("{}_month")
    )


def fill_weather_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing weather with the airport's last value, at most three hours old."""
    flights = _filter_scheduled_flights(Warehouse(spark, data_dir).table(CLEAN))
    return with_recent_weather(flights).select("flight_id", *_ALL_WEATHER_COLUMNS)


def fill_weather_next_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing weather from the next three departures at the same origin."""
    flights = _filter_scheduled_flights(Warehouse(spark, data_dir).table(CLEAN))
    return backfill_weather(flights).select("flight_id", *_ALL_WEATHER_COLUMNS)


def build_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysis table, which leaks future data and must not be used for training."""
    return packed_features(Warehouse(spark, data_dir).rebuild(ANALYSIS))


def build_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model table, with complete features that exclude each flight's own and later outcomes."""
    return packed_features(Warehouse(spark, data_dir).rebuild(MODEL))
