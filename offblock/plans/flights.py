"""Deduplicate flights and add departure times, outcome labels and calendar features."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, year

from offblock import domain
from offblock.functions.labels import flag, outcome_label, step_function, zero_unless
from offblock.functions.numbers import whole_number
from offblock.functions.times import (
    strict_date,
    to_utc,
    utc_date,
    utc_hour,
    make_local_timestamp,
)
from offblock.operators.cleaning import (
    deduplicate_by_key,
    drop_rare_values,
    deduplicate_stored_table,
    estimate_partition_count,
    fill_missing_with_defaults,
    trim_strings,
)
from offblock.operators.holidays import build_calendar_table, join_calendar
from offblock.operators.joins import join_lookup
from offblock.operators.layout import with_costly_column
from offblock.operators.ordering import top_k
from offblock.plans.airports import (
    AIRPORT_DETAILS,
    AIRPORT_STATIONS,
    AIRPORT_ZONES,
    with_stations,
)
from offblock.plans.warehouse import Stage, Warehouse

DEPARTURE = "scheduled_departure_utc"
TIME_COLUMNS = (
    "timezone",
    "local_timestamp",
    DEPARTURE,
    "hour_utc",
    "origin_hour_utc",
    "dest_hour_utc",
)
HOLIDAY_FLAGS = ("holiday", "holiday_in2dayrange")
# Maps each reported outcome to its 0/1 flag column. A flight can be both delayed and cancelled.
OUTCOME_FLAGS = {"delayed": "dep_delay_15", "cancelled": "cancelled"}
MIN_AIRPORT_FLIGHTS = 5
PREVIEW_ROWS = 50


def unique_flights(records: DataFrame, whole: bool = False) -> DataFrame:
    """Deduplicate by ``flight_id``, drop the unused arrival columns and add the local ``year``.

    Set ``whole`` for stored records whose columns will all be read: it scans the IDs first.
    """
    if whole:
        flights = deduplicate_stored_table(records, ["flight_id"])
    else:
        flights = deduplicate_by_key(
            records, ["flight_id"], estimate_partition_count(records, ["flight_id"])
        )
    return flights.drop("arr_delay", "air_time").withColumn("year", year(flight_date()))


def _audit_table_shape(stored: DataFrame, records: DataFrame) -> dict[str, int]:
    return {
        "raw_rows": records.count(),
        "raw_columns": len(records.columns),
        "columns": len(stored.columns),
    }


FLIGHTS = Stage(
    "flights",
    partial(unique_flights, whole=True),
    ("flights",),
    _audit_table_shape,
    build_view=unique_flights,
)


def flight_date() -> Column:
    """Parse the flight's local date, returning null if it is invalid."""
    return strict_date(col("fl_date"))


def with_departure_times(flights: DataFrame, airport_zones: DataFrame) -> DataFrame:
    """Add origin airport details, local and UTC departure times, and the weather lookup hours."""
    lookup_columns = {
        name: name for name in (*AIRPORT_DETAILS, "timezone", "clock_zone")
    }
    departure = col(DEPARTURE)
    weather_hours = {
        f"{side}_hour_utc": utc_hour(departure, offset)
        for side, offset in domain.WEATHER_OFFSET_HOURS.items()
    }
    return (
        join_lookup(flights, airport_zones, {"origin": "iata_code"}, lookup_columns)
        .withColumn(
            "local_timestamp", make_local_timestamp(flight_date(), col("crs_dep_time"))
        )
        .transform(
            with_costly_column,
            DEPARTURE,
            to_utc(col("local_timestamp"), col("clock_zone")),
        )
        .withColumns({"hour_utc": utc_hour(departure), **weather_hours})
        .drop("clock_zone")
    )


def with_outcomes(flights: DataFrame) -> DataFrame:
    """Cast delays to integer minutes, add ``dep_delay_15`` and ``label``, and normalize delay causes."""
    delay_columns = {
        name: whole_number(col(name)) for name in ("dep_delay", "dep_delay_new")
    }
    is_delayed = flag(delay_columns["dep_delay_new"] >= domain.DELAY_MINUTES)
    is_cancelled = flag(col("cancelled") == 1)
    is_disrupted = col("label") != domain.ON_TIME
    cause_columns = {
        name: zero_unless(is_disrupted, whole_number(col(name)))
        for name in domain.DELAY_CAUSES
    }
    return (
        flights.withColumns(
            {**delay_columns, "cancelled": is_cancelled, "dep_delay_15": is_delayed}
        )
        .withColumn("label", outcome_label(col("dep_delay_15"), col("cancelled")))
        .withColumns(cause_columns)
    )


def with_utc_calendar(flights: DataFrame) -> DataFrame:
    """Add ``utc_date`` and the pandemic phase ``c19``, and overwrite ``year`` with the UTC year."""
    day = col("utc_date")
    return flights.withColumn("utc_date", utc_date(col(DEPARTURE))).withColumns(
        {"year": year(day), "c19": step_function(day, 0, domain.PANDEMIC_PHASES)}
    )


def with_holidays(flights: DataFrame) -> DataFrame:
    """Add holiday flags based on each flight's local date."""
    calendar = build_federal_calendar(flights.sparkSession)
    return join_calendar(flights, calendar, col("local_timestamp").cast("date"))


def with_tidy_text(flights: DataFrame) -> DataFrame:
    """Trim string columns. Tail numbers are left unchanged because they identify aircraft."""
    return trim_strings(flights, skip=["tail_num"])


def build_federal_calendar(spark: SparkSession) -> DataFrame:
    """Build a calendar table with one row per date and US federal holiday flags."""
    return build_calendar_table(
        spark,
        domain.CALENDAR_START,
        domain.CALENDAR_END,
        domain.FEDERAL_HOLIDAYS,
        domain.HOLIDAY_RADIUS_DAYS,
    ).toDF("calendar_date", *HOLIDAY_FLAGS)


def load_flights_with_times(warehouse: Warehouse) -> DataFrame:
    """Load all flights with their departure times and UTC calendar columns."""
    flights = with_departure_times(
        warehouse.view(FLIGHTS), warehouse.table(AIRPORT_ZONES)
    )
    return with_utc_calendar(flights)


def load_departures(warehouse: Warehouse) -> DataFrame:
    """Load flights that have a UTC departure time, with labels and trimmed strings but no weather."""
    flights = load_flights_with_times(warehouse).where(col(DEPARTURE).isNotNull())
    return flights.transform(with_outcomes).transform(with_tidy_text)


def ingest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flights table: deduplicated raw records without the unused arrival columns."""
    return Warehouse(spark, data_dir).rebuild(FLIGHTS)


def departure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's UTC departure time and weather lookup hours."""
    return load_flights_with_times(Warehouse(spark, data_dir)).select(
        "flight_id", *TIME_COLUMNS
    )


def preview_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest departures in local time and UTC to spot-check the time zone conversion."""
    preview_columns = (
        "flight_id",
        "origin",
        "fl_date",
        "crs_dep_time",
        "timezone",
        "local_timestamp",
        DEPARTURE,
    )
    flights = load_flights_with_times(Warehouse(spark, data_dir)).where(
        col(DEPARTURE).isNotNull()
    )
    earliest_flights = top_k(
        flights, PREVIEW_ROWS, [DEPARTURE, "flight_id"], rank_name="row_position"
    )
    return earliest_flights.select("row_position", *preview_columns)


def flight_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call sign and weather station of each flight's origin and destination."""
    warehouse = Warehouse(spark, data_dir)
    flights = with_stations(warehouse.view(FLIGHTS), warehouse.table(AIRPORT_STATIONS))
    return flights.select("flight_id", *domain.prefix_with_sides(["call", "station"]))


def flight_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each flight on time, delayed or cancelled, and zero the delay causes of on-time flights."""
    return with_outcomes(Warehouse(spark, data_dir).view(FLIGHTS)).select(
        "flight_id",
        "dep_delay",
        "dep_delay_new",
        "cancelled",
        "dep_delay_15",
        "label",
        *domain.DELAY_CAUSES,
    )


def flight_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's UTC date and year, pandemic phase and holiday flags."""
    flights = with_holidays(load_flights_with_times(Warehouse(spark, data_dir)))
    return flights.select("flight_id", "utc_date", "year", "c19", *HOLIDAY_FLAGS)


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar date with its holiday flags and scheduled flight count."""
    flights = Warehouse(spark, data_dir).view(FLIGHTS)
    daily_counts = (
        flights.groupBy("fl_date")
        .count()
        .select(flight_date().alias("calendar_date"), "count")
    )
    return (
        build_federal_calendar(spark)
        .join(daily_counts, "calendar_date", "left")
        .select(
            "calendar_date", *HOLIDAY_FLAGS, coalesce("count", lit(0)).alias("flights")
        )
    )


def fill_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing flight values with the default for each column's data type."""
    return fill_missing_with_defaults(
        deduplicate_by_key(Warehouse(spark, data_dir).raw("flights"), ["flight_id"])
    )


def drop_rare_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop flights from origin airports with too few records to estimate reliable rates."""
    flights = (
        Warehouse(spark, data_dir)
        .view(FLIGHTS)
        .select("flight_id", "origin_airport_id")
    )
    return drop_rare_values(
        flights, "origin_airport_id", MIN_AIRPORT_FLIGHTS, "airport_flights"
    )
