"""Airport reference data, with time zone and weather station lookups."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offblock import domain
from offblock.functions.text import null_if
from offblock.functions.times import valid_timezone_or_null
from offblock.operators.cleaning import first_per_key
from offblock.operators.geo import lookup_timezones
from offblock.operators.joins import join_lookup
from offblock.plans.warehouse import Stage, Warehouse
from offblock.sources import schemas
from offblock.sources.csv_lines import parse_lines, read_lines
from offblock.sources.tables import create_literal_table

# Placeholder for missing values in the airport reference data.
MISSING_PLACEHOLDER = "nan"
AIRPORT_DETAILS = ("type", "elevation_ft", "scheduled_service")
REJECTED_LINES = "rejected_airport_lines"
_COORDINATE_RENAMES = {"longitude_deg": "longitude", "latitude_deg": "latitude"}

log = logging.getLogger(__name__)


def coded_airports(airports: DataFrame) -> DataFrame:
    """Deduplicate airports by non-null ``iata_code``, keeping the lexicographically smallest id."""
    string_cols = ("iata_code", "gps_code", *AIRPORT_DETAILS, *_COORDINATE_RENAMES)
    iata_df = airports.select(
        "id",
        *[null_if(col(name), MISSING_PLACEHOLDER).alias(name) for name in string_cols],
    ).where(col("iata_code").isNotNull())
    return (
        first_per_key(iata_df, ["iata_code"], ["id"])
        .drop("id")
        .withColumnsRenamed(_COORDINATE_RENAMES)
    )


def located_airports(airports: DataFrame, zones: DataFrame) -> DataFrame:
    """Return airport details and ``timezone`` per IATA code; ``clock_zone`` is null for unknown zones."""
    iata_df = coded_airports(airports)
    return iata_df.join(
        lookup_timezones(iata_df, zones), ["longitude", "latitude"], "left"
    ).select(
        "iata_code",
        *AIRPORT_DETAILS,
        "timezone",
        valid_timezone_or_null(col("timezone")).alias("clock_zone"),
    )


def get_closest_stations(stations: DataFrame) -> DataFrame:
    """Return the closest station for each call sign, breaking ties by smallest station id."""
    distances = stations.select("neighbor_call", "station_id", "distance_to_neighbor")
    return first_per_key(
        distances, ["neighbor_call"], ["distance_to_neighbor", "station_id"]
    )


def served_airports(airports: DataFrame, stations: DataFrame) -> DataFrame:
    """Map each IATA code to its ``call`` sign and closest ``station``.

    Call sign overrides apply even to airports missing from the reference data.
    """
    overrides = create_literal_table(
        airports.sparkSession,
        [
            {"iata_code": code, "call": call_sign}
            for code, call_sign in domain.CALL_SIGN_OVERRIDES.items()
        ],
        "iata_code string, call string",
    )
    call_signs = (
        coded_airports(airports)
        .where(~col("iata_code").isin(*domain.CALL_SIGN_OVERRIDES))
        .select("iata_code", col("gps_code").alias("call"))
        .unionByName(overrides)
    )
    return join_lookup(
        call_signs,
        get_closest_stations(stations),
        {"call": "neighbor_call"},
        {"station": "station_id"},
    )


AIRPORTS = Stage("airports", coded_airports, ("airports",), lookup=True)
AIRPORT_ZONES = Stage(
    "airport_zones", located_airports, ("airports", "zones"), lookup=True
)
AIRPORT_STATIONS = Stage(
    "airport_stations", served_airports, ("airports", "stations"), lookup=True
)


def with_airport_type(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the ``type`` of each flight's origin airport."""
    return join_lookup(flights, airports, {"origin": "iata_code"}, {"type": "type"})


def with_stations(
    flights: DataFrame, airport_stations: DataFrame, sides: Sequence[str] = domain.SIDES
) -> DataFrame:
    """Add the call sign and weather station for each of ``sides`` (origin, destination)."""
    for side in sides:
        columns = {f"{side}_call": "call", f"{side}_station": "station"}
        flights = join_lookup(flights, airport_stations, {side: "iata_code"}, columns)
    return flights


def ingest_airport_csv(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Load airports from CSV with all columns as strings, quarantining malformed lines.

    Reads from ``csv_path`` (a file, directory or glob) if given, otherwise from the ``airport_lines``
    table. Malformed lines are written to the warehouse table ``rejected_airport_lines``.
    """
    warehouse = Warehouse(spark, data_dir)
    lines = read_lines(spark, csv_path) if csv_path else warehouse.raw("airport_lines")
    parsed = parse_lines(lines, schemas.AIRPORTS.names)
    rejects_table = warehouse.stored(REJECTED_LINES)
    log.info(
        "kept %d malformed lines in %s",
        rejects_table.write(parsed.rejects).rows,
        rejects_table.path,
    )
    return parsed.records


def rejected_airport_lines(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Ingest the airport CSV and return its malformed lines unchanged, so they can be corrected."""
    ingest_airport_csv(spark, data_dir, csv_path)
    return Warehouse(spark, data_dir).stored(REJECTED_LINES).read()


def assign_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the time zone of every station and airport location from the time zone polygons."""
    warehouse = Warehouse(spark, data_dir)
    stations = warehouse.raw("weather").select(*_COORDINATE_RENAMES.values())
    airports = (
        warehouse.raw("airports")
        .select(*_COORDINATE_RENAMES)
        .withColumnsRenamed(_COORDINATE_RENAMES)
    )
    return lookup_timezones(stations.unionByName(airports), warehouse.raw("zones"))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest weather station for every call sign."""
    return get_closest_stations(Warehouse(spark, data_dir).raw("stations"))
