"""Ad hoc SQL queries over the raw and derived tables, for analysts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from offblock.plans.airports import AIRPORT_STATIONS, AIRPORT_ZONES
from offblock.plans.clean import CLEAN
from offblock.plans.features import ANALYSIS, MODEL
from offblock.plans.joined import JOINED
from offblock.plans.warehouse import Warehouse
from offblock.plans.weather import WEATHER
from offblock.sources.schemas import RAW_TABLES
from offblock.sources.tables import run_sql

DERIVED_TABLES = {
    stage.name: stage
    for stage in (
        AIRPORT_ZONES,
        AIRPORT_STATIONS,
        WEATHER,
        JOINED,
        CLEAN,
        ANALYSIS,
        MODEL,
    )
}

STATION_TRAFFIC = """
WITH departures AS (
    SELECT DISTINCT flight_id, origin, origin_airport_id FROM flights
), per_origin AS (
    SELECT origin, origin_airport_id, count(*) AS flights FROM departures GROUP BY ALL
)
SELECT station AS station_id, count(DISTINCT origin_airport_id) AS airports, sum(flights) AS flights
FROM per_origin LEFT JOIN airport_stations ON origin = iata_code
GROUP BY station
"""


def run_query(warehouse: Warehouse, statement: str, tables: Sequence[str]) -> DataFrame:
    """Run a SQL query that reads the listed raw or derived tables by name."""
    known = [*RAW_TABLES, *DERIVED_TABLES]
    if unknown := [name for name in tables if name not in known]:
        raise ValueError(
            f"unknown tables {', '.join(unknown)}; choose from {', '.join(known)}"
        )
    dfs = {
        name: (
            warehouse.raw(name)
            if name in RAW_TABLES
            else warehouse.view(DERIVED_TABLES[name])
        )
        for name in tables
    }
    return run_sql(warehouse.spark, statement, dfs)


def sql_over_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the airports and flights served by each weather station using SQL."""
    return run_query(
        Warehouse(spark, data_dir), STATION_TRAFFIC, ["flights", "airport_stations"]
    )
