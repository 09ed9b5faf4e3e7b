"""Join flights to airports, stations and weather, in a single batch or year by year."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from offblock import domain
from offblock.concurrency import map_concurrently
from offblock.functions.times import utc_date
from offblock.operators.colocation import SLICE_COLUMN, colocate_hourly
from offblock.operators.joins import join_hourly
from offblock.operators.layout import (
    pack_columns,
    pack_strings,
    union_all,
    unpack_strings,
)
from offblock.plans.airports import (
    AIRPORT_DETAILS,
    AIRPORT_STATIONS,
    AIRPORT_ZONES,
    with_stations,
)
from offblock.plans.flights import (
    FLIGHTS,
    TIME_COLUMNS,
    flight_date,
    with_departure_times,
)
from offblock.plans.warehouse import AuditError, Stage, Warehouse
from offblock.plans.weather import WEATHER
from offblock.sources.files import allocate_scratch_folder
from offblock.sources.stored import StoredTable

_EXCLUDED_COLUMNS = ("dep_time", "dep_delay_group", "cancellation_code")

# UTC offsets are under a day, and weather is looked up within hours of departure.
_YEAR_MARGIN_DAYS = 2
# Start the next year while the previous one is being written and audited, to keep the cluster busy.
MAX_CONCURRENT_YEARS = 2


def joined_flights(
    flights: DataFrame,
    hourly: DataFrame,
    airport_zones: DataFrame,
    airport_stations: DataFrame,
    whole: bool = False,
) -> DataFrame:
    """Left-join raw origin and destination weather on station and hour, keeping one row per flight.

    Both reports leak future data for a prediction made an hour before departure: the origin's can be
    up to an hour newer, and the destination's is a proxy for a forecast. Set ``whole`` for stored
    inputs whose columns will all be read: it measures their size first and shuffles each only once.
    """

    def add_times_and_stations(df: DataFrame) -> DataFrame:
        return with_stations(with_departure_times(df, airport_zones), airport_stations)

    airport_weather = hourly.join(airport_stations, "station", "left_semi")
    if whole:
        packed_weather = pack_strings(
            airport_weather, "texts", domain.REPORT_STRING_COLUMNS
        )
        offsets = domain.WEATHER_OFFSET_HOURS.values()
        # Times and stations derive from the lookup tables, so add them after the shuffle.
        flights_with_hour = with_departure_times(flights, airport_zones).select(
            *flights.columns, "hour_utc"
        )
        colocated, reports = colocate_hourly(
            flights_with_hour, packed_weather, "flight_id", offsets, flight_date()
        )
        joined = _join_weather_reports(
            add_times_and_stations(colocated.drop("hour_utc")),
            reports,
            ["texts"],
            [SLICE_COLUMN],
        )
        for side in domain.SIDES:
            joined = unpack_strings(
                joined,
                f"{side}_texts",
                domain.prefix_with_sides(domain.REPORT_STRING_COLUMNS, [side]),
            )
    else:
        joined = _join_weather_reports(
            add_times_and_stations(flights),
            airport_weather,
            domain.REPORT_STRING_COLUMNS,
        )
    return joined.select(
        *flights.drop(*_EXCLUDED_COLUMNS).columns,
        *AIRPORT_DETAILS,
        *TIME_COLUMNS,
        *domain.prefix_with_sides(["station"]),
        *domain.prefix_with_sides(["reading_id"]),
        *domain.prefix_with_sides(domain.REPORT_STRING_COLUMNS),
    )


def _join_weather_reports(
    flights: DataFrame,
    hourly: DataFrame,
    report_columns: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    for side in domain.SIDES:
        column_mapping = {
            f"{side}_{name}": name for name in ("reading_id", *report_columns)
        }
        flights = join_hourly(
            flights,
            hourly,
            f"{side}_station",
            f"{side}_hour_utc",
            "flight_id",
            column_mapping,
            within,
        )
    return flights


def _audit_join_counts(stored: DataFrame, flights: DataFrame, *_) -> dict[str, int]:
    def compute_counts(df: DataFrame) -> Row:
        airport_count = count_distinct("origin_airport_id").alias("origin_airports")
        return df.agg(count("*").alias("flights"), airport_count).first()

    input_counts, output_counts = map_concurrently(
        stored.sparkSession, compute_counts, [flights, stored]
    )
    if input_counts != output_counts:
        raise AuditError(
            f"the join turned {input_counts.asDict()} into {output_counts.asDict()}"
        )
    return output_counts.asDict()


JOINED = Stage(
    "joined",
    partial(joined_flights, whole=True),
    (FLIGHTS, WEATHER, AIRPORT_ZONES, AIRPORT_STATIONS),
    _audit_join_counts,
    clustered=True,
    build_view=joined_flights,
)


def packed_joined(joined: DataFrame) -> DataFrame:
    """Pack the delay causes and the origin and destination weather into arrays for job output."""
    reports = {
        f"{side}_weather": domain.prefix_with_sides(
            domain.REPORT_STRING_COLUMNS, [side]
        )
        for side in domain.SIDES
    }
    return pack_columns(joined.drop("year"), {"causes": domain.DELAY_CAUSES, **reports})


def join_years(
    warehouse: Warehouse, folder: str, redo: Collection[int | None] = ()
) -> DataFrame:
    """Join and write each local year of flights to its own folder, then return the union.

    Completed years are skipped unless listed in ``redo``; ``None`` represents flights without
    a valid date. Each year reads only its own weather plus a small overlap with adjacent years.
    """
    spark = warehouse.spark
    flights, hourly, *lookups = map_concurrently(spark, warehouse.table, JOINED.inputs)

    def load_or_build_year(year: int | None) -> DataFrame:
        table = StoredTable(spark, f"{folder}/{year or 'undated'}")
        commit_metadata = None if year in redo else table.receipt()
        if not commit_metadata:
            year_flights = flights.where(col("year").eqNullSafe(year))
            joined = joined_flights(
                year_flights, _filter_weather_for_year(hourly, year), *lookups
            )
            commit_metadata = table.write(
                joined, audit=partial(_audit_join_counts, flights=year_flights)
            )
        return table.read(commit_metadata)

    years = [
        row.year for row in flights.select("year").distinct().sort("year").collect()
    ]
    return union_all(
        map_concurrently(
            spark, load_or_build_year, years or [None], MAX_CONCURRENT_YEARS
        )
    )


def _filter_weather_for_year(hourly: DataFrame, year: int | None) -> DataFrame:
    if year is None:
        return hourly.where(lit(False))
    day = utc_date(col("hour_utc"))
    in_range = (F.year(day + _YEAR_MARGIN_DAYS) >= year) & (
        F.year(day - _YEAR_MARGIN_DAYS) <= year
    )
    return hourly.where(col("year").between(year - 1, year + 1) & in_range)


def build_joined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flights with airport details, UTC times, stations, and origin and destination weather."""
    return packed_joined(Warehouse(spark, data_dir).rebuild(JOINED))


def join_year_by_year(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    redo: Collection[int | None] = (),
) -> DataFrame:
    """Run the weather join separately for each year, and count flights and weather matches per year.

    Pass the ``folder`` of an earlier run to resume it or to rebuild the years listed in ``redo``.
    """
    folder = folder or allocate_scratch_folder(spark, "joined-years")
    return (
        join_years(Warehouse(spark, data_dir), folder, redo)
        .groupBy("year")
        .agg(
            count("*").alias("flights"),
            *[
                count(f"{side}_reading_id").alias(f"with_{side}_weather")
                for side in domain.SIDES
            ],
        )
    )
