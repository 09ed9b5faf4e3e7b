"""Upserts of late-arriving weather reports into the hourly table and the flights joined to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from offblock.functions.times import utc_date
from offblock.operators.cleaning import first_per_key
from offblock.operators.joins import join_hourly
from offblock.plans.airports import AIRPORT_STATIONS, AIRPORT_ZONES, with_stations
from offblock.plans.flights import with_departure_times
from offblock.plans.warehouse import Warehouse
from offblock.plans.weather import (
    HOURLY_COLUMNS,
    POSITION_COLUMNS,
    REPORT_ORDER,
    STATION_HOUR_KEYS,
    resolve_position_timezones,
    get_timestamped_reports,
    filter_us_airport_reports,
    with_report_times,
)
from offblock.sources.files import allocate_scratch_folder
from offblock.sources.stored import interim_tables, materialize
from offblock.sources.upserts import NO_BATCH, PERIOD_DAYS, UpsertTable
from offblock.streaming.live import LiveTable, cached

MATCHED_READINGS = ("hourly_visibility", "hourly_precipitation", "hourly_wind_speed")
_ORIGIN_HOUR_KEYS = ("origin_station", "origin_hour_utc")
_REPORT_METADATA_COLUMNS = ("reading_id", "station", "date", *POSITION_COLUMNS)


def open_hourly_table(
    spark: SparkSession, path: str, period_days: int = PERIOD_DAYS
) -> UpsertTable:
    """Open a table of weather reports keyed by station and hour, clustered by UTC date."""
    return UpsertTable(
        spark, path, STATION_HOUR_KEYS, utc_date(col("hour_utc")), period_days
    )


def flight_weather(
    raw_flights_df: DataFrame,
    reports: DataFrame,
    warehouse: Warehouse,
    folder: str,
    period_days: int = PERIOD_DAYS,
) -> LiveTable:
    """Join each flight to its origin's weather report, regardless of which arrives first.

    A stream-stream outer join requires a watermark and cannot retract a match, so the top-ranked
    report per station-hour is stored in a table instead. Each batch joins its new flights and
    rejoins only the stored flights whose station-hour received a report in that batch.
    """
    spark = raw_flights_df.sparkSession
    zones = warehouse.raw("zones")
    positions_table = UpsertTable(spark, f"{folder}/positions")
    hourly_table = open_hourly_table(spark, f"{folder}/reports", period_days)
    lookup_date = utc_date(col("origin_hour_utc"))
    joined_table = UpsertTable(
        spark, f"{folder}/table", ["flight_id"], lookup_date, period_days
    )
    departures_df = with_departure_times(raw_flights_df, warehouse.table(AIRPORT_ZONES))
    flight_stations_df = with_stations(
        departures_df, warehouse.table(AIRPORT_STATIONS), ["origin"]
    )
    flight_keys_df = flight_stations_df.select("flight_id", *_ORIGIN_HOUR_KEYS)
    airport_reports_df = filter_us_airport_reports(reports).select(
        *_REPORT_METADATA_COLUMNS, *MATCHED_READINGS
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_flight = col("flight_id").isNotNull()
        new_flights_df = batch.where(is_flight).select(*flight_keys_df.columns)
        raw_reports_df = batch.where(~is_flight)
        timestamped_df = with_report_times(
            raw_reports_df,
            _update_position_timezones(
                positions_table, batch_id, raw_reports_df, zones
            ),
        )
        with cached(
            timestamped_df.select(*STATION_HOUR_KEYS, *REPORT_ORDER, *MATCHED_READINGS)
        ) as new_reports_df:
            hourly_table.merge(batch_id, new_reports_df, _deduplicate_hourly_reports)
            report_keys_df = new_reports_df.select(*STATION_HOUR_KEYS)
            affected_flights_df = joined_table.matching(
                report_keys_df.toDF(*_ORIGIN_HOUR_KEYS), like=new_flights_df
            )
            station_hours_df = report_keys_df.union(
                new_flights_df.select(*_ORIGIN_HOUR_KEYS)
            )
            hourly_df = hourly_table.matching(station_hours_df, like=new_reports_df)
            joined_table.upsert(
                batch_id,
                _join_origin_weather(
                    new_flights_df.unionByName(affected_flights_df), hourly_df
                ),
            )

    combined_df = flight_keys_df.unionByName(
        airport_reports_df, allowMissingColumns=True
    )
    return LiveTable.updating(combined_df, folder, process_batch, joined_table.read)


def _update_position_timezones(
    positions_table: UpsertTable, batch: int, reports: DataFrame, zones: DataFrame
) -> DataFrame:
    """Resolve and store time zones for new positions only, then return the full lookup table."""
    new_positions_df = reports.select(*POSITION_COLUMNS).na.drop().distinct()
    is_initialized = positions_table.last_batch() != NO_BATCH
    if is_initialized:
        new_positions_df = new_positions_df.join(
            positions_table.read(), list(POSITION_COLUMNS), "anti"
        )
    if not is_initialized or not new_positions_df.isEmpty():
        positions_table.upsert(
            batch, resolve_position_timezones(new_positions_df, zones)
        )
    return positions_table.read()


def _deduplicate_hourly_reports(reports: DataFrame) -> DataFrame:
    return first_per_key(reports, STATION_HOUR_KEYS, REPORT_ORDER)


def _join_origin_weather(flights: DataFrame, hourly_df: DataFrame) -> DataFrame:
    column_mapping = {
        f"origin_{name}": name for name in ("reading_id", *MATCHED_READINGS)
    }
    return join_hourly(
        flights.distinct(), hourly_df, *_ORIGIN_HOUR_KEYS, "flight_id", column_mapping
    )


def upsert_hourly_reports(
    hourly_table: UpsertTable, batch: int, reports_df: DataFrame
) -> None:
    """Upsert a batch from ``get_timestamped_reports``, keeping the top-ranked report per station-hour.

    ``first_batch`` is the batch that inserted the row, ``last_batch`` is the one that supplied its
    current report, and ``revisions`` counts the later batches that replaced it. Batch IDs must not
    decrease. The latest batch may be replayed, even with extra rows; only reports that are new or
    outrank the stored one are written.
    """
    deduplicated_df = _deduplicate_hourly_reports(reports_df.select(*HOURLY_COLUMNS))
    audit_columns = {
        "first_batch": lit(batch),
        "last_batch": lit(batch),
        "revisions": lit(0),
    }
    incoming_df = deduplicated_df.withColumns(audit_columns)
    existing_df = hourly_table.matching(
        reports_df.select(*STATION_HOUR_KEYS), like=incoming_df
    ).select(
        *STATION_HOUR_KEYS,
        struct(*REPORT_ORDER).alias("_order"),
        col("first_batch").alias("_first_batch"),
        (col("revisions") + (col("last_batch") < batch).cast("int")).alias(
            "_revisions"
        ),
    )
    changes_df = (
        incoming_df.join(existing_df, list(STATION_HOUR_KEYS), "left")
        .where(col("_order").isNull() | (struct(*REPORT_ORDER) < col("_order")))
        .withColumns(
            {name: coalesce(f"_{name}", name) for name in ("first_batch", "revisions")}
        )
    )
    hourly_table.upsert(
        hourly_table.last_batch() + 1,
        changes_df.select(*incoming_df.columns),
        label=batch,
    )


def merge_weather_deliveries(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the hourly table from yearly deliveries, counting revisions caused by late-arriving reports.

    Pass the ``folder`` of a previous run to resume from its last delivery, which is merged again in
    case it has received more rows.
    """
    warehouse = Warehouse(spark, data_dir)
    hourly_table = open_hourly_table(
        spark, folder or allocate_scratch_folder(spark, "hourly-weather")
    )
    reports_df = warehouse.raw("weather").withColumn("delivery", F.year("received_at"))
    pending_df = reports_df.where(col("delivery") >= hourly_table.last_label())
    with interim_tables(spark):
        timestamped_df = get_timestamped_reports(
            pending_df, warehouse.raw("zones")
        ).select(*HOURLY_COLUMNS, "delivery")
        staged_df = materialize(timestamped_df, "deliveries", partition_by=["delivery"])
        years = sorted(
            row.delivery for row in staged_df.select("delivery").distinct().collect()
        )
        # If there are no deliveries, upsert an empty batch to initialize the table's schema.
        for year in years or [hourly_table.last_label()]:
            upsert_hourly_reports(
                hourly_table, year, staged_df.where(col("delivery") == year)
            )
    return hourly_table.read().select(
        *STATION_HOUR_KEYS, *REPORT_ORDER, "first_batch", "revisions"
    )
