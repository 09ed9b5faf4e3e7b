"""Build the typed feature table used by downstream analyses and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offblock import domain
from offblock.functions.numbers import plain_decimal, whole_number
from offblock.operators.layout import pack_columns
from offblock.plans.flights import (
    DEPARTURE,
    HOLIDAY_FLAGS,
    with_holidays,
    with_outcomes,
    with_tidy_text,
    with_utc_calendar,
)
from offblock.plans.joined import JOINED
from offblock.plans.warehouse import AuditError, Stage, Warehouse
from offblock.plans.weather import count_sky_layers, parse_readings

WEATHER_COLUMNS = {
    side: domain.prefix_with_sides(domain.WEATHER_FEATURES, [side])
    for side in domain.SIDES
}
_ARRAY_COLUMN_GROUPS = {
    "causes": domain.DELAY_CAUSES,
    **{f"{side}_weather": columns for side, columns in WEATHER_COLUMNS.items()},
    "sky_texts": domain.prefix_with_sides([domain.SKY_CONDITIONS_COLUMN]),
}
_COLUMNS = (
    "flight_id",
    "local_timestamp",
    "timezone",
    DEPARTURE,
    "hour_utc",
    "label",
    "year",
    "quarter",
    "month",
    "day_of_month",
    "day_of_week",
    "dep_time_blk",
    "op_unique_carrier",
    "tail_num",
    "op_carrier_fl_num",
    "dep_delay_15",
    "dep_delay",
    "dep_delay_new",
    "cancelled",
    "origin_airport_id",
    "origin",
    "origin_city_name",
    "origin_state_abr",
    "elevation_ft",
    "type",
    "dest_airport_id",
    "dest",
    "dest_city_name",
    "dest_state_abr",
    "taxi_out",
    "taxi_in",
    "distance",
    "distance_group",
    *HOLIDAY_FLAGS,
    "c19",
    *(name for columns in _ARRAY_COLUMN_GROUPS.values() for name in columns),
)


def clean_flights(joined: DataFrame) -> DataFrame:
    """Cast, label and trim the joined data, and add calendar features and sky-layer counts."""
    typed_columns = {"elevation_ft": whole_number(plain_decimal(col("elevation_ft")))}
    for name in ("taxi_out", "taxi_in", "distance"):
        typed_columns[name] = whole_number(col(name))
    for name in ("op_carrier_fl_num", "origin_airport_id", "dest_airport_id"):
        typed_columns[name] = col(name).cast("string")
    for side in domain.SIDES:
        typed_columns |= parse_readings(f"{side}_") | count_sky_layers(f"{side}_")
    return (
        with_holidays(joined)
        .transform(with_utc_calendar)
        .transform(with_outcomes)
        .withColumns(typed_columns)
        .select(*_COLUMNS)
        .transform(with_tidy_text)
    )


def _audit_row_count(stored: DataFrame, joined: DataFrame) -> dict[str, int]:
    input_count = joined.count()
    output_count = stored.count()
    if input_count != output_count:
        raise AuditError(f"cleaning turned {input_count} rows into {output_count}")
    return {"joined_rows": input_count}


CLEAN = Stage("clean", clean_flights, (JOINED,), _audit_row_count, clustered=True)


def packed_features(features: DataFrame) -> DataFrame:
    """Pack the delay cause, weather and sky condition columns into arrays for job output.

    Stored tables keep a flat schema to allow column pruning.
    """
    return pack_columns(features, _ARRAY_COLUMN_GROUPS)


def build_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed feature table with labels, holidays, pandemic phase and sky-layer counts."""
    return packed_features(Warehouse(spark, data_dir).rebuild(CLEAN))
