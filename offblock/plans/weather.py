"""Weather ingestion: build hourly reports in UTC and parse raw strings into numeric readings."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    substring,
    trim,
    trunc,
)

from offblock import domain
from offblock.functions.numbers import plain_decimal, whole_number, without_flags
from offblock.functions.text import extract_layer_height, count_token, token_flag
from offblock.functions.times import (
    valid_timezone_or_null,
    parse_local_timestamp,
    to_utc,
    utc_date,
    utc_hour,
)
from offblock.operators.addresses import (
    ROW_ADDRESS_COLUMNS,
    with_row_address,
    filter_by_address,
)
from offblock.operators.cleaning import (
    codes_to_null,
    deduplicate_stored_table,
    estimate_partition_count,
    first_per_key,
)
from offblock.operators.geo import lookup_timezones
from offblock.operators.joins import checked_lookup
from offblock.operators.layout import (
    rebalance_by_key,
    pack_strings,
    unpack_strings,
    with_costly_column,
)
from offblock.plans.warehouse import Stage, Warehouse

POSITION_COLUMNS = ("longitude", "latitude")
STATION_HOUR_KEYS = ("station", "hour_utc")
# Deduplication keeps the first report per station and hour in this sort order.
REPORT_ORDER = ("date_utc", "reading_id")
HOURLY_COLUMNS = (
    *STATION_HOUR_KEYS,
    *REPORT_ORDER,
    "year",
    "latitude",
    "longitude",
    "elevation",
    "name",
    "report_type",
    "source",
    *domain.REPORT_STRING_COLUMNS,
)
NUM_STATION_GROUPS = 1000


def filter_us_airport_reports(reports: DataFrame) -> DataFrame:
    """Keep reports from US stations on the airport feed."""
    is_airport_feed = col("source") == domain.AIRPORT_FEED
    return reports.where(is_airport_feed & col("name").rlike(domain.US_STATION_NAME))


def get_timestamped_reports(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Return US airport reports with a resolvable UTC time, adding ``date_utc`` and ``hour_utc``.

    Time zones are looked up once per distinct position, not once per report.
    """
    us_reports = filter_us_airport_reports(reports)
    return with_report_times(
        us_reports,
        checked_lookup(resolve_position_timezones(us_reports, zones).na.drop()),
    )


def resolve_position_timezones(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Look up the ``timezone`` of each distinct position, or null if it has no valid time zone."""
    return lookup_timezones(reports, zones).withColumn(
        "timezone", valid_timezone_or_null(col("timezone"))
    )


def with_report_times(reports: DataFrame, position_timezones: DataFrame) -> DataFrame:
    """Add ``date_utc``, ``hour_utc`` and ``year``, dropping reports with no resolvable UTC time.

    Unlike ``get_timestamped_reports``, this takes precomputed ``resolve_position_timezones`` output.
    """
    utc_timestamp = to_utc(parse_local_timestamp(col("date")), col("timezone"))
    return (
        reports.join(position_timezones, list(POSITION_COLUMNS))
        .transform(with_costly_column, "date_utc", utc_timestamp)
        .where(col("date_utc").isNotNull())
        .withColumns(
            {
                "hour_utc": utc_hour(col("date_utc")),
                "year": substring("date", 1, 4).try_cast("int"),
            }
        )
    )


def hourly_reports(
    reports: DataFrame, zones: DataFrame, whole: bool = False
) -> DataFrame:
    """Return the earliest US airport report per station and UTC hour, with its readings unparsed.

    ``whole`` reduces shuffle size when all columns will be read, but prevents column pruning.
    """
    if whole and (addressed_reports := with_row_address(reports)) is not None:
        timestamped = get_timestamped_reports(addressed_reports, zones)
        earliest = _get_first_report_per_hour(
            timestamped.select(*STATION_HOUR_KEYS, *REPORT_ORDER, *ROW_ADDRESS_COLUMNS),
            reports,
        )
        return filter_by_address(timestamped, earliest).select(*HOURLY_COLUMNS)
    timestamped = get_timestamped_reports(reports, zones).select(*HOURLY_COLUMNS)
    earliest = _get_first_report_per_hour(
        (
            pack_strings(timestamped, "_texts", domain.REPORT_STRING_COLUMNS)
            if whole
            else timestamped
        ),
        reports,
    )
    return (
        unpack_strings(earliest, "_texts", domain.REPORT_STRING_COLUMNS)
        if whole
        else earliest
    ).select(*HOURLY_COLUMNS)


def _get_first_report_per_hour(timestamped: DataFrame, reports: DataFrame) -> DataFrame:
    # Partition by station and month so that repeated values compress well in the shuffle.
    timestamped = timestamped.withColumn(
        "_month", trunc(utc_date(col("hour_utc")), "month")
    )
    if num_partitions := estimate_partition_count(
        reports, ["station", substring("date", 1, 7)]
    ):
        timestamped = timestamped.repartition(num_partitions, "station", "_month")
    return first_per_key(timestamped, [*STATION_HOUR_KEYS, "_month"], REPORT_ORDER)


def _audit_input_counts(
    _stored: DataFrame, reports: DataFrame, _zones: DataFrame
) -> dict[str, int]:
    return {
        "raw_rows": reports.count(),
        "filtered_rows": filter_us_airport_reports(reports).count(),
    }


WEATHER = Stage(
    "hourly_weather",
    partial(hourly_reports, whole=True),
    ("weather", "zones"),
    _audit_input_counts,
    build_view=hourly_reports,
)


def parse_readings(prefix: str = "") -> dict[str, Column]:
    """Return expressions that parse each reading as a number, keyed by column name.

    Values that are not plain numbers become null. Pressure change usually includes a sign or a
    flag, so these are stripped first for that column only.
    """
    readings = {}
    for name, (data_type, _) in domain.READINGS.items():
        raw_value = col(prefix + name)
        parsed = plain_decimal(
            without_flags(raw_value) if name == "hourly_pressure_change" else raw_value
        )
        readings[prefix + name] = whole_number(parsed) if data_type == "int" else parsed
    return readings


def count_sky_layers(prefix: str = "") -> dict[str, Column]:
    """Return expressions that count cloud layers per sky cover code, keyed by column name."""
    sky_conditions = col(prefix + domain.SKY_CONDITIONS_COLUMN)
    return {
        prefix + name: count_token(sky_conditions, code)
        for name, code in domain.SKY_COUNTS.items()
    }


def assign_station_groups(
    reports: DataFrame, num_groups: int = NUM_STATION_GROUPS
) -> DataFrame:
    """Assign each station's reports to a single ``group_number``, keeping all rows and columns."""
    return rebalance_by_key(reports, "station", num_groups)


def _load_deduplicated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_stored_table(
        Warehouse(spark, data_dir).raw("weather"), ["reading_id"]
    )


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the hourly weather table, with one US airport report per station and UTC hour."""
    return Warehouse(spark, data_dir).rebuild(WEATHER)


def typed_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's string readings as numbers, returning null for unparseable values."""
    parsed = _load_deduplicated_reports(spark, data_dir).withColumns(parse_readings())
    return parsed.select("reading_id", "station", *domain.READINGS)


def fill_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing readings with each column's sentinel value."""
    column_exprs = {
        **parse_readings(),
        domain.SKY_CONDITIONS_COLUMN: trim(domain.SKY_CONDITIONS_COLUMN),
    }
    sentinels = {
        **domain.READING_SENTINELS,
        domain.SKY_CONDITIONS_COLUMN: domain.MISSING_TEXT,
    }
    parsed = _load_deduplicated_reports(spark, data_dir).withColumns(column_exprs)
    return parsed.select("reading_id", *column_exprs).na.fill(sentinels)


def missing_codes_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the feed's all-nines missing value codes with null."""
    readings = typed_weather(spark, data_dir).drop("station")
    return codes_to_null(readings, list(domain.READINGS), domain.MISSING_CODES)


def sky_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and flag the cloud layer types in each report's sky conditions."""
    sky_conditions = col(domain.SKY_CONDITIONS_COLUMN)
    flags = {
        name: token_flag(sky_conditions, codes)
        for name, codes in domain.SKY_FLAGS.items()
    }
    layers = count_sky_layers() | flags
    return (
        _load_deduplicated_reports(spark, data_dir)
        .withColumns(layers)
        .select("reading_id", *layers)
    )


def sky_layer_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the height of the first cloud layer of each type from each report's sky conditions."""
    sky_conditions = col(domain.SKY_CONDITIONS_COLUMN)
    layers = [
        struct(
            lit(code).alias("kind"),
            extract_layer_height(sky_conditions, code).alias("height"),
        )
        for code in domain.SKY_COVER_CODES_WITH_HEIGHT
    ]
    return (
        _load_deduplicated_reports(spark, data_dir)
        .where(sky_conditions.isNotNull())
        .select("reading_id", inline(array(*layers)))
        .where(col("height").isNotNull())
    )


def regroup_weather_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket raw reports into a fixed number of groups and list each station's group and row count."""
    regrouped = assign_station_groups(Warehouse(spark, data_dir).raw("weather"))
    return regrouped.groupBy("station", "group_number").agg(
        count("*").alias("row_count")
    )
