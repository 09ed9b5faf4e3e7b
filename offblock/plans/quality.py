"""Data quality reports: missing value profiles, weather coverage and join audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnan,
    lit,
    split,
    try_divide,
    when,
    year,
)

from offblock import domain
from offblock.concurrency import map_concurrently
from offblock.functions.times import extract_year_prefix
from offblock.operators.cleaning import deduplicate_by_key, trim_strings
from offblock.operators.layout import union_with_source
from offblock.operators.profiling import (
    drop_sparse,
    estimated_counts,
    exact_counts,
    count_missing_values,
)
from offblock.plans.airports import MISSING_PLACEHOLDER
from offblock.plans.clean import CLEAN
from offblock.plans.flights import DEPARTURE, FLIGHTS, flight_date
from offblock.plans.joined import JOINED
from offblock.plans.warehouse import Warehouse
from offblock.sources.tables import create_literal_table

MAX_NULL_SHARE = 0.88


def drop_sparse_weather_columns(joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the joined table without its mostly null weather columns, plus a keep/drop report."""
    return drop_sparse(
        joined, domain.prefix_with_sides(domain.REPORT_STRING_COLUMNS), MAX_NULL_SHARE
    )


def raw_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw table's row count, column count and missing values per column."""
    warehouse = Warehouse(spark, data_dir)

    def profile_table(df: DataFrame) -> DataFrame:
        return count_missing_values(df, placeholder=MISSING_PLACEHOLDER).select(
            "column_name",
            "row_count",
            lit(len(df.columns)).alias("column_count"),
            "missing_count",
            try_divide("missing_count", "row_count").alias("missing_share"),
        )

    table_names = ("flights", "weather", "stations", "airports")
    return union_with_source(
        {name: profile_table(warehouse.raw(name)) for name in table_names}, "table_name"
    )


def null_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw flight and weather columns that have missing values in each year."""
    warehouse = Warehouse(spark, data_dir)
    profiles = {
        name: count_missing_values(
            warehouse.raw(name).withColumn(
                "year", extract_year_prefix(col(date_column))
            ),
            by=["year"],
            placeholder=MISSING_PLACEHOLDER,
        )
        for name, date_column in {"flights": "fl_date", "weather": "date"}.items()
    }
    return union_with_source(profiles, "table_name").where(col("missing_count") > 0)


def null_profile_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each weather column's null percentage across the raw, joined and clean tables."""
    warehouse = Warehouse(spark, data_dir)
    raw_columns = [*domain.READINGS, domain.SKY_CONDITIONS_COLUMN]
    columns = domain.prefix_with_sides(raw_columns)
    tables = {
        "raw_pct": warehouse.raw("weather")
        .select(*raw_columns * len(domain.SIDES))
        .toDF(*columns),
        "joined_pct": warehouse.table(JOINED).select(*columns),
        "clean_pct": warehouse.view(CLEAN).select(*columns),
    }
    side, base_name = (split("column_name", "_", 2)[i] for i in (0, 1))
    return (
        union_with_source(
            {stage: count_missing_values(df) for stage, df in tables.items()}, "stage"
        )
        .select(
            side.alias("side"),
            base_name.alias("column_name"),
            "stage",
            try_divide(100 * col("missing_count"), "row_count").alias("percent"),
        )
        .groupBy("side", "column_name")
        .pivot("stage", list(tables))
        .max("percent")
    )


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which joined weather columns ``drop_sparse_weather_columns`` keeps, and why."""
    _, sparsity_report = drop_sparse_weather_columns(
        Warehouse(spark, data_dir).view(JOINED)
    )
    return sparsity_report


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that deduplication and joins did not drop or duplicate flights or airports."""
    warehouse = Warehouse(spark, data_dir)
    joined = warehouse.table(JOINED)
    tables = {
        "raw": warehouse.raw("flights"),
        "deduplicated": warehouse.table(FLIGHTS),
        "joined": joined,
    }
    keys = {"distinct_flights": "flight_id", "distinct_airports": "origin_airport_id"}
    stage_counts = map_concurrently(
        spark, lambda df: exact_counts(df, keys), tables.values()
    )
    raw_counts = stage_counts[0]
    expected = {
        "row_count": raw_counts["distinct_flights"],
        **{name: raw_counts[name] for name in keys},
    }
    rows = [
        {"stage": stage, **actual, "intact": expected.items() <= actual.items()}
        for stage, actual in zip(tables, stage_counts)
    ]
    schema = ", ".join(
        ["stage string", *[f"{name} bigint" for name in raw_counts], "intact boolean"]
    )
    return create_literal_table(spark, rows, schema)


def weather_coverage_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down missing origin weather by airport and reason, to find call signs to override."""
    required = {
        "no_station": "origin_station",
        "no_time": DEPARTURE,
        "no_report": "origin_reading_id",
    }
    missing_reasons = [
        when(col(column).isNull(), reason) for reason, column in required.items()
    ]
    match_status = coalesce(*missing_reasons, lit("with_report"))
    return (
        Warehouse(spark, data_dir)
        .view(JOINED)
        .groupBy("origin_airport_id")
        .agg(
            count("*").alias("flights"),
            *[
                count_if(match_status == status).alias(status)
                for status in (*required, "with_report")
            ],
        )
        .withColumn("coverage", col("with_report") / col("flights"))
    )


def distinct_airport_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct code, city and state combinations for each origin airport ID."""
    airport_columns = (
        "origin_airport_id",
        "origin",
        "origin_city_name",
        "origin_state_abr",
    )
    return trim_strings(
        Warehouse(spark, data_dir).raw("flights").select(*airport_columns)
    ).distinct()


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raw records, aircraft, airports and stations as a cheap sanity check."""
    warehouse = Warehouse(spark, data_dir)
    keys_by_table = {
        "flights": ("flight_id", "tail_num", "origin_airport_id"),
        "weather": ("reading_id", "station"),
    }
    estimates = {
        name: estimated_counts(warehouse.raw(name), keys_by_table[name])
        for name in keys_by_table
    }
    return union_with_source(estimates, "table_name")


def check_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check delay, arrival and cancellation consistency by year, and count cancellations by reason."""
    cancelled = col("cancelled").eqNullSafe(1)
    code = coalesce("cancellation_code", lit(""))
    has_delay, has_arrival = (
        col(name).isNotNull() & ~isnan(name) for name in ("dep_delay", "arr_delay")
    )
    checks = {
        "no_tail_num": col("tail_num").isNull(),
        "flown_without_delay": ~cancelled & ~has_delay,
        "cancelled": cancelled,
        "cancelled_with_delay": cancelled & has_delay,
        "cancelled_with_arrival": cancelled & has_arrival,
        **{
            f"by_{reason}": cancelled & (code == key)
            for key, reason in domain.CANCELLATION_REASONS.items()
        },
        "by_unknown": cancelled & ~code.isin(*domain.CANCELLATION_REASONS),
    }
    flights = deduplicate_by_key(
        Warehouse(spark, data_dir).raw("flights"), ["flight_id"]
    )
    return flights.groupBy(year(flight_date()).alias("year")).agg(
        count("*").alias("flights"),
        *[count_if(check).alias(name) for name, check in checks.items()],
    )
