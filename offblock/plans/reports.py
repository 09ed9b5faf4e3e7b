"""Delay and cancellation reports and chart data, aggregated by carrier, location and time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    dayofmonth,
    dense_rank,
    desc,
    month,
    row_number,
    trim,
    try_divide,
    when,
)

from offblock import domain
from offblock.functions.labels import flag
from offblock.operators.holidays import days_around_holidays, join_calendar
from offblock.operators.ordering import with_moving_averages, top_k
from offblock.operators.rates import (
    DIMENSION_KEYS,
    bin_number,
    explode_dimensions,
    count_flags,
    share_within_group,
)
from offblock.plans.clean import CLEAN
from offblock.plans.flights import (
    FLIGHTS,
    OUTCOME_FLAGS,
    load_departures,
    flight_date,
    with_outcomes,
)
from offblock.plans.warehouse import Warehouse

RANKED_DIMENSIONS = ("origin_airport_id", "origin", "origin_city_name", "type")
RATE_DIMENSIONS = (
    *RANKED_DIMENSIONS,
    "op_unique_carrier",
    "origin_state_abr",
    "distance_group",
)
TOP_GROUPS = 50
OUTLIER_AIRPORTS = 5
SMOOTHING_ROWS = 7
PANDEMIC_YEAR = 2020
# Bin widths in inches and miles.
WEATHER_BIN_WIDTHS = {"precipitation": 0.0625, "visibility": 1.0}


def filter_before_test_year(flights: DataFrame) -> DataFrame:
    """Keep flights before the test year so that exploratory analysis does not leak test data."""
    return flights.where(col("year") < domain.TEST_YEAR)


def _load_exploration_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_before_test_year(load_departures(Warehouse(spark, data_dir)))


def _count_outcomes_by(flights: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    exploded = explode_dimensions(flights, dimensions, keep=OUTCOME_FLAGS.values())
    return count_flags(exploded, DIMENSION_KEYS, "flights", OUTCOME_FLAGS)


def _with_rates(counts: DataFrame) -> DataFrame:
    flight_count = col("flights")
    return counts.withColumns(
        {
            "delay_rate": col("delayed") / flight_count,
            "cancel_rate": col("cancelled") / flight_count,
        }
    )


def _unpivot_outcomes(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    unpivoted = counts.unpivot(
        [*keys, "flights"], list(OUTCOME_FLAGS), "measure", "hits"
    )
    return unpivoted.withColumn("rate", col("hits") / col("flights"))


def outcome_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delay and cancellation rates by airport, type, city, carrier, state and distance."""
    return _with_rates(
        _count_outcomes_by(_load_exploration_flights(spark, data_dir), RATE_DIMENSIONS)
    )


def top_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airports, cities and airport types with the highest delay and cancellation rates."""
    rates = _unpivot_outcomes(
        _count_outcomes_by(
            _load_exploration_flights(spark, data_dir), RANKED_DIMENSIONS
        ),
        DIMENSION_KEYS,
    )
    order_by = [desc("rate"), asc_nulls_last("group_value")]
    return top_k(
        rates, TOP_GROUPS, order_by, ["dimension", "measure"], "rate_rank"
    ).select(
        "dimension", "measure", "rate_rank", "group_value", "flights", "hits", "rate"
    )


def outlier_airport_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the airports with the highest delay and cancellation rates by calendar month."""
    keys = ["origin_airport_id", "month"]
    rates = _unpivot_outcomes(
        count_flags(
            _load_exploration_flights(spark, data_dir), keys, "flights", OUTCOME_FLAGS
        ),
        keys,
    )
    airport_window = Window.partitionBy("measure", "origin_airport_id")
    rank_window = Window.partitionBy("measure").orderBy(
        desc("overall"), col("origin_airport_id").cast("string")
    )
    return (
        rates.withColumn(
            "overall",
            F.sum("hits").over(airport_window) / F.sum("flights").over(airport_window),
        )
        .withColumn("rank", dense_rank().over(rank_window))
        .where(col("rank") <= OUTLIER_AIRPORTS)
        .select("measure", *keys, "flights", "hits", "rate")
    )


def outlier_state_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the state with the highest delay rate by year, carrier and airport."""
    state = "origin_state_abr"
    flags = {"delayed": "dep_delay_15"}
    flights = _load_exploration_flights(spark, data_dir).where(col(state).isNotNull())
    top_state = (
        count_flags(flights, [state], "flights", flags)
        .orderBy(desc(col("delayed") / col("flights")), state)
        .limit(1)
        .select(state)
    )
    state_flights = flights.where(col(state) == top_state.scalar())
    exploded = explode_dimensions(
        state_flights, ["year", "op_unique_carrier", "origin"], [state, "dep_delay_15"]
    )
    return count_flags(exploded, [*DIMENSION_KEYS, state], "flights", flags)


def holiday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delays and cancellations on and around each federal holiday with a non-holiday baseline."""
    date_range = (domain.CALENDAR_START, domain.CALENDAR_END)
    day = col("local_timestamp").cast("date")
    calendar = days_around_holidays(
        spark, *date_range, domain.FEDERAL_HOLIDAYS, domain.HOLIDAY_RADIUS_DAYS
    )
    non_holiday = {"holiday_name": "none", "day_offset": 0}
    flights = join_calendar(
        _load_exploration_flights(spark, data_dir).where(day.between(*date_range)),
        calendar,
        day,
    )
    rates = _with_rates(
        count_flags(
            flights.na.fill(non_holiday), list(non_holiday), "flights", OUTCOME_FLAGS
        )
    )

    def compute_lift(rate_column: str) -> Column:
        baseline = F.max(
            when(col("holiday_name") == non_holiday["holiday_name"], col(rate_column))
        )
        return try_divide(rate_column, baseline.over(Window.partitionBy()))

    return rates.withColumns(
        {
            "delay_lift": compute_lift("delay_rate"),
            "cancel_lift": compute_lift("cancel_rate"),
        }
    )


def daily_outcome_series(
    spark: SparkSession,
    data_dir: str,
    first_year: int = PANDEMIC_YEAR - 1,
    last_year: int = PANDEMIC_YEAR,
) -> DataFrame:
    """Report daily delays and cancellations, by default for the pandemic year and the year before."""
    flights = load_departures(Warehouse(spark, data_dir))
    period_flights = flights.where(col("year").between(first_year, last_year))
    flags = {
        "delayed": "dep_delay_15",
        "not_delayed": 1 - col("dep_delay_15"),
        "cancelled": "cancelled",
    }
    daily_rates = _with_rates(
        count_flags(period_flights, ["utc_date", "c19"], "flights", flags)
    )
    metric_columns = ["delayed", "not_delayed", "delay_rate", "cancel_rate"]
    return with_moving_averages(
        daily_rates, ["utc_date"], metric_columns, SMOOTHING_ROWS
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed and non-delayed flights by day of year across the pre-pandemic years."""
    flights = with_outcomes(Warehouse(spark, data_dir).view(FLIGHTS))
    day_keys = [
        month(flight_date()).alias("month"),
        dayofmonth(flight_date()).alias("day_of_month"),
    ]
    flags = {"delayed": "dep_delay_15", "not_delayed": 1 - col("dep_delay_15")}
    order_by = ["month", "day_of_month"]
    daily_counts = (
        count_flags(
            flights.where(col("year") < PANDEMIC_YEAR), day_keys, "flights", flags
        )
        .where((col("month") != 2) | (col("day_of_month") != 29))
        .select(
            *order_by,
            row_number().over(Window.orderBy(*order_by)).alias("day_number"),
            *flags,
        )
    )
    return with_moving_averages(daily_counts, order_by, list(flags), SMOOTHING_ROWS)


def time_block_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and delayed flights by year and scheduled departure time block."""
    flights = with_outcomes(Warehouse(spark, data_dir).view(FLIGHTS))
    keys = ["year", trim("dep_time_blk").alias("dep_time_blk")]
    delayed_flag = flag(col("dep_delay") >= domain.DELAY_MINUTES)
    return count_flags(flights, keys, "flights", {"delayed": delayed_flag})


def carrier_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's flights, delays and cancellations per local year and month."""
    flights = with_outcomes(Warehouse(spark, data_dir).view(FLIGHTS))
    keys = [trim("op_unique_carrier").alias("op_unique_carrier"), "year", "month"]
    return count_flags(flights, keys, "flights", OUTCOME_FLAGS)


def delay_group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's distribution of flights across the 15-minute delay groups."""
    flights = (
        Warehouse(spark, data_dir)
        .view(FLIGHTS)
        .where(col("dep_delay_group").isNotNull())
    )
    group_counts = count_flags(flights, ["year", "dep_delay_group"], "flights", {})
    return group_counts.withColumn(
        "share", share_within_group("flights", within=["year"])
    )


def delay_weather_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin delayed flights by delay minutes and origin weather, for plotting at any data volume."""
    weather_bins = [
        bin_number(col(f"origin_hourly_{measure}"), width).alias(measure)
        for measure, width in WEATHER_BIN_WIDTHS.items()
    ]
    binned = (
        Warehouse(spark, data_dir)
        .view(CLEAN)
        .where(col("dep_delay_15") == 1)
        .withColumn("delay_bin", bin_number(col("dep_delay"), domain.DELAY_MINUTES))
        .unpivot(["year", "delay_bin"], weather_bins, "measure", "weather_bin")
        .na.drop()
    )
    return count_flags(
        binned, ["year", "measure", "delay_bin", "weather_bin"], "flights", {}
    )


def carrier_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's outcome shares and the mean origin weather an hour before departure."""
    mean_exprs = [
        avg(f"origin_hourly_{name}").alias(f"mean_{name}")
        for name in ("visibility", "precipitation", "wind_speed")
    ]
    keys = ["op_unique_carrier", "label"]
    flights = Warehouse(spark, data_dir).view(CLEAN)
    summary = flights.groupBy(*keys).agg(count("*").alias("flights"), *mean_exprs)
    share = share_within_group("flights", within=["op_unique_carrier"]).alias("share")
    return summary.select(*keys, "flights", share, *summary.columns[-len(mean_exprs) :])
