"""Tables updated incrementally from a stream of raw flight records.

Records and their duplicates can arrive months late and must still be counted exactly once, so no
watermarks are used. Streaming state is stored in tables instead: each micro-batch reads only the
affected periods and writes only the changed rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct, unix_seconds

from offblock.functions.times import DAY, utc_date
from offblock.operators.rates import count_flags
from offblock.plans.flights import (
    DEPARTURE,
    OUTCOME_FLAGS,
    flight_date,
    with_departure_times,
    with_outcomes,
)
from offblock.sources.upserts import PERIOD_DAYS, UpsertTable
from offblock.streaming.live import LiveTable, cached, deduplicate_batch

_LAST_DEPARTURE = "last_departure_utc"


def labelled_flights(
    raw_flights_df: DataFrame, folder: str, period_days: int = PERIOD_DAYS
) -> LiveTable:
    """Maintain a table of deduplicated flights labelled with their outcomes."""
    table = UpsertTable(
        raw_flights_df.sparkSession, f"{folder}/table", (), flight_date(), period_days
    )
    labelled_df = with_outcomes(raw_flights_df).select(
        "flight_id",
        "fl_date",
        "op_unique_carrier",
        "tail_num",
        "origin_airport_id",
        "dep_delay_new",
        "cancelled",
        "dep_delay_15",
        "label",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch_id, deduplicate_batch(batch, table, ["flight_id", "fl_date"])
        )

    return LiveTable.updating(labelled_df, folder, process_batch, table.read)


def daily_outcomes(
    raw_flights_df: DataFrame, folder: str, period_days: int = PERIOD_DAYS
) -> LiveTable:
    """Count flights, delays and cancellations per origin and local date, including late-arriving records."""
    spark = raw_flights_df.sparkSession
    group_keys = ["origin_airport_id", "flight_date"]
    dedup_keys = ["flight_id", "flight_date"]
    counts_table = UpsertTable(
        spark, f"{folder}/table", group_keys, col("flight_date"), period_days
    )
    seen_table = UpsertTable(
        spark, f"{folder}/counted", (), col("flight_date"), period_days
    )
    flights = (
        with_outcomes(raw_flights_df)
        .withColumn("flight_date", flight_date())
        .where(col("flight_date").isNotNull())
        .select("flight_id", *group_keys, *OUTCOME_FLAGS.values())
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("flights", *OUTCOME_FLAGS)]
        return df.groupBy(*group_keys).agg(*sums)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(deduplicate_batch(batch, seen_table, dedup_keys)) as new_flights_df:
            # Commit the IDs last, so a batch replayed after a failure treats the same flights as new.
            counts_table.merge(
                batch_id,
                count_flags(new_flights_df, group_keys, "flights", OUTCOME_FLAGS),
                sum_counts,
            )
            seen_table.upsert(batch_id, new_flights_df.select(*dedup_keys))

    return LiveTable.updating(flights, folder, process_batch, counts_table.read)


def aircraft_status(
    raw_flights_df: DataFrame, airport_zones_df: DataFrame, folder: str
) -> LiveTable:
    """Track each aircraft's latest departure and its outcome counts for the 24 hours up to it.

    The latest departure time never decreases, so flights more than a day older cannot affect the
    result and are not stored. Each batch reads only the last two dates for the aircraft it contains.
    """
    spark = raw_flights_df.sparkSession
    recent_table = UpsertTable(spark, f"{folder}/recent", (), col("utc_date"))
    status_table = UpsertTable(spark, f"{folder}/table", ["tail_num"])
    flights = (
        with_outcomes(with_departure_times(raw_flights_df, airport_zones_df))
        .select("tail_num", "flight_id", DEPARTURE, *OUTCOME_FLAGS.values())
        .na.drop(subset=["tail_num", DEPARTURE])
        .withColumn("utc_date", utc_date(col(DEPARTURE)))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming_df = _get_latest_departures(
            batch.withColumnRenamed(DEPARTURE, _LAST_DEPARTURE)
        )
        existing_df = status_table.matching(
            incoming_df.select("tail_num"), like=incoming_df
        )
        with cached(
            _get_latest_departures(incoming_df.unionByName(existing_df))
        ) as latest_df:
            last_date = utc_date(col(_LAST_DEPARTURE))
            keys_df = latest_df.select(
                "tail_num", explode(array(last_date - 1, last_date)).alias("utc_date")
            )
            recent_table.upsert(batch_id, _filter_last_24h(batch, latest_df))
            status_table.upsert(
                batch_id,
                _aggregate_aircraft_status(
                    _filter_last_24h(
                        recent_table.matching(keys_df, like=batch), latest_df
                    )
                ),
            )

    return LiveTable.updating(flights, folder, process_batch, status_table.read)


def _get_latest_departures(departures_df: DataFrame) -> DataFrame:
    return departures_df.groupBy("tail_num").agg(
        F.max(_LAST_DEPARTURE).alias(_LAST_DEPARTURE)
    )


def _filter_last_24h(flights: DataFrame, latest_df: DataFrame) -> DataFrame:
    is_within_24h = unix_seconds(DEPARTURE) >= unix_seconds(_LAST_DEPARTURE) - DAY
    return (
        flights.join(latest_df, "tail_num")
        .where(is_within_24h)
        .drop(_LAST_DEPARTURE)
        .distinct()
    )


def _aggregate_aircraft_status(recent_flights_df: DataFrame) -> DataFrame:
    return recent_flights_df.groupBy("tail_num").agg(
        F.max(DEPARTURE).alias(_LAST_DEPARTURE),
        F.max(struct(DEPARTURE, "flight_id"))["flight_id"].alias("last_flight_id"),
        count("*").alias("flights"),
        *[F.sum(column).alias(name) for name, column in OUTCOME_FLAGS.items()],
    )
