"""Joins that preserve every event row exactly once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    timestamp_micros,
    xxhash64,
)

from offblock.sources.stored import StoredTable, allocate_working_folder

# Lookup tables have a few narrow columns, so this many rows take tens of megabytes in memory.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_STORED_BYTES = 32 * 2**20


def broadcast_if_small(
    lookup: DataFrame, rows: int, stored_bytes: int = 0
) -> DataFrame:
    """Add a broadcast hint to a lookup table if its row count and size are within the thresholds.

    Larger tables use a sort-merge join, where adaptive query execution handles skewed keys.
    """
    is_small = rows <= MAX_BROADCAST_ROWS and stored_bytes <= MAX_BROADCAST_STORED_BYTES
    return broadcast(lookup) if is_small else lookup.hint("merge")


def checked_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table to measure its size, and broadcast it only if it is small."""
    table = StoredTable(
        lookup.sparkSession, allocate_working_folder(lookup.sparkSession, "lookup")
    )
    write_result = table.write(lookup)
    return broadcast_if_small(
        table.read(write_result), write_result.rows, write_result.size
    )


def join_lookup(
    events: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Left-join a lookup table that has at most one row per join key.

    ``on`` maps event columns to the lookup's key columns, and ``columns`` maps output column names
    to their source columns in the lookup.
    """
    aliased_lookup = lookup.select(
        *[
            col(lookup_key).alias(f"_{event_key}")
            for event_key, lookup_key in on.items()
        ],
        *[col(lookup_col).alias(name) for name, lookup_col in columns.items()],
    )
    conditions = [col(event_key) == col(f"_{event_key}") for event_key in on]
    return events.join(aliased_lookup, conditions, "left").drop(
        *[f"_{event_key}" for event_key in on]
    )


def join_hourly(
    events: DataFrame,
    observations: DataFrame,
    station: str,
    hour: str,
    id_col: str,
    columns: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Left-join observation columns to events by station and hour.

    ``observations`` has one row per ``station`` and ``hour_utc``. Including the hour in the join key
    spreads hub airports across the cluster. Null hours would all land in one task, so they are
    salted with off-the-hour timestamps that never match. ``within`` lists columns that both tables
    are already partitioned by; they are added to the join key to avoid another shuffle.
    """
    salted_hour = timestamp_micros(pmod(xxhash64(id_col), lit(10**9)) + 1)
    salted_df = events.withColumn("_hour", coalesce(hour, salted_hour))
    on = {station: "station", "_hour": "hour_utc", **dict(zip(within, within))}
    return join_lookup(salted_df, observations, on, columns).drop("_hour")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join two aggregates on their grouping keys using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(left_key).eqNullSafe(col(right_key))
        for left_key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
