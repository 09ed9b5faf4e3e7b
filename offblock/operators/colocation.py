"""Co-partitioning of events and hourly observations, so that repeated joins share one shuffle."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    unix_date,
    unix_seconds,
    xxhash64,
)

from offblock.functions.chance import deterministic_uniform
from offblock.functions.times import DAY, HOUR
from offblock.operators.ordering import ROWS_PER_SLICE, Slices

SLICE_COLUMN = "_slice"


def colocate_hourly(
    events: DataFrame,
    observations: DataFrame,
    row_id: str,
    offset_hours: Collection[int],
    fallback_date: Column,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SLICE_COLUMN`` based on ``hour_utc`` to both tables, with one partition per slice.

    A slice contains every observation at any of the given offsets from its events. Slices are
    roughly balanced by the combined row count of both tables, and split a skewed hour if needed.
    Events with a null hour use ``fallback_date``, or are distributed by hash if that is also null.
    """
    epoch_seconds = unix_seconds("hour_utc")
    position = (
        coalesce(epoch_seconds, unix_date(fallback_date) * float(DAY))
        + deterministic_uniform(row_id, 0, "slice") / 2
    )
    positions = events.select(position.alias("at")).union(
        observations.select(epoch_seconds)
    )
    slices = Slices.fit(positions, col("at"), positions.count(), rows_per_slice)
    num_slices = len(slices.cuts) + 1
    hash_slice = pmod(xxhash64(row_id), lit(num_slices)).cast("int")
    sliced_events = slices.assign(events, position, SLICE_COLUMN).withColumn(
        SLICE_COLUMN, coalesce(SLICE_COLUMN, hash_slice)
    )
    start = epoch_seconds - max(offset_hours) * HOUR
    end = epoch_seconds - min(offset_hours) * HOUR + 1
    sliced_observations = slices.spread(
        observations.where(epoch_seconds.isNotNull()), start, end, SLICE_COLUMN
    )
    return sliced_events.repartitionById(
        num_slices, SLICE_COLUMN
    ), sliced_observations.repartitionById(num_slices, SLICE_COLUMN)
