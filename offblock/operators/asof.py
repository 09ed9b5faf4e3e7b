"""As-of lookup of the latest observation, without a range join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    last,
    sequence,
    struct,
    unix_seconds,
)

_AGES_PER_BLOCK = 8


def get_observations_asof(
    events: DataFrame,
    observations: DataFrame,
    key: str,
    time: str,
    max_age_seconds: int,
) -> DataFrame:
    """Return the latest observation as of each distinct ``key`` and ``time`` in ``events``.

    ``observations`` must have one row per key and time. ``observed`` holds the matching row, at most
    ``max_age_seconds`` old; unmatched events are dropped. Each key's timeline is partitioned into
    fixed-length blocks that also receive the observations just before them, so window size is
    bounded by time even for hot keys.
    """
    epoch_seconds = unix_seconds(time)
    block_seconds = _AGES_PER_BLOCK * max(max_age_seconds, 1)
    block_id = floor(epoch_seconds / block_seconds)
    block_ids = sequence(
        block_id, floor((epoch_seconds + max_age_seconds) / block_seconds)
    )
    lookup_keys = (
        events.select(key, time).na.drop().distinct().withColumn("_block", block_id)
    )
    candidates = observations.select(
        key, time, struct("*").alias("_row"), explode(block_ids).alias("_block")
    )
    running_window = (
        Window.partitionBy(key, "_block")
        .orderBy(time, col("_row").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_max_age = (
        epoch_seconds - unix_seconds(col("observed")[time]) <= max_age_seconds
    )
    return (
        lookup_keys.unionByName(candidates, allowMissingColumns=True)
        .withColumn("observed", last("_row", ignorenulls=True).over(running_window))
        .where(col("_row").isNull() & within_max_age)
        .select(key, time, "observed")
    )
