"""Windowed totals over an entity's history.

Events are pre-aggregated per entity and timestamp, or per entity and day. The windows then run over
those aggregates, so their size is bounded by the time range even for hot keys. Events with a null
key are dropped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    trunc,
    unix_date,
    unix_seconds,
)

_SPANS_PER_BLOCK = 4


def trailing_totals(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Mapping[str, Column],
    span_seconds: int,
    gap_seconds: int,
) -> DataFrame:
    """Sum each measure from ``span_seconds`` to ``gap_seconds`` before each timestamp, per key.

    Both bounds are inclusive. A positive gap keeps an event's own outcome from leaking into its
    history. Each timeline is partitioned into blocks that also receive the last span of the previous
    block, and a total is the difference of two running sums, so the cost is linear for any span.
    """
    if not 0 <= gap_seconds <= span_seconds or span_seconds == 0:
        raise ValueError("the span must be positive and the gap between 0 and the span")
    epoch_seconds = unix_seconds(time)
    block_seconds = _SPANS_PER_BLOCK * span_seconds
    block_id = floor(epoch_seconds / block_seconds)
    block_ids = sequence(
        block_id, floor((epoch_seconds + span_seconds) / block_seconds)
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_second")

    def running_sum(name: str, lag_seconds: int) -> Column:
        running_window = block_window.rangeBetween(
            Window.unboundedPreceding, -lag_seconds
        )
        return coalesce(F.sum(name).over(running_window), lit(0))

    totals = {
        name: running_sum(name, gap_seconds) - running_sum(name, span_seconds + 1)
        for name in measures
    }
    return (
        _sum_by_keys(events, [*keys, time], measures)
        .select("*", epoch_seconds.alias("_second"), explode(block_ids).alias("_block"))
        .withColumns(totals)
        .where(col("_block") == block_id)
        .select(*keys, time, *measures)
    )


def monthly_totals(
    events: DataFrame,
    keys: Sequence[str],
    day: str,
    measures: Mapping[str, Column],
    lookback_days: Mapping[str, int],
) -> DataFrame:
    """Sum each measure over whole calendar months, per key, day and lookback period.

    ``<measure><suffix>`` covers the day's own month, later days included, and the months that
    start at most ``lookback_days[suffix]`` days before that month does.
    """
    month_window = Window.partitionBy(*keys).orderBy("_month")
    totals = [
        F.sum(name)
        .over(month_window.rangeBetween(-days, Window.currentRow))
        .alias(name + suffix)
        for suffix, days in lookback_days.items()
        for name in measures
    ]
    return (
        _sum_by_keys(events, [*keys, day], measures)
        .withColumn("_month", unix_date(trunc(day, "month")))
        .select(*keys, day, *totals)
    )


def _sum_by_keys(
    events: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    sums = [F.sum(value).alias(name) for name, value in measures.items()]
    return events.na.drop(subset=list(keys)).groupBy(*keys).agg(*sums)
