"""Forward and backward filling of nulls from neighbouring events.

Events are ordered by time, to the second, and then by a unique integer id. A plain window would
sort all events of a hot key in one task. Here the timeline is range-partitioned into slices of equal
row count, splitting a skewed timestamp if needed, and each slice receives copies of the few boundary
rows it needs from other slices. The result is identical to that of the plain window. Events are
shuffled once, by slice, regardless of the number of keys, so the output is clustered by time.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    last,
    lead,
    lit,
    max_by,
    pmod,
    unix_seconds,
    when,
    xxhash64,
)

from offblock.operators.joins import join_null_safe, checked_lookup
from offblock.operators.layout import union_all
from offblock.operators.ordering import ROWS_PER_SLICE, Slices

# A task sorts its whole slice once per key. Wide tables get smaller slices to avoid spilling.
_MAX_SLICE_CELLS = 10_000_000


def forward_fill(
    events: DataFrame,
    columns_by_key: Mapping[str, Sequence[str]],
    time: str,
    row_id: str,
    max_age_seconds: int,
    rows_per_slice: int = ROWS_PER_SLICE,
    source: DataFrame | None = None,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Replace each null with the key's last non-null value, if at most ``max_age_seconds`` old.

    ``columns_by_key`` maps each grouping key to the columns to fill within its groups. Filled values
    are not propagated. Every event must have a timestamp. If ``events`` is expensive to compute,
    ``source`` may provide the same events with at least the columns named here.

    ``lookup`` is left-joined on the columns that it shares with the events, which must include the
    time column. The join runs within the slices, which avoids shuffling the events again.
    """
    rows_per_slice = min(rows_per_slice, _MAX_SLICE_CELLS // len(events.columns))
    timeline = _Timeline(
        events if source is None else source, time, row_id, rows_per_slice
    )
    boundary_rows = [
        timeline.latest_known(key, names, max_age_seconds)
        for key, names in columns_by_key.items()
    ]
    fill_exprs = {}
    for key, columns in columns_by_key.items():
        boundary_first_window = timeline.window(key, asc_nulls_last("_lender"))
        running_window = boundary_first_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        for index, name in enumerate(columns):
            observed_at = when(
                col(name).isNotNull(), coalesce(get("_known_at", index), "_second")
            )
            within_max_age = (
                col("_second") - F.max(observed_at).over(running_window)
                <= max_age_seconds
            )
            fill_exprs[name] = when(
                within_max_age, last(name, ignorenulls=True).over(running_window)
            )
    filled = (
        timeline.by_slice(events, boundary_rows).withColumns(fill_exprs).where("_own")
    )
    return timeline.finish(filled, events.columns, lookup)


def backward_fill(
    events: DataFrame,
    key: str,
    columns: Sequence[str],
    time: str,
    row_id: str,
    rows_ahead: int,
    rows_per_slice: int = ROWS_PER_SLICE,
    source: DataFrame | None = None,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Replace each null with the first non-null value in the key's next ``rows_ahead`` events.

    This reads future data with no time limit, so use it for descriptive analysis and not prediction.
    Filled values are not propagated. Every event must have a timestamp. For ``source`` and
    ``lookup``, see ``forward_fill``.
    """
    rows_per_slice = min(rows_per_slice, _MAX_SLICE_CELLS // len(events.columns))
    timeline = _Timeline(
        events if source is None else source, time, row_id, rows_per_slice
    )
    values = F.struct(*columns)
    lead_exprs = {
        f"_ahead_{offset}": lead("_values", offset).over(timeline.window(key))
        for offset in range(1, rows_ahead + 1)
    }
    fill_exprs = {
        name: coalesce(*[col(struct)[name] for struct in ("_values", *lead_exprs)])
        for name in columns
    }
    boundary_rows = (
        timeline.next_rows(key, columns, rows_ahead)
        .withColumn("_values", values)
        .drop(*columns)
    )
    filled = (
        timeline.by_slice(events.withColumn("_values", values), [boundary_rows])
        .withColumns(lead_exprs)
        .where("_own")
        .withColumns(fill_exprs)
    )
    return timeline.finish(filled, events.columns, lookup)


class _Timeline:
    """Range-partitions ordered events into slices and computes the boundary rows each slice needs."""

    def __init__(self, events: DataFrame, time: str, row_id: str, rows_per_slice: int):
        row_count, min_id, max_id = events.agg(
            F.count("*"), F.min(row_id), F.max(row_id)
        ).first()
        min_id = float(min_id or 0)
        max_id = float(max_id or 0)
        self._second = unix_seconds(time)
        self._row_id = row_id
        # Scale the id to under half a second so a slice boundary can separate simultaneous events.
        self._position = self._second + (col(row_id) - min_id) / (
            2 * (max_id - min_id) + 1
        )
        self._slices = Slices.fit(events, self._position, row_count, rows_per_slice)
        self._events = self._sliced(events)

    def by_slice(
        self, events: DataFrame, boundary_rows: Sequence[DataFrame]
    ) -> DataFrame:
        """Union the events, flagged as ``_own``, with the boundary rows, with one partition per slice."""
        sliced_events = self._sliced(events).withColumn("_own", lit(True))
        return union_all([sliced_events, *boundary_rows]).repartitionById(
            len(self._slices.cuts) + 1, "_slice"
        )

    def finish(
        self, sliced: DataFrame, columns: Sequence[str], lookup: DataFrame | None
    ) -> DataFrame:
        """Select ``columns`` from rows still partitioned by slice, and left-join the optional lookup."""
        if lookup is None:
            return sliced.select(*columns)
        join_keys = [name for name in lookup.columns if name in columns]
        replicated = self._slices.spread(
            lookup, self._second, self._second + 1, "_slice"
        )
        copartitioned = replicated.repartitionById(
            len(self._slices.cuts) + 1, "_slice"
        ).hint("shuffle_hash")
        joined = sliced.select("_slice", *columns).join(
            copartitioned, ["_slice", *join_keys], "left"
        )
        return joined.select(*columns, *lookup.drop(*join_keys).columns)

    def window(self, key: str, *leading_order) -> WindowSpec:
        return Window.partitionBy("_slice", key).orderBy(
            *leading_order, "_second", self._row_id
        )

    def next_rows(self, key: str, columns: Sequence[str], count: int) -> DataFrame:
        """For each key and slice, return the ``count`` events that follow the slice."""
        order = ["_second", self._row_id]
        leading_rows = self._heads(key, count)
        preceding_window = (
            Window.partitionBy(key).orderBy(*order).rowsBetween(-count, -1)
        )
        target_slices = array_remove(
            collect_set("_slice").over(preceding_window), col("_slice")
        )
        return leading_rows.withColumn("_borrowers", target_slices).select(
            key, *order, *columns, explode("_borrowers").alias("_slice")
        )

    def latest_known(self, key: str, columns: Sequence[str], max_age: int) -> DataFrame:
        """For each key and slice, return the last non-null values before it, with times in ``_known_at``.

        Only events still within ``max_age`` at the end of their slice are considered. A slice that
        needs them either has such events itself, or is the one in which they expire.
        """
        sort_key = col("_second").cast("decimal(14)") * expr(f"{2**64}BD") + col(
            self._row_id
        )
        slice_window = Window.partitionBy(key).orderBy("_slice")
        aggregations, values, times = [], [], []
        for name in columns:
            not_null = col(name).isNotNull()
            aggregations.append(max_by(name, when(not_null, col("_order"))).alias(name))
            aggregations.append(
                F.max(when(not_null, col("_second"))).alias(f"_at_{name}")
            )
            values.append(last(name, ignorenulls=True).over(slice_window).alias(name))
            times.append(F.max(f"_at_{name}").over(slice_window))
        target_slices = array_distinct(
            array_compact(array("_expiry", lead("_slice").over(slice_window)))
        )
        return (
            self._slices.assign(self._events, self._position + (max_age + 1), "_expiry")
            .where(col("_expiry") > col("_slice"))
            .withColumn("_order", sort_key)
            .groupBy(key, "_slice")
            .agg(F.max("_expiry").alias("_expiry"), *aggregations)
            .select(
                key,
                "_slice",
                *values,
                array(*times).alias("_known_at"),
                target_slices.alias("_to"),
            )
            .withColumnRenamed("_slice", "_lender")
            .withColumn("_slice", explode("_to"))
            .drop("_to")
        )

    def _heads(self, key: str, count: int) -> DataFrame:
        """Return at least the first ``count`` events of each key and slice, without sorting.

        Events are hashed into ``count`` buckets, and all up to the largest bucket minimum are kept.
        """
        bucket = pmod(xxhash64(self._row_id), lit(count))
        minima = [
            F.min(when(bucket == i, self._position).otherwise(math.inf))
            for i in range(count)
        ]
        bounds = self._events.groupBy(key, "_slice").agg(
            array_max(array(*minima)).alias("_bound")
        )
        bounded = join_null_safe(self._events, checked_lookup(bounds), [key, "_slice"])
        return bounded.where(self._position <= col("_bound"))

    def _sliced(self, events: DataFrame) -> DataFrame:
        return self._slices.assign(
            events.withColumn("_second", self._second), self._position, "_slice"
        )
