"""Ranks and running totals that avoid processing a whole group in one task.

Ordered computations run in two phases: in parallel within range buckets (slices) of the sort key,
and then across one summary row per slice.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from offblock.operators.joins import join_null_safe

ROWS_PER_SLICE = 250_000
# Small tables are sliced too, so that the query plan is the same at every size.
MIN_SLICES = 8
_SAMPLE_PER_SLICE = 100


@dataclass(frozen=True)
class Slices:
    """Contiguous numeric ranges with approximately equal row counts.

    Boundaries are estimated from a sample and then fixed, so they are stable across task retries.
    They only affect how work is distributed, never the results.
    """

    cuts: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        sort_key: Column,
        row_count: int,
        rows_per_slice: int = ROWS_PER_SLICE,
    ) -> "Slices":
        num_slices = max(math.ceil(row_count / rows_per_slice), MIN_SLICES)
        fraction = min(1.0, num_slices * _SAMPLE_PER_SLICE / max(row_count, 1))
        sample_df = df.select(sort_key.cast("double").alias("position")).sample(
            fraction, seed=0
        )
        quantiles = [i / num_slices for i in range(1, num_slices)]
        boundaries = sample_df.approxQuantile("position", quantiles, 0.1 / num_slices)
        return cls(tuple(sorted(set(filter(math.isfinite, boundaries)))))

    def assign(self, df: DataFrame, sort_key: Column, name: str) -> DataFrame:
        """Add the index of the slice that contains each row's sort key."""
        if not self.cuts:
            return df.withColumn(name, lit(0))
        splits = [-math.inf, *self.cuts, math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_position", outputCol="_bucket"
        )
        bucketed_df = bucketizer.transform(
            df.withColumn("_position", sort_key.cast("double"))
        )
        return bucketed_df.withColumn(name, col("_bucket").cast("int")).drop(
            "_position", "_bucket"
        )

    def spread(self, df: DataFrame, start: Column, end: Column, name: str) -> DataFrame:
        """Explode each row into one row per slice overlapping ``[start, end]``, adding the slice index."""
        bounds_df = self.assign(self.assign(df, start, "_first"), end, "_last")
        return bounds_df.withColumn(name, explode(sequence("_first", "_last"))).drop(
            "_first", "_last"
        )


def with_running_total(
    df: DataFrame,
    count_col: str,
    order_by: str,
    slice_by: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the sum of ``count_col`` over a key's preceding rows, and the key's ``total``.

    Rows are ordered by ``slice_by``, a coarse range such as the day, and then by ``order_by``.
    """
    key_window = Window.partitionBy(*keys)
    offsets = (
        df.groupBy(*keys, slice_by)
        .agg(F.sum(count_col).alias("_size"))
        .select(
            *keys,
            slice_by,
            (F.sum("_size").over(key_window.orderBy(slice_by)) - col("_size")).alias(
                "_offset"
            ),
            F.sum("_size").over(key_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, slice_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_sums = df.withColumn(
        "before", F.sum(count_col).over(running_window) - col(count_col)
    )
    joined_df = join_null_safe(partial_sums, offsets, [*keys, slice_by])
    return joined_df.withColumn("before", col("before") + col("_offset")).drop(
        "_offset"
    )


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    rank_name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked from 1. Tasks apply the limit before the shuffle."""
    candidates = df if keys else df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return candidates.withColumn(rank_name, rank).where(col(rank_name) <= k)


def with_moving_averages(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[str], window_size: int
) -> DataFrame:
    """Add trailing moving averages as ``<column>_avg<window_size>``; null until the window is full.

    The input must already be aggregated to calendar days, because it is sorted in a single task.
    """
    window = Window.orderBy(*order_by).rowsBetween(1 - window_size, Window.currentRow)
    is_full = count("*").over(window) == window_size
    return df.withColumns(
        {
            f"{name}_avg{window_size}": when(is_full, avg(name).over(window))
            for name in columns
        }
    )
