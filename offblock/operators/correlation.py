"""Pairwise-complete Pearson correlation, and pruning of redundant columns.

MLlib's correlation cannot skip nulls pair by pair, and one ``corr`` aggregate per pair is too
wide for code generation. So each partition reduces its rows to per-pair moments with a few matrix
products, and Spark pools those (Chan, Golub and LeVeque, 1979).
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, sqrt, try_divide, when

from offblock.functions.numbers import is_finite
from offblock.operators.layout import name_at_index
from offblock.session import ship_package


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``correlation`` for each pair of ``column_a`` and ``column_b``.

    A pair uses the rows in which neither value is missing, and is omitted if there are none. The
    coefficient is null if either column is constant over those rows.
    """
    numeric_rows = rows.select(*[col(name).cast("double") for name in columns])
    ship_package(rows.sparkSession)
    moments = numeric_rows.mapInArrow(_partition_moments, _MOMENTS_SCHEMA)
    pair_window = Window.partitionBy("a", "b")
    count = col("count")

    def deviation_from_pooled_mean(mean: str) -> Column:
        return col(mean) - F.sum(count * col(mean)).over(pair_window) / F.sum(
            count
        ).over(pair_window)

    def pool_moment(moment: str, first: str, second: str) -> Column:
        return F.sum(
            col(moment) + count * col(f"drift_{first}") * col(f"drift_{second}")
        )

    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    denominator = sqrt(
        pool_moment("squares_a", "a", "a") * pool_moment("squares_b", "b", "b")
    )
    coefficient = try_divide(pool_moment("products", "a", "b"), denominator)
    clamped = greatest(lit(-1.0), least(lit(1.0), coefficient))
    return (
        moments.withColumns(
            {
                "drift_a": deviation_from_pooled_mean("mean_a"),
                "drift_b": deviation_from_pooled_mean("mean_b"),
            }
        )
        .groupBy("a", "b")
        .agg(
            F.sum(count).cast("long").alias("pair_count"),
            when(both_vary & is_finite(coefficient), clamped).alias("correlation"),
        )
        .select(
            name_at_index("a", columns).alias("column_a"),
            name_at_index("b", columns).alias("column_b"),
            "pair_count",
            "correlation",
        )
    )


def prune_correlated(
    pairs: DataFrame, null_counts: DataFrame, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept`` and ``lost_to`` to a table of ``column_name`` and ``null_count``.

    When the absolute correlation of two columns reaches the threshold, the one with more nulls is
    pruned, or on a tie the one whose name sorts first. ``lost_to`` is the first name, in sort order,
    among the columns preferred over a pruned column.
    """

    def get_null_counts(side: str) -> DataFrame:
        return null_counts.withColumnsRenamed(
            {"column_name": f"column_{side}", "null_count": f"nulls_{side}"}
        )

    null_diff = col("nulls_a") - col("nulls_b")
    pruned_columns = (
        pairs.where(F.abs("correlation") >= threshold)
        .join(get_null_counts("a"), [*by, "column_a"])
        .join(get_null_counts("b"), [*by, "column_b"])
        .where(
            (null_diff > 0) | ((null_diff == 0) & (col("column_a") < col("column_b")))
        )
        .groupBy(*by, col("column_a").alias("column_name"))
        .agg(F.min("column_b").alias("lost_to"))
    )
    return null_counts.join(pruned_columns, [*by, "column_name"], "left").select(
        *by,
        "column_name",
        "null_count",
        col("lost_to").isNull().alias("kept"),
        "lost_to",
    )


class _Moments(NamedTuple):
    """Matrices whose entry [a, b] describes column a over the rows where both a and b are present."""

    count: np.ndarray
    products: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray


_UNIVARIATE_STATS = ("mean", "squares", "low", "high")
_MOMENTS_SCHEMA = "a int, b int, count double, products double, " + ", ".join(
    f"{name}_{side} double" for name in _UNIVARIATE_STATS for side in "ab"
)


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(invalid="ignore", over="ignore"):
        partial_moments = (_batch_moments(batch) for batch in batches if batch.num_rows)
        first = next(partial_moments, None)
        if first is None:
            return
        total = reduce(_merge_moments, chain([first], partial_moments))
    a, b = (indices.astype(np.int32) for indices in np.nonzero(total.count))
    columns = {
        "a": a,
        "b": b,
        "count": total.count[a, b],
        "products": total.products[a, b],
    }
    for name in _UNIVARIATE_STATS:
        matrix = getattr(total, name)
        columns |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
    yield pa.RecordBatch.from_pydict(columns)


def _batch_moments(batch: pa.RecordBatch) -> _Moments:
    values = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    is_valid = ~np.isnan(values)
    # Centring on the median keeps the sums of squares numerically stable despite outliers.
    medians = np.array(
        [
            np.median(v[mask]) if mask.any() else 0.0
            for v, mask in zip(values.T, is_valid.T)
        ]
    )
    centred = np.where(is_valid, values - medians, 0.0)
    present = is_valid.astype(float)
    count = present.T @ present
    sums = centred.T @ present
    divisor = np.maximum(count, 1)
    low = np.empty_like(count)
    high = np.empty_like(count)
    for b, rows_with_b in enumerate(is_valid.T):
        subset = values[rows_with_b]
        low[:, b] = np.fmin.reduce(subset, initial=np.inf)
        high[:, b] = np.fmax.reduce(subset, initial=-np.inf)
    return _Moments(
        count=count,
        products=centred.T @ centred - sums * sums.T / divisor,
        mean=medians[:, None] + sums / divisor,
        squares=np.square(centred).T @ present - np.square(sums) / divisor,
        low=low,
        high=high,
    )


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    count = left.count + right.count
    right_fraction = right.count / np.maximum(count, 1)
    delta = right.mean - left.mean
    weight = left.count * right_fraction
    return _Moments(
        count=count,
        products=left.products + right.products + weight * (delta * delta.T),
        mean=left.mean + right_fraction * delta,
        squares=left.squares + right.squares + weight * np.square(delta),
        low=np.minimum(left.low, right.low),
        high=np.maximum(left.high, right.high),
    )
