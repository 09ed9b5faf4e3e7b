"""Multivariate imputation of each numeric column from the other observed values in the same row."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col, get, when

from offblock.concurrency import map_concurrently
from offblock.functions.numbers import is_finite
from offblock.operators.correlation import correlations
from offblock.operators.statistics import column_statistics
from offblock.session import ship_package

# Pairwise correlations use different subsets of rows, so the matrix may not be positive definite.
# This eigenvalue floor corrects that, and regularises nearly collinear columns like a ridge penalty.
_MIN_EIGENVALUE = 0.01
# Outliers are clipped to this many standard deviations from the mean.
_MAX_DEVIATIONS = 8


@dataclass(frozen=True)
class GaussianImputer:
    """Imputer that models a set of columns as a multivariate normal distribution.

    The distribution implies a linear regression of every column on every subset of the others, so one
    fit covers all missing-value patterns. ``offsets`` correct the residual bias in columns that are
    only reported under certain conditions, such as gusts in strong wind.
    """

    columns: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray
    correlation: np.ndarray
    offsets: np.ndarray | float = 0.0

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "GaussianImputer":
        """Fit on all finite values, using pairwise-complete rows for the correlations."""
        finite_df = df.select(
            *[when(is_finite(col(name)), col(name)).alias(name) for name in columns]
        )
        stat_fns = [column_statistics, correlations]
        stats, pairs = map_concurrently(
            df.sparkSession, lambda fn: fn(finite_df, columns).collect(), stat_fns
        )
        stats.sort(key=lambda row: columns.index(row.column_name))
        means, stddevs = np.array(
            [(row.mean_value, row.stddev_value) for row in stats], float
        ).T
        corr_matrix = np.eye(len(columns))
        for pair in pairs:
            if pair.correlation is not None:
                corr_matrix[
                    columns.index(pair.column_a), columns.index(pair.column_b)
                ] = pair.correlation
        eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix)
        regularised_corr = (
            eigenvectors * np.maximum(np.abs(eigenvalues), _MIN_EIGENVALUE)
        ) @ eigenvectors.T
        imputer = cls(
            tuple(columns),
            means,
            np.where(np.isfinite(stddevs), stddevs, 0),
            regularised_corr,
        )
        mean_residuals = [
            avg(col(name) - get("_estimates", index))
            for index, name in enumerate(columns)
        ]
        offsets = np.array(
            imputer.transform(finite_df, "_estimates").agg(*mean_residuals).first(),
            float,
        )
        return replace(imputer, offsets=np.nan_to_num(offsets))

    def transform(self, df: DataFrame, name: str = "estimates") -> DataFrame:
        """Add an array of each column's expected value given the row's other observed values.

        An observed value is never used in its own estimate. Columns never observed in training get null.
        """

        def estimate_batch(batch: pa.Array) -> pa.Array:
            values = (
                batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            )
            offsets = np.arange(len(batch) + 1) * values.shape[1]
            estimates = pa.array(self._estimate(values).ravel(), from_pandas=True)
            return pa.ListArray.from_arrays(offsets, estimates)

        ship_package(df.sparkSession)
        input_array = array(*[col(column).cast("double") for column in self.columns])
        return df.withColumn(
            name, arrow_udf(estimate_batch, "array<double>")(input_array)
        )

    def _estimate(self, values: np.ndarray) -> np.ndarray:
        observed = np.isfinite(values) & (self.deviations > 0)
        z_scores = np.divide(
            values - self.means, self.deviations, np.zeros_like(values), where=observed
        )
        z_scores = z_scores.clip(-_MAX_DEVIATIONS, _MAX_DEVIATIONS)
        expected_z = np.zeros_like(values)
        order = np.lexsort(np.packbits(observed, axis=1).T)
        pattern_boundaries = (
            np.flatnonzero((observed[order[1:]] != observed[order[:-1]]).any(axis=1))
            + 1
        )
        for pattern_rows in np.split(order, pattern_boundaries):
            observed_cols = np.flatnonzero(observed[pattern_rows[0]])
            precision = np.linalg.inv(
                self.correlation[np.ix_(observed_cols, observed_cols)]
            )
            weights = precision @ self.correlation[observed_cols]
            # Leave-one-out weights for the observed columns need no additional matrix inversion.
            weights[:, observed_cols] = np.eye(
                len(observed_cols)
            ) - precision / np.diag(precision)
            expected_z[pattern_rows] = (
                z_scores[np.ix_(pattern_rows, observed_cols)] @ weights
            )
        return self.means + self.offsets + self.deviations * expected_z
