"""Approximate nearest neighbor search without an all-pairs comparison.

The space is partitioned into cells of bounded size, like a k-d tree that splits in sparse regions,
and an exact search runs within each cell. Rows near a split are replicated to the other side as
``guest`` rows, so few neighbors are missed. Large groups of identical vectors are also split.
"""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from offblock.functions.chance import deterministic_uniform
from offblock.operators.joins import broadcast_if_small
from offblock.session import ship_package
from offblock.sources.stored import discard, materialize

MAX_CELL_ROWS = 8192
SHARD_ROWS = 100_000
SAMPLE_ROWS = 16_384

# Fractions of a cell's rows: the minimum on each side of a split, and the margin used to score it.
_MIN_SIDE, _MARGIN = 0.03, 0.01
# Each side of a split replicates rows to the other, up to this fraction of the smaller side.
_OVERLAP_FRACTION = 0.15
# Maximum replicas per row; replicas are never copied again. Otherwise copies multiply at every split level.
MAX_OVERLAP_CELLS = 3
_MIN_SAMPLE_PER_CELL = 32
_DISTANCE_BATCH_ROWS = 512


class _Members(NamedTuple):
    """A cell's row indices, replica flags (``guests``) and remaining replication budgets (``loans``)."""

    rows: np.ndarray
    guests: np.ndarray
    loans: np.ndarray

    def only(self, selector: np.ndarray) -> "_Members":
        return _Members(*(values[selector] for values in self))

    def sides(
        self,
        past_overlap_start: np.ndarray,
        is_upper: np.ndarray,
        past_overlap_end: np.ndarray,
    ) -> list["_Members"]:
        """Return the lower and upper sides of a split, each with replicas of the other's overlap rows."""
        copied = past_overlap_start & ~past_overlap_end & (self.loans > 0)
        return [
            _Members(
                self.rows, self.guests | ~mask, np.where(mask, self.loans - copied, 0)
            ).only(mask | copied)
            for mask in (~is_upper, is_upper)
        ]


def partition_into_cells(
    rows: DataFrame,
    id_col: str,
    vector_col: str,
    min_rows: int,
    max_rows: int,
    seed: int,
) -> DataFrame:
    """Assign each row to a ``cell`` of at most ``max_rows`` nearby rows.

    Each row has one primary cell and may be replicated as a ``guest`` to up to ``MAX_OVERLAP_CELLS``
    adjacent cells. Each iteration splits every oversized cell into up to several hundred parts. The
    cell is processed in shards that all receive the same bounded sample, so they compute the same
    splits. No split leaves fewer than ``min_rows``. The result depends on the data and the seed, not
    on input order or partitioning.
    """
    if max_rows < 2 * min_rows:
        raise ValueError(
            f"a cell of more than {max_rows} rows cannot be cut into two of {min_rows}"
        )
    ship_package(rows.sparkSession)
    initial_cols = {
        "cell": lit(0).cast("long"),
        "guest": lit(False),
        "_tag": xxhash64(lit(seed), id_col),
    }
    cells = rows.withColumns(initial_cols | {"_loans": lit(MAX_OVERLAP_CELLS)})
    size = col("_size")
    num_shards = ceil(size / SHARD_ROWS)

    def split_cogroup(shard: pa.Table, sample: pa.Table) -> pa.Table:
        return _split_shard(
            shard, sample.sort_by("_tag"), vector_col, min_rows, max_rows
        )

    max_size, prev_cells = None, None
    for iteration in itertools.count():
        cells = materialize(cells, "cells", compact=True)
        if prev_cells is not None:
            discard(prev_cells)
        prev_cells = cells
        oversized_cells = (
            cells.groupBy("cell")
            .agg(F.count("*").alias("_size"))
            .where(size > max_rows)
        )
        prev_max_size, (num_oversized, max_size) = (
            max_size,
            oversized_cells.agg(F.count("*"), F.max(size)).first(),
        )
        if not num_oversized:
            return cells.drop("_tag", "_loans")
        if max_size == prev_max_size:
            raise ValueError(
                f"{max_size} rows cannot be told apart; {id_col} must be unique"
            )

        sized_df = cells.join(
            broadcast_if_small(oversized_cells, num_oversized), "cell", "left"
        )
        rows_to_split = sized_df.where(size.isNotNull())
        is_sampled = (
            deterministic_uniform(id_col, seed, f"cell sample {iteration}")
            < SAMPLE_ROWS / size
        )
        samples = rows_to_split.where(is_sampled).select(
            col("cell").alias("_sample_cell"),
            explode(sequence(lit(0), num_shards - 1)).alias("_sample_shard"),
            *[col(name).alias(name) for name in (vector_col, "_tag", "_loans")],
        )
        split_df = (
            rows_to_split.withColumn("_shard", pmod("_tag", num_shards))
            .groupBy("cell", "_shard")
            .cogroup(samples.groupBy("_sample_cell", "_sample_shard"))
            .applyInArrow(split_cogroup, cells.withColumn("_part", col("cell")).schema)
            .withColumn("cell", xxhash64("cell", "_part"))
            .drop("_part")
        )
        cells = (
            sized_df.where(size.isNull()).select(*cells.columns).unionByName(split_df)
        )


def find_nearest_neighbors(
    points: np.ndarray, num_queries: int, count: int
) -> np.ndarray:
    """Return the ``count`` nearest neighbors of the first ``num_queries`` points, as sorted row indices."""
    centered = _round_to_float32(points) - _round_to_float32(np.median(points, axis=0))
    half_sq_norms = np.square(centered).sum(axis=1) / 2
    batches = [np.empty((0, count), int)]
    for start in range(0, num_queries, _DISTANCE_BATCH_ROWS):
        # Same ranking as Euclidean distance: the query's norm and the factor of two don't affect the order.
        scores = (
            half_sq_norms
            - centered[start : min(start + _DISTANCE_BATCH_ROWS, num_queries)]
            @ centered.T
        )
        np.fill_diagonal(scores[:, start:], np.inf)
        batches.append(np.sort(np.argpartition(scores, count - 1)[:, :count]))
    return np.concatenate(batches)


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def _split_shard(
    shard: pa.Table, sample: pa.Table, vector_col: str, min_rows: int, max_rows: int
) -> pa.Table:
    """Assign a shard's rows to sub-cells, using splits computed from the cell's sample."""
    rows = shard.drop_columns(["_size", "_shard"])
    if not shard.num_rows:
        return rows.append_column("_part", rows["cell"])
    points = _round_to_float32(as_matrix(shard[vector_col]))
    hashes = shard["_tag"].to_numpy()
    sample_points = _round_to_float32(as_matrix(sample[vector_col]))
    sample_hashes = sample["_tag"].to_numpy()
    sample_fraction = sample.num_rows / shard["_size"][0].as_py()
    # Target two thirds of the limit to allow for sampling error.
    target_size = max(
        sample_fraction * max_rows * 2 / 3, _MIN_SAMPLE_PER_CELL, 2 * min_rows
    )
    max_leaf_size = max_rows if sample_fraction == 1 else target_size

    def is_at_or_above(indices: np.ndarray, axis: int, pivot: int) -> np.ndarray:
        """Return a mask of rows at or above the sampled pivot on ``axis``, breaking ties by hash."""
        offsets = points[indices, axis] - sample_points[pivot, axis]
        return np.where(
            offsets == 0, hashes[indices] >= sample_hashes[pivot], offsets > 0
        )

    leaves = []
    shard_root = _Members(
        np.arange(len(points)), shard["guest"].to_numpy(), shard["_loans"].to_numpy()
    )
    sample_root = _Members(
        np.arange(sample.num_rows),
        np.zeros(sample.num_rows, bool),
        sample["_loans"].to_numpy(),
    )
    stack = [(shard_root, sample_root)]
    while stack:
        members, sampled = stack.pop()
        if len(sampled.rows) <= max_leaf_size:
            leaves.append((*members, np.full(len(members.rows), len(leaves))))
            continue
        axis, split_index = _find_best_split(sample_points[sampled.rows], min_rows)
        sampled = sampled.only(
            np.lexsort((sample_hashes[sampled.rows], sample_points[sampled.rows, axis]))
        )
        overlap = int(
            _OVERLAP_FRACTION * min(split_index, len(sampled.rows) - split_index)
        )
        bounds = (split_index - overlap, split_index, split_index + overlap)
        stack += zip(
            members.sides(
                *[
                    is_at_or_above(members.rows, axis, sampled.rows[bound])
                    for bound in bounds
                ]
            ),
            sampled.sides(*[np.arange(len(sampled.rows)) >= bound for bound in bounds]),
        )
    members, is_replica, replica_budgets, leaf_ids = map(np.concatenate, zip(*leaves))
    result = rows.take(members)
    for name, values in (("guest", is_replica), ("_loans", replica_budgets)):
        result = result.set_column(
            rows.column_names.index(name), name, pa.array(values, rows[name].type)
        )
    return result.append_column("_part", pa.array(leaf_ids))


def _find_best_split(points: np.ndarray, min_rows: int) -> tuple[int, int]:
    """Return the axis and lower-side size of the split that best combines gap width and balance."""
    num_points = len(points)
    sorted_points = np.sort(points, axis=0)
    min_side = max(min_rows, int(num_points * _MIN_SIDE))
    margin = max(1, int(num_points * _MARGIN))
    candidates = np.arange(min_side, num_points - min_side + 1)
    gap = sorted_points[candidates] - sorted_points[candidates - 1]
    spread = sorted_points[candidates + margin - 1] - sorted_points[candidates - margin]
    # For identical points every gap is 0; adding the smallest float lets balance break the tie.
    scores = (gap + spread + np.finfo(float).tiny) * (
        candidates * (num_points - candidates)
    )[:, None]
    best, axis = np.unravel_index(scores.argmax(), scores.shape)
    return axis, candidates[best]


def _round_to_float32(points: np.ndarray) -> np.ndarray:
    """Round to single precision to suppress floating-point noise that could change a split or a tie."""
    return points.astype(np.float32).astype(np.float64)
