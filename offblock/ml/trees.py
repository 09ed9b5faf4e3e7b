"""Decision trees, random forests and gradient-boosted trees for large sets of sparse vectors.

MLlib caches an int for every feature of every row, once per fit, and scans them all. Here one level
of all trees is a single distributed aggregation over the numeric features and the nonzero binary
features; the statistics for a binary feature's zeros are derived from the node total. Thresholds and
split rules follow MLlib, so single and boosted trees match the ones it would train. Random forests
use their own seeded row and feature sampling.
"""

import math
import threading
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator, Model

from offblock.ml.blocks import (
    Block,
    BlockedSet,
    sum_over_blocks,
    sums_by_cell,
    sums_by_line,
)
from offblock.ml.tree_models import Node, to_mllib_model, find_split_thresholds

SETTINGS = {
    "maxDepth",
    "maxBins",
    "minInfoGain",
    "impurity",
    "seed",
    "numTrees",
    "maxIter",
    "stepSize",
}

# A level whose histograms have more cells than this is aggregated in several passes.
_MAX_PASS_CELLS = 400_000
# Nodes with at least this many rows are aggregated by column, as their cells no longer fit the CPU cache.
_MIN_COLUMNWISE_ROWS = 1_000
_EPSILON = np.finfo(float).eps
# Maps 16 random bits to a row's bootstrap sample count, which is Poisson with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


class _Split(NamedTuple):
    """A node's best split, with node and child statistics, before depth and gain limits are applied."""

    total: np.ndarray
    gain: float = 0.0
    position: int = -1
    column: int | None = None
    cut: int = 0
    sides: tuple[np.ndarray, ...] = ()


def fit_trees(estimator: Estimator, train: BlockedSet, classes: int) -> Model:
    """Fit a tree, forest or boosting estimator. Only params in ``SETTINGS`` may have non-default values."""
    max_bins = estimator.getMaxBins()
    seed = estimator.getSeed()

    def bin_features() -> tuple[dict[int, np.ndarray], RDD]:
        edges = find_split_thresholds(
            train.train, train.numeric.tolist(), estimator.getLabelCol(), max_bins, seed
        )
        return edges, train.cache(partial(_bin_block, thresholds=list(edges.values())))

    thresholds, blocks = train.shared(("bins", max_bins, seed), bin_features)
    settings = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    builder = _TreeBuilder(
        settings,
        classes,
        train.numeric,
        train.binary,
        _max_bin_count(thresholds.values()),
    )
    if estimator.hasParam("stepSize"):
        ensemble = []
        for step in range(max(settings["maxIter"], 1)):
            ensemble.append(
                (
                    *builder.grow(blocks, ensemble, {}),
                    settings["stepSize"] if step else 1.0,
                )
            )
    else:
        lock, split_cache = train.shared(builder.family, lambda: (threading.Lock(), {}))
        with lock:
            ensemble = [(root, 1.0) for root in builder.grow(blocks, [], split_cache)]
    return to_mllib_model(
        train.train.sparkSession, estimator, ensemble, thresholds, train.width, classes
    )


def _max_bin_count(thresholds: Iterable[np.ndarray]) -> int:
    """Return the largest bin count of any column. With sampled thresholds it can exceed ``maxBins``."""
    return 1 + max(map(len, thresholds), default=0)


def _bin_block(block: Block, thresholds: Sequence[np.ndarray]) -> Block:
    """Return the block in column-major order, with each numeric value replaced by its bin index."""
    binned = np.empty(
        block.numbers.shape, np.min_scalar_type(_max_bin_count(thresholds)), order="F"
    )
    for column, edges in enumerate(thresholds):
        binned[:, column] = np.searchsorted(edges, block.numbers[:, column])
    ones = np.asfortranarray(block.ones)
    return block._replace(
        numbers=binned, ones=ones, spans=(ones.min(axis=0), ones.max(axis=0))
    )


def _find_candidate_columns(block: Block, positions: np.ndarray) -> list[np.ndarray]:
    """Return the columns of a binned block's ``ones`` that may contain any of the sorted positions."""
    lower, upper = block.spans
    match_counts = positions.searchsorted(upper, "right") - positions.searchsorted(
        lower
    )
    return [block.ones[:, column] for column in match_counts.nonzero()[0]]


def _route_to_leaves(
    node: Node, block: Block, rows: np.ndarray
) -> Iterator[tuple[Node, np.ndarray]]:
    """Yield each leaf under a node, with the indices of the rows routed to it."""
    if not node.children:
        yield node, rows
        return
    if node.column is None:
        right_mask = np.zeros(len(rows), bool)
        for values in _find_candidate_columns(block, np.array([node.position])):
            right_mask |= values.take(rows) == node.position
    else:
        right_mask = block.numbers[:, node.column].take(rows) > node.cut
    for child, mask in zip(node.children, (~right_mask, right_mask)):
        yield from _route_to_leaves(child, block, rows.compress(mask))


def _to_int_if_exact(terms: np.ndarray) -> np.ndarray:
    """Cast the terms to integers if they are counts whose sums are also exact in floating point."""
    in_range = terms.min(initial=0) >= 0 and terms.sum() * _POISSON_LOOKUP[-1] < 2**53
    return (
        terms.astype(np.int64)
        if in_range and (terms == np.floor(terms)).all()
        else terms
    )


@dataclass(frozen=True)
class _TreeBuilder:
    """Grows trees level by level. Node statistics are class counts, or count, sum and sum of squares."""

    settings: dict
    classes: int
    numeric: np.ndarray
    binary: np.ndarray
    bins: int

    @property
    def _width(self) -> int:
        return len(self.numeric) + len(self.binary)

    @property
    def family(self) -> tuple:
        """The cache key for best splits. Depth, minimum gain and forest size are only stopping criteria."""
        split_params = [
            self.settings[name] for name in ("labelCol", "impurity", "maxBins", "seed")
        ]
        return (*split_params, self.classes, min(self.settings.get("numTrees", 0), 2))

    def grow(
        self,
        blocks: RDD,
        earlier: Sequence[tuple[Node, float]],
        split_cache: dict[tuple[int, int], _Split],
    ) -> list[Node]:
        """Fit new trees to the residuals of the weighted ``earlier`` trees and return their roots.

        ``split_cache`` is keyed by tree and node number. Cached splits are reused and new ones are added.
        """
        roots = [Node(tree, 1) for tree in range(self.settings.get("numTrees", 1))]
        pending = list(roots)
        while True:
            batch, cell_count = {}, 0
            while pending and cell_count < _MAX_PASS_CELLS:
                node = pending.pop()
                if split := split_cache.get((node.tree, node.number)):
                    pending += self._divide(node, split)
                else:
                    batch[node] = self._candidates(node)
                    cell_count += len(self._cells(*batch[node]))
            if not batch:
                return [root.pruned() for root in roots]
            histograms = sum_over_blocks(
                blocks,
                partial(self._measure, roots=roots, asked=batch, earlier=earlier),
            )
            end_offsets = np.cumsum(
                [len(self._cells(*candidates)) for candidates in batch.values()]
            )
            for node, histogram in zip(
                batch, np.split(histograms, end_offsets, axis=1)
            ):
                split_cache[node.tree, node.number] = self._best_split(
                    histogram, *batch[node]
                )
            pending += batch

    def _candidates(self, node: Node) -> tuple[np.ndarray, np.ndarray]:
        """Return the numeric columns and binary feature positions on which a node may split."""
        mask = np.ones(self._width, bool)
        if self.settings.get("numTrees", 1) > 1:
            subset_size = math.ceil(
                math.sqrt(self._width) if self.classes else self._width / 3
            )
            rng = np.random.Generator(self._bits(0, node.tree, node.number))
            mask = rng.permutation(self._width) < subset_size
        return np.flatnonzero(mask[self.numeric]), self.binary[
            mask[self.binary]
        ].astype(np.int32)

    def _bits(self, *stream_key: int) -> np.random.PCG64:
        return np.random.PCG64([self.settings["seed"] % 2**64, *stream_key])

    def _cells(self, columns: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the histogram indices of a node's total, binary features and numeric bins."""
        bin_indices = self._width + 1 + np.arange(len(columns) * self.bins)
        return np.concatenate([[self._width], positions, bin_indices])

    def _measure(
        self,
        block: Block,
        roots: Sequence[Node],
        asked: dict,
        earlier: Sequence[tuple[Node, float]],
    ) -> np.ndarray:
        """Return a block's concatenated histograms for the nodes in ``asked``, each in ``_cells`` order."""
        target = block.targets[self.settings["labelCol"]].astype(float)
        all_rows, histograms = np.arange(len(target)), {}
        if earlier:
            prediction = np.zeros(len(target))
            for root, weight in earlier:
                for leaf, rows in _route_to_leaves(root, block, all_rows):
                    prediction[rows] += weight * leaf.prediction
            target = 2 * (target - prediction)
        one_hot = [target == label for label in range(self.classes)]
        terms = _to_int_if_exact(
            np.array(one_hot or [np.ones(len(target)), target, target * target], float)
        )
        for tree in {node.tree for node in asked}:
            sample_counts = np.ones(len(target), np.uint8)
            if "numTrees" in self.settings:
                bits = (
                    self._bits(1, tree, block.partition)
                    .advance(block.first)
                    .random_raw(len(target))
                )
                sample_counts = _POISSON_LOOKUP.take(bits.astype(np.uint16))
            for leaf, rows in _route_to_leaves(
                roots[tree], block, np.flatnonzero(sample_counts > 0)
            ):
                if leaf in asked:
                    weights = terms.take(rows, axis=1) * sample_counts.take(rows)
                    histograms[leaf] = self._node_sums(
                        block, rows, weights, *asked[leaf]
                    )
        return np.hstack([histograms[node] for node in asked])

    def _node_sums(
        self,
        block: Block,
        rows: np.ndarray,
        weights: np.ndarray,
        columns: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Sum each series of weights over the given rows of a block into a node's ``_cells``."""
        offsets = (
            self._width + 1 + np.arange(len(columns) + 1, dtype=np.int32) * self.bins
        )
        if len(rows) < _MIN_COLUMNWISE_ROWS:
            binned = (
                block.numbers.T.take(rows, axis=1).take(columns, axis=0)
                + offsets[:-1, None]
            )
            sums = sums_by_cell(
                np.vstack([binned, block.ones.T.take(rows, axis=1)]).T,
                weights,
                offsets[-1],
            )
        else:
            column_inputs = [
                (block.numbers[:, column], offset)
                for column, offset in zip(columns, offsets)
            ]
            column_inputs += [
                (values, 0) for values in _find_candidate_columns(block, positions)
            ]
            sums = sums_by_line(column_inputs, rows, weights, offsets[-1])
        sums = sums.take(self._cells(columns, positions), axis=1).astype(float)
        sums[:, 0] = weights.sum(axis=1)
        return sums

    def _best_split(
        self, histogram: np.ndarray, columns: np.ndarray, positions: np.ndarray
    ) -> _Split:
        """Return the split with the highest information gain, or only the total if no gain is positive."""
        total, ones, binned = np.split(histogram, [1, 1 + len(positions)], axis=1)
        cumulative = (
            binned.reshape(len(histogram), len(columns), self.bins)
            .cumsum(axis=2)
            .reshape(binned.shape)
        )
        left = np.hstack([cumulative, total - ones])
        right, total = total - left, total[:, 0].copy()
        sizes = [self._size(side) for side in (left, right)]
        with np.errstate(all="ignore"):
            child_impurity = sizes[0] * self._impurity(left) + sizes[
                1
            ] * self._impurity(right)
            gains = np.where(
                np.minimum(*sizes) > 0,
                self._impurity(total) - child_impurity / self._size(total),
                0,
            )
        if gains.max(initial=0) <= 0:
            return _Split(total)
        best = int(gains.argmax())
        split = _Split(
            total,
            float(gains[best]),
            sides=(left[:, best].copy(), right[:, best].copy()),
        )
        if best >= cumulative.shape[1]:
            return split._replace(position=int(positions[best - cumulative.shape[1]]))
        column = int(columns[best // self.bins])
        return split._replace(
            position=int(self.numeric[column]), column=column, cut=best % self.bins
        )

    def _divide(self, node: Node, split: _Split) -> list[Node]:
        """Split a node if the settings allow it, and return the children that may split further."""
        depth = node.number.bit_length() - 1
        self._describe(node, split.total)
        if (
            not split.sides
            or split.gain < self.settings["minInfoGain"]
            or depth == self.settings["maxDepth"]
        ):
            return []
        node.gain, node.position, node.column, node.cut = (
            split.gain,
            split.position,
            split.column,
            split.cut,
        )
        node.children = (
            Node(node.tree, 2 * node.number),
            Node(node.tree, 2 * node.number + 1),
        )
        for child, child_stats in zip(node.children, split.sides):
            self._describe(child, child_stats)
        can_grow = depth + 1 < self.settings["maxDepth"]
        return [
            child
            for child in node.children
            if can_grow and abs(child.impurity) >= _EPSILON
        ]

    def _describe(self, node: Node, stats: np.ndarray) -> None:
        node.sums, node.rows = stats.tolist(), round(self._size(stats))
        if node.rows:
            node.impurity = float(self._impurity(stats))
            node.prediction = float(
                stats.argmax() if self.classes else stats[1] / stats[0]
            )

    def _size(self, stats: np.ndarray) -> np.ndarray:
        return stats.sum(axis=0) if self.classes else stats[0]

    def _impurity(self, stats: np.ndarray) -> np.ndarray:
        if not self.classes:
            return (stats[2] - stats[1] * stats[1] / stats[0]) / stats[0]
        probabilities = stats / stats.sum(axis=0)
        if self.settings["impurity"].lower() == "gini":
            return 1 - np.square(probabilities).sum(axis=0)
        return -(
            probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
        ).sum(axis=0)
