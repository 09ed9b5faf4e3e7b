"""Cache a training set as row blocks, with binary features stored as sparse indices."""

import pickle
import threading
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, sequence, unwrap_udt

from offblock.ml.encoding import FEATURES
from offblock.session import ship_package

_BLOCK_ROWS = 50_000
_TASK_ROWS = 1_000_000
_WORD_BITS = 63


class Block(NamedTuple):
    """Consecutive rows of one partition, starting at row offset ``first``.

    ``numbers`` has one column per numeric feature. ``ones`` holds the indices of each row's nonzero
    binary features, padded with the vector size. ``spans`` optionally holds the minimum and maximum
    index in each column of ``ones``.
    """

    partition: int
    first: int
    numbers: np.ndarray
    ones: np.ndarray
    targets: dict[str, np.ndarray]
    spans: tuple[np.ndarray, np.ndarray] | None = None


class BlockedSet:
    """Lazily builds the blocks of a cached training set and shares them across model fits."""

    def __init__(self, train: DataFrame, rows: int, target_columns: Iterable[str]):
        metadata = train.schema[FEATURES].metadata["ml_attr"]
        self.train = train
        self.rows = rows
        self.width = metadata["num_attrs"]
        self.binary = np.array(
            sorted(attr["idx"] for attr in metadata["attrs"].get("binary", [])), int
        )
        self.numeric = np.setdiff1d(np.arange(self.width), self.binary)
        self._targets = [name for name in target_columns if name in train.columns]
        self._shared = {}
        self._cached = []
        self._making = threading.RLock()

    @property
    def tasks(self) -> int:
        """The number of tasks per pass over the cached rows, kept low while still using every core."""
        num_cores = self.train.sparkSession.sparkContext.defaultParallelism
        return num_cores * (1 + self.rows // (num_cores * _TASK_ROWS))

    def shared(self, key: Hashable, factory: Callable):
        """Return the memoized value for ``key``, calling ``factory`` on first access."""
        with self._making:
            if key not in self._shared:
                self._shared[key] = factory()
            return self._shared[key]

    def cache(self, convert: Callable[[Block], Block] = lambda block: block) -> RDD:
        """Build the blocks, apply ``convert`` to each and persist them until ``release`` is called."""
        ship_package(self.train.sparkSession)
        vector = unwrap_udt(FEATURES)
        indices = coalesce(vector["indices"], sequence(lit(0), lit(self.width - 1)))
        entries = self.train.select(
            *self._targets, indices.alias("at"), vector["values"].alias("values")
        )
        pack = partial(
            _pack_blocks, numeric=self.numeric, width=self.width, convert=convert
        )
        blocks = entries.mapInArrow(pack, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        )
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        blocks.count()
        return blocks.coalesce(self.tasks)

    def release(self) -> None:
        for blocks in self._cached:
            blocks.unpersist()


def sum_over_blocks(blocks: RDD, block_fn: Callable[[Block], np.ndarray]) -> np.ndarray:
    """Sum ``block_fn`` over all blocks, collecting at most one partial sum per core to the driver."""
    partial_sums = blocks.mapPartitions(
        lambda partition: [sum(map(block_fn, partition))]
    )
    num_cores = blocks.context.defaultParallelism
    if blocks.getNumPartitions() > num_cores:
        keyed_sums = partial_sums.mapPartitionsWithIndex(
            lambda index, partition: [(index, *partition)]
        )
        repartitioned = keyed_sums.repartitionAndSortWithinPartitions(num_cores)
        partial_sums = repartitioned.mapPartitions(
            lambda partition: [sum(total for _, total in partition)]
        )
    return sum(partial_sums.collect())


def sums_by_cell(
    bins: np.ndarray, weights: Iterable[np.ndarray], num_bins: int
) -> np.ndarray:
    """Compute one weighted histogram per series of row weights. ``bins`` holds each row's bin indices."""
    flat_bins = bins.astype(np.intp).ravel()
    return np.array(
        [
            np.bincount(flat_bins, np.repeat(series, bins.shape[1]), num_bins)
            for series in weights
        ]
    )


def sums_by_line(
    columns: Sequence[tuple[np.ndarray, int]],
    rows: np.ndarray,
    weights: np.ndarray,
    num_bins: int,
) -> np.ndarray:
    """Compute ``sums_by_cell`` column by column over the selected rows. Each column has its own bin offset.

    Integer weights must be non-negative. They are bit-packed into shared words where their totals
    fit, so one pass over a column accumulates several series.
    """
    words, bit_fields = (
        _bit_pack_weights(weights)
        if weights.dtype.kind == "i"
        else (list(weights), None)
    )
    sums = np.zeros((len(words), num_bins), weights.dtype)
    for column, bin_offset in columns:
        bins = column.take(rows).astype(np.intp)
        for i, word in enumerate(words):
            np.add.at(sums[i, bin_offset:], bins, word)
    return (
        np.array([sums[i] >> shift & mask for i, shift, mask in bit_fields])
        if bit_fields
        else sums
    )


def _bit_pack_weights(
    weights: np.ndarray,
) -> tuple[list[np.ndarray], list[tuple[int, int, int]]]:
    """Bit-pack series by the size of their totals. Return the words and each series' (word index, shift, mask)."""
    words, bit_fields, used_bits = [], [], 0
    for series, total in zip(weights, weights.sum(axis=1).tolist()):
        bit_width = total.bit_length()
        if words and used_bits + bit_width <= _WORD_BITS:
            words[-1] = words[-1] | series << used_bits
        else:
            words.append(series)
            used_bits = 0
        bit_fields.append((len(words) - 1, used_bits, 2**bit_width - 1))
        used_bits += bit_width
    return words, bit_fields


def _pack_blocks(
    batches: Iterator[pa.RecordBatch],
    numeric: np.ndarray,
    width: int,
    convert: Callable[[Block], Block],
) -> Iterator[pa.RecordBatch]:
    feature_to_column = np.full(width, -1)
    feature_to_column[numeric] = np.arange(len(numeric))
    row_offset = 0
    for table in _batches_to_tables(batches):
        index_lists = table["at"].combine_chunks()
        values = table["values"].combine_chunks().flatten().to_numpy()
        rows = np.repeat(np.arange(len(table)), index_lists.value_lengths().to_numpy())
        feature_indices = index_lists.flatten().to_numpy()
        columns = feature_to_column[feature_indices]
        is_numeric = columns >= 0
        is_active_binary = (columns < 0) & (values != 0)
        numeric_values = np.zeros((len(table), len(numeric)))
        numeric_values[rows[is_numeric], columns[is_numeric]] = values[is_numeric]
        active_counts = np.bincount(rows[is_active_binary], minlength=len(table))
        active_indices = np.full(
            (len(table), active_counts.max()), width, np.min_scalar_type(width)
        )
        active_indices[np.arange(active_indices.shape[1]) < active_counts[:, None]] = (
            feature_indices[is_active_binary]
        )
        targets = {
            name: table[name].to_numpy()
            for name in table.drop_columns(["at", "values"]).column_names
        }
        block = convert(
            Block(
                TaskContext.get().partitionId(),
                row_offset,
                numeric_values,
                active_indices,
                targets,
            )
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})
        row_offset += len(table)


def _batches_to_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
