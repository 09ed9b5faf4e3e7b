"""Neural network training for large datasets of sparse vectors.

MLlib caches a double for every feature of every row, once per fit. Here the first layer sums only the
active one-hot features' weights. Initial weights, loss, optimiser steps and model type all match MLlib's.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import RDD
from pyspark.ml import Model
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from offblock.ml.blocks import Block, BlockedSet, sum_over_blocks, sums_by_cell
from offblock.ml.descent import gradient_descent, lbfgs

SUPPORTED_PARAMS = {
    "hiddenLayers",
    "maxIter",
    "tol",
    "seed",
    "solver",
    "stepSize",
    "blockSize",
}

# Process rows in chunks small enough to keep the layer activations in the CPU cache.
_CHUNK_ROWS = 4096


def fit_network(
    estimator: MultilayerPerceptronClassifier, train: BlockedSet, _classes: int
) -> Model:
    """Fit a multilayer perceptron. Only the hyperparameters in ``SUPPORTED_PARAMS`` may be overridden."""

    def cache_and_count_rows() -> tuple[RDD, Counter]:
        blocks = train.cache()
        block_sizes = blocks.map(
            lambda block: Counter({block.partition: len(block.numbers)})
        )
        return blocks, block_sizes.fold(Counter(), Counter.__add__)

    blocks, partition_sizes = train.shared("numbers", cache_and_count_rows)
    layers = estimator.getLayers()
    batch_size = estimator.getBlockSize()
    target = estimator.getLabelCol()
    block_objective = partial(
        _loss_and_gradient,
        layers=layers,
        numeric=train.numeric,
        target=target,
        batch=batch_size,
        sizes=partition_sizes,
    )
    num_batches = sum(math.ceil(size / batch_size) for size in partition_sizes.values())

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        means = (
            sum_over_blocks(blocks, partial(block_objective, weights=weights))
            / num_batches
        )
        return means[0], means[1:]

    # With maxIter=0, MLlib ignores the input row and returns the initial weights.
    single_row_df = train.train.limit(1)
    zero_iter_params = {estimator.maxIter: 0}
    initial_weights = estimator.fit(single_row_df, zero_iter_params).weights.toArray()
    max_iter = estimator.getMaxIter()
    tolerance = estimator.getTol()
    if estimator.getSolver() == "gd":
        weights = gradient_descent(
            objective, initial_weights, max_iter, tolerance, estimator.getStepSize()
        )
    else:
        weights = lbfgs(objective, initial_weights, max_iter, tolerance)
    model = estimator.fit(
        single_row_df,
        zero_iter_params | {estimator.initialWeights: Vectors.dense(weights)},
    )
    return model.copy({model.maxIter: max_iter})


def _unpack_layer_weights(
    weights: np.ndarray, layers: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's weight matrix and bias as views into the flat weight vector."""
    layer_params = []
    for num_inputs, num_outputs in pairwise(layers):
        matrix, bias, weights = np.split(
            weights, [num_inputs * num_outputs, (num_inputs + 1) * num_outputs]
        )
        layer_params.append((matrix.reshape(num_inputs, num_outputs), bias))
    return layer_params


def _loss_and_gradient(
    block: Block,
    weights: np.ndarray,
    layers: Sequence[int],
    numeric: np.ndarray,
    target: str,
    batch: int,
    sizes: Mapping[int, int],
) -> np.ndarray:
    """Return the cross-entropy loss followed by its gradient. Row weights sum to 1 in each batch of a partition."""
    partition_size = sizes[block.partition]
    row_indices = block.first + np.arange(len(block.numbers))
    row_weights = 1 / np.where(
        row_indices < partition_size - partition_size % batch,
        batch,
        partition_size % batch,
    )
    result = np.zeros(1 + len(weights))
    (input_matrix, input_bias), *dense_layers = _unpack_layer_weights(weights, layers)
    (input_matrix_grad, input_bias_grad), *dense_grads = _unpack_layer_weights(
        result[1:], layers
    )
    padded_matrix = np.vstack([input_matrix, np.zeros(layers[1])])
    for start in range(0, len(row_weights), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        values = block.numbers[chunk]
        active_indices = block.ones[chunk]
        chunk_weights = row_weights[chunk]
        logits = (
            values @ input_matrix[numeric]
            + input_bias
            + padded_matrix.take(active_indices.T, axis=0).sum(axis=0)
        )
        logits = np.ascontiguousarray(logits.T)
        activations = []
        for matrix, bias in dense_layers:
            activations.append(0.5 + 0.5 * np.tanh(logits / 2))
            logits = matrix.T @ activations[-1] + bias[:, None]
        logits -= logits.max(axis=0)
        log_probs = logits - np.log(np.exp(logits).sum(axis=0))
        one_hot_labels = np.arange(layers[-1])[:, None] == block.targets[target][chunk]
        result[0] -= (log_probs * one_hot_labels * chunk_weights).sum()
        delta = (np.exp(log_probs) - one_hot_labels) * chunk_weights
        for (matrix, _), (grad, bias_grad), activation in reversed(
            list(zip(dense_layers, dense_grads, activations))
        ):
            grad += activation @ delta.T
            bias_grad += delta.sum(axis=1)
            delta = (matrix @ delta) * activation * (1 - activation)
        input_matrix_grad[numeric] += (delta @ values).T
        input_matrix_grad += sums_by_cell(active_indices, delta, len(padded_matrix))[
            :, :-1
        ].T
        input_bias_grad += delta.sum(axis=1)
    return result
