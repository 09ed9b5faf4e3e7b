"""SetSketch (Ertl, VLDB 2021): MinHash minima quantized to exponentially spaced levels.

Every element has an exponentially distributed value for every register. A register stores only the
level of the smallest value, in two bytes. The probability that two registers match approximates the
Jaccard similarity, and the sketch of a union is the element-wise maximum of the sketches.
"""

import math

import numpy as np

from offblock.llm.words import GOLDEN_GAMMA, mix64

NUM_REGISTERS = 256
REGISTER_TYPE = np.dtype("<u2")
BASE = 1.001
RATE = 20.0

# Probability of missing a pair exactly at the threshold. Applies separately to LSH banding and estimation.
FALSE_NEGATIVE_RATE = 5e-6


def sketch_sets(
    hashes: np.ndarray, set_indices: np.ndarray, num_sets: int
) -> np.ndarray:
    """Compute one row of registers per set from 64-bit element hashes and their set indices.

    Each element draws ascending points with exponential spacings and assigns them to random registers.
    It stops once a point exceeds all of its set's minima, so a large set costs one draw per element.
    """
    minima = np.full((num_sets, NUM_REGISTERS), np.inf)
    last_points, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        steps = np.arange(
            num_draws + 1, num_draws + num_draws // 2 + 2, dtype=np.uint64
        )
        bits = mix64(hashes + (steps * GOLDEN_GAMMA)[:, None]).view(np.int64)
        uniform = ((bits >> 11) + (2**52 + 1)) * 2.0**-53
        points = last_points - np.cumsum(np.log(uniform), axis=0)
        np.minimum.at(
            minima.ravel(),
            (set_indices * NUM_REGISTERS + (bits & NUM_REGISTERS - 1)).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
        hashes = hashes[active]
        set_indices = set_indices[active]
        last_points = points[-1, active]
        num_draws += len(steps)
    with np.errstate(divide="ignore"):
        levels = np.floor(1 - np.log(minima / (RATE * NUM_REGISTERS)) / math.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


def band_width(threshold: float) -> int:
    """Return the most registers per LSH band that meet ``FALSE_NEGATIVE_RATE`` at the threshold, or 1."""
    widths = range(1, NUM_REGISTERS + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - threshold**width) ** (NUM_REGISTERS // width) <= FALSE_NEGATIVE_RATE
    ]
    return max(valid_widths, default=1)


class JointEstimate:
    """Estimates the Jaccard similarity J of pairs of non-empty sets from their registers and sizes.

    Let u and v be each set's fraction of their summed sizes. The first set's register is higher with
    probability u - vJ, lower with probability v - uJ and equal with probability J. For a base this
    close to 1, quantization changes these probabilities by less than 0.001.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray, first_size, second_size):
        self._higher = np.count_nonzero(first > second, axis=-1)
        self._lower = np.count_nonzero(first < second, axis=-1)
        self._equal = NUM_REGISTERS - self._higher - self._lower
        self._u = first_size / (first_size + second_size)
        self._v = 1 - self._u

    def similarity(self) -> np.ndarray:
        """Return the maximum likelihood estimate of J, the smaller root of the likelihood's derivative."""
        u, v = self._u, self._v
        linear_coeff = u**2 * (self._equal + self._lower) + v**2 * (
            self._equal + self._higher
        )
        discriminant = np.maximum(
            linear_coeff**2 - 4 * NUM_REGISTERS * self._equal * (u * v) ** 2, 0
        )
        return (linear_coeff - np.sqrt(discriminant)) / (2 * NUM_REGISTERS * u * v)

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return False only where a likelihood-ratio test rules out a similarity of at least ``threshold``."""
        estimate = self.similarity()
        log_ratio = self._log_likelihood(threshold) - self._log_likelihood(estimate)
        return (estimate >= threshold) | (log_ratio >= math.log(FALSE_NEGATIVE_RATE))

    def _log_likelihood(self, similarity) -> np.ndarray:
        outcomes = (
            (self._higher, self._u - self._v * similarity),
            (self._lower, self._v - self._u * similarity),
            (self._equal, similarity),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )
