"""Split a batch of texts into words and word n-grams, stored as flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from offblock.llm.batches import dictionary_encode, lengths_to_offsets

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


class Windows(NamedTuple):
    """Sliding word windows (n-grams): each one's text index and range in the flattened word array."""

    texts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


class Words:
    """The words in a batch of texts, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        trimmed_or_null = pc.if_else(
            pc.equal(pc.binary_length(trimmed), 0), None, trimmed
        )
        word_lists = pc.ascii_split_whitespace(trimmed_or_null)
        self.values = word_lists.flatten()
        self.counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.offsets = lengths_to_offsets(self.counts)

    def windows(self, size: int, shortest: int | None = None) -> Windows:
        """Return all windows of ``size`` words. A shorter text with at least ``shortest`` words is one window."""
        has_min_length = self.counts >= (size if shortest is None else shortest)
        n_windows = np.maximum(self.counts - size + 1, 1) * has_min_length
        text_ids = np.repeat(np.arange(len(n_windows)), n_windows)
        starts = np.arange(len(text_ids)) + np.repeat(
            (self.offsets - lengths_to_offsets(n_windows))[:-1], n_windows
        )
        return Windows(
            text_ids,
            starts,
            starts + np.repeat(np.minimum(self.counts, size), n_windows),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across machines."""
        codes, vocab = dictionary_encode(self.values)
        word_bytes = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[codes]

    def window_codes(self, windows: Windows, per_text: bool = False) -> np.ndarray:
        """Dictionary-encode windows by their words (and text index, if ``per_text``), without collisions."""
        codes, vocab = dictionary_encode(self.values)
        radix = len(vocab) + 1
        digits = np.append(codes + 1, 0)
        keys, key_bound = (
            (windows.texts, len(self.counts))
            if per_text
            else (np.zeros_like(windows.texts), 1)
        )
        for offset in range((windows.stops - windows.starts).max(initial=0)):
            if key_bound * radix >= 2**63:
                keys, key_bound = dictionary_encode(keys)[0].astype(np.int64), len(keys)
            indices = windows.starts + offset
            keys = keys * radix + digits[np.where(indices < windows.stops, indices, -1)]
            key_bound = key_bound * radix
        return dictionary_encode(keys)[0]


def rabin_karp(
    word_hashes: np.ndarray, windows: Windows, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """Compute each window's polynomial rolling hash modulo 2^64, then apply ``mix64``. ``base`` must be odd.

    Each hash comes from the difference of two prefix sums, so its cost is independent of window size.
    """
    powers = np.cumprod(np.full(len(word_hashes), base, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(word_hashes) + 1, pow(base, -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
    )
    return mix64(
        (prefix_sums[windows.stops] - prefix_sums[windows.starts])
        * inverse_powers[windows.starts]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed
