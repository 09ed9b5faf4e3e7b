"""Compact document fingerprints: b-bit one-permutation MinHash with optimal densification.

See Li, Owen and Zhang (2012), Shrivastava (2017) and Li and Koenig (2010).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    conv,
    greatest,
    lit,
    sequence,
    shiftright,
    substring,
    transform,
    when,
    zip_with,
)

from offblock.llm.batches import pack, sliced_udf
from offblock.llm.frames import bind_once, sanitize_text
from offblock.llm.words import GOLDEN_GAMMA, Words, rabin_karp, mix64

_WORD_BITS = 32
_EMPTY_BIN = 2**64 - 1


@dataclass(frozen=True)
class MinHashFingerprinter:
    """Computes fingerprints of ``bins * bits`` bits from a text's set of word shingles.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words is a single
    shingle, so null, empty and blank texts all have the same fingerprint. A fingerprint depends
    only on the text, so identical texts and duplicate rows get identical fingerprints.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins < 1
            or self.bins * self.bits % _WORD_BITS
        ):
            raise ValueError(
                f"bits must be 1, 2, 4 or 8, and bins times bits a multiple of {_WORD_BITS}"
            )

    def add(
        self, docs: DataFrame, text_col: str = "text", name: str = "fingerprint"
    ) -> DataFrame:
        """Add the binary fingerprint of a text column, without a shuffle."""
        return docs.withColumn(
            name, sliced_udf(self._fingerprints, "binary")(sanitize_text(text_col))
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints; null if either is null.

        The estimate corrects for random bin collisions, which occur with probability 1 / 2^bits.
        """
        word_bytes = _WORD_BITS // 8
        low_bit_mask = sum(1 << bit for bit in range(0, _WORD_BITS, self.bits))
        word_starts = sequence(lit(1), lit(self.bins * self.bits // 8), lit(word_bytes))

        def unpack_words(fingerprint: Column) -> Column:
            hex_words = transform(
                word_starts,
                lambda start: F.hex(substring(fingerprint, start, word_bytes)),
            )
            return transform(hex_words, lambda word: conv(word, 16, 10).cast("long"))

        def count_differing_bins(xor_word: Column) -> Column:
            shifted = [shiftright(xor_word, shift) for shift in range(self.bits)]
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        xor_words = zip_with(
            bind_once(left, unpack_words),
            bind_once(right, unpack_words),
            lambda a, b: a.bitwiseXOR(b),
        )
        num_differing = aggregate(
            xor_words,
            lit(0),
            lambda acc, xor_word: acc + count_differing_bins(xor_word),
        )
        similarity = 1 - num_differing / (self.bins * (1 - 0.5**self.bits))
        return when(
            left.isNotNull() & right.isNotNull(), greatest(similarity, lit(0.0))
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        words = Words(pc.ascii_lower(texts))
        shingles = words.windows(self.shingle_words, shortest=0)
        hashes = rabin_karp(words.hashes(), shingles)
        min_hashes = np.full((len(texts), self.bins), _EMPTY_BIN, np.uint64)
        flat_indices = shingles.texts * self.bins + (hashes % self.bins).astype(
            np.int64
        )
        np.minimum.at(min_hashes.ravel(), flat_indices, hashes >> 1)
        # Salt by bin index so that bins densified from the same minimum collide independently.
        values = mix64(
            _densify(min_hashes) + np.arange(self.bins, dtype=np.uint64) * GOLDEN_GAMMA
        )
        low_bits = np.unpackbits(values.astype(np.uint8)[..., None], axis=-1)[
            ..., -self.bits :
        ]
        return pack(
            np.packbits(low_bits),
            np.arange(len(texts) + 1) * (self.bins * self.bits // 8),
        )


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its fixed pseudorandom probe sequence."""
    num_bins = min_hashes.shape[1]
    sort_keys = mix64(
        np.arange(1, num_bins * num_bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    dense = min_hashes.copy()
    rows, empty_bins = np.nonzero(min_hashes == _EMPTY_BIN)
    for probes in np.argsort(sort_keys.reshape(num_bins, num_bins), axis=1).T:
        if not len(rows):
            break
        probed_values = dense[rows, empty_bins] = min_hashes[rows, probes[empty_bins]]
        rows = rows[probed_values == _EMPTY_BIN]
        empty_bins = empty_bins[probed_values == _EMPTY_BIN]
    return dense
