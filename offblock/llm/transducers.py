"""Streaming state machines for byte-level BPE: encode symbols to token ids and decode ids to text."""

import codecs
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

from offblock.llm.batches import unpack


class MergeTransducer:
    """Applies BPE merges to a stream of symbols using a fixed-size buffer.

    ``merges`` lists the ``(left, right, merged)`` token ids of each rule, highest priority first.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = [merged for _, _, merged in merges]
        self._widths = _token_widths(merges)
        self.lookahead = _sufficient_lookahead(merges, self._widths)
        self.capacity = 2 * self.lookahead + max(self._widths.values(), default=1)

    def tokens(self, symbols: Iterable[int]) -> Iterator[int]:
        """Yield the tokens of one word, emitting each only when further input cannot change it."""
        symbols = iter(symbols)
        buffer = list(islice(symbols, self.capacity))
        while len(buffer) == self.capacity:
            consumed = 0
            for token in self._merge(buffer.copy()):
                width = self._widths.get(token, 1)
                if consumed + width + self.lookahead > len(buffer):
                    break
                consumed += width
                yield token
            buffer = [*buffer[consumed:], *islice(symbols, consumed)]
        yield from self._merge(buffer)

    def _merge(self, tokens: list[int]) -> list[int]:
        """Merge the highest-priority pair in place, leftmost first, until no rule applies."""
        get_rank = self._ranks.get
        no_merge_rank = len(self._merged)
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(tokens)]
        while ranks and (rank := min(ranks)) != no_merge_rank:
            i = ranks.index(rank)
            tokens[i] = token = self._merged[rank]
            del tokens[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], token), no_merge_rank)
            if i < len(ranks):
                ranks[i] = get_rank((token, tokens[i + 1]), no_merge_rank)
        return tokens


class TextDecoder:
    """Incrementally decodes token ids to text, buffering incomplete UTF-8 sequences.

    ``token_bytes`` holds the bytes of each token id; out-of-range ids are skipped. Invalid UTF-8
    is replaced with U+FFFD.
    """

    def __init__(self, token_bytes: pa.Array):
        self._spellings = token_bytes
        self._unfinished = b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next chunk of token ids and return the completed characters."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        return self._advance(
            unpack(self._spellings.take(valid_ids), np.uint8)[0].tobytes(), final=False
        )

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next stream."""
        return self._advance(b"", final=True)

    def _advance(self, data: bytes, final: bool) -> str:
        data = self._unfinished + data
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        return text


def _token_widths(merges: Sequence[tuple[int, int, int]]) -> dict[int, int]:
    """Return the number of symbols in each merged token."""
    widths: dict[int, int] = {}
    merge_inputs: set[int] = set()
    for left, right, merged in merges:
        merge_inputs.update((left, right))
        if merged in merge_inputs or merged in widths:
            raise ValueError(
                "a bounded lookahead needs every token to be made once, before it is used"
            )
        widths[merged] = widths.get(left, 1) + widths.get(right, 1)
    return widths


def _sufficient_lookahead(
    merges: Sequence[tuple[int, int, int]], widths: Mapping[int, int]
) -> int:
    """Return an upper bound on how many trailing symbols may tokenize differently given more input.

    Merges apply in priority order. A merge can join the last stable token to the unstable one after
    it, extending the unstable suffix left by the stable token's width. Only a later merge whose right
    operand starts with that token can extend it further, so the longest such chain is the bound.
    Compare Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
    """
    left_operands = {merged: left for left, _, merged in merges}
    lookaheads: dict[int, int] = {}
    for left, right, _ in merges:
        right_lookahead, prefix = 0, right
        while prefix is not None:
            right_lookahead = max(right_lookahead, lookaheads.get(prefix, 0))
            prefix = left_operands.get(prefix)
        lookaheads[left] = max(
            lookaheads.get(left, 0), widths.get(left, 1) + right_lookahead
        )
    return max(lookaheads.values(), default=0)
