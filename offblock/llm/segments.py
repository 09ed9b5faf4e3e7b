"""Tokenizing each distinct segment of text once.

A BPE tokenizer never merges across the end of a word. Texts are therefore cut into segments of
about one word, and a worker remembers the ids of those it has met. This gives the same ids as
encoding whole texts, several times faster, and in memory that does not grow with a text's tokens.
"""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from offblock.llm.batches import dictionary_encode, pack, unpack

ID_TYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

MAX_REMEMBERED_SEGMENTS = 1_000_000
MAX_CACHED_SEGMENT_BYTES = 32

# Exercises every kind of cut, to find tokenizers that would merge across one.
_PROBE_TEXT = "It's here,  now.\n\nOr (e.g.) 1234 x.\r\n\tÉté\u00a0 ... the end.\n"

# Takes segments and returns the ids of each as ``ID_TYPE`` bytes.
SegmentEncoder = Callable[[Sequence[str]], list[bytes]]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in a folder, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


class TextEncoder:
    """Encodes whole texts with the segment encoder that ``build`` makes of a tokenizer's JSON.

    Broadcast it: every Python worker then builds the encoder once and keeps what it remembers
    from task to task, and no executor needs the file.
    """

    def __init__(self, tokenizer_file: str, build: Callable[[str], SegmentEncoder]):
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._build = build
        self._encoder: SegmentEncoder | None = None
        self._known: dict[bytes, bytes] = {}
        _validate_segment_boundaries(load_tokenizer(self.definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offset of each text among them."""
        segments, firsts = split_segments(texts)
        codes, distinct = dictionary_encode(segments)
        encoded = pa.array(
            self._look_up(distinct.to_numpy(zero_copy_only=False)), pa.large_binary()
        )
        ids, offsets = unpack(encoded.take(codes), ID_TYPE)
        return ids, offsets[firsts]

    def _look_up(self, segments: Sequence[bytes]) -> list[bytes]:
        self._encoder = self._encoder or self._build(self.definition)
        if len(self._known) > MAX_REMEMBERED_SEGMENTS:
            self._known.clear()
        encoded = list(map(self._known.get, segments))
        missing = [at for at, ids in enumerate(encoded) if ids is None]
        for at, ids in zip(
            missing,
            self._encoder([segments[at].decode() for at in missing]),
            strict=True,
        ):
            encoded[at] = ids
            if len(segments[at]) <= MAX_CACHED_SEGMENT_BYTES:
                self._known[segments[at]] = ids
        return encoded


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON, set to neither truncate nor pad."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_segments(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """The segments of all texts in a row, and the offset of each text among them.

    A segment starts where ASCII white space follows a word, or a full stop or comma follows an
    ASCII letter. After characters that might be Unicode white space there is no cut.
    """
    data, offsets = unpack(texts, np.uint8)
    cuts = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    cuts[1:-1] = (before > 0x20) & ((after == 0x20) | (after - 0x09 < 5))
    # All other white space is encoded with the lead byte C2, or with E1 to E3.
    cuts[2:-1] &= data[:-2] != 0xC2
    cuts[3:-1] &= data[:-3] - 0xE1 >= 3
    cuts[1:-1] |= ((before | 0x20) - ord("a") < 26) & (
        (after == ord(".")) | (after == ord(","))
    )
    cuts[offsets] = True
    bounds = np.flatnonzero(cuts)
    return pack(data, bounds), np.searchsorted(bounds, offsets)


def build_ids_array(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Runs of ids as a column of the type that ``ids_type`` names."""
    ids = ids.astype(ID_TYPE, copy=False)
    return (
        pack(ids, offsets)
        if packed
        else pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
    )


def ids_type(packed: bool) -> str:
    """An array of integers, or, packed, their bytes as little-endian unsigned 32-bit integers."""
    return "binary" if packed else "array<int>"


def _validate_segment_boundaries(tokenizer: Tokenizer) -> None:
    added = " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = f"{_PROBE_TEXT} {added} {_PROBE_TEXT}"
    segments = split_segments(pa.array([probe]))[0].cast(pa.string()).to_pylist()
    apart = tokenizer.encode(segments, is_pretokenized=True, add_special_tokens=False)
    if apart.ids != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(
            "this tokenizer's tokens reach across the ends of words, which is not supported"
        )
