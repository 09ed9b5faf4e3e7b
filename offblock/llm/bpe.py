"""Byte-level BPE encoding and decoding of whole texts, matching the tokenizers library's output.

The library is used only for normalization and pre-tokenization. Merging is done by a
bounded-lookahead transducer, and decoding by an incremental state machine. There is no shuffle,
and each row is processed independently, regardless of its id or any duplicates.
"""

import json
import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offblock.llm.batches import map_column_in_arrow, lengths_to_offsets, unpack
from offblock.llm.frames import sanitize_text
from offblock.llm.segments import (
    ID_TYPE,
    TextEncoder,
    build_ids_array,
    ids_type,
    load_tokenizer,
)
from offblock.llm.transducers import MergeTransducer, TextDecoder

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_IDS_PER_FEED = 2**16


def encode(docs: DataFrame, tokenizer_file: str, packed: bool = False) -> DataFrame:
    """Tokenize ``text``, replacing it with ``n_tokens`` and ``ids``. Null or empty text has no tokens.

    No special tokens are added, but any that appear literally in a text get their ids. Packed ids
    are little-endian unsigned 32-bit integers in a binary column; otherwise they are an array.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        TextEncoder(tokenizer_file, _StreamingEncoder)
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = encoder.value.encode(texts)
        return [pa.array(np.diff(offsets)), build_ids_array(ids, offsets, packed)]

    return map_column_in_arrow(
        docs,
        "text",
        sanitize_text(),
        encode_batch,
        f"n_tokens long, ids {ids_type(packed)}",
    )


def decode(
    encoded: DataFrame, tokenizer_file: str, readable: bool = False
) -> DataFrame:
    """Replace ``ids``, packed or not, with the decoded ``text``. Null and unknown ids are skipped.

    Special tokens are kept. If the tokenizer file specifies no decoder, the raw token strings are
    joined with spaces; ``readable`` converts them back into the normalized text instead.
    """
    decoder = _BatchDecoder(Path(tokenizer_file).read_text(encoding="utf-8"), readable)

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        if not pa.types.is_list(id_lists.type):
            return [decoder.decode(*unpack(id_lists.fill_null(b""), ID_TYPE))]
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        return [
            decoder.decode(
                id_lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
            )
        ]

    return map_column_in_arrow(encoded, "ids", col("ids"), decode_batch, "text string")


def round_trip(docs: DataFrame, tokenizer_file: str, packed: bool = False) -> DataFrame:
    """Encode and decode in one pass, returning ``n_tokens``, ``ids`` and the ``decoded`` text."""
    encoder = docs.sparkSession.sparkContext.broadcast(
        TextEncoder(tokenizer_file, _StreamingEncoder)
    )
    decoder = _BatchDecoder(encoder.value.definition, readable=False)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = encoder.value.encode(texts)
        return [
            pa.array(np.diff(offsets)),
            build_ids_array(ids, offsets, packed),
            decoder.decode(ids, offsets),
        ]

    result_ddl = f"n_tokens long, ids {ids_type(packed)}, decoded string"
    return map_column_in_arrow(
        docs, "text", sanitize_text(), round_trip_batch, result_ddl
    )


def parse_merge_rules(model: dict) -> list[tuple[int, int, int]]:
    """Return the (left, right, merged) ids of each merge rule in a tokenizer file's ``model`` section."""
    if model.get("type") != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
        raise ValueError(
            f"only BPE models without {', '.join(_UNSUPPORTED_OPTIONS)} are supported"
        )
    vocab = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]


class _StreamingEncoder:
    """Encodes text segments by feeding each word to the merge transducer."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = load_tokenizer(tokenizer_json)
        if any(
            token[option]
            for token in config["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        ):
            raise ValueError(
                f"added tokens with {', '.join(_UNSUPPORTED_TOKEN_OPTIONS)} are not supported"
            )
        model = config["model"]
        self._transducer = MergeTransducer(parse_merge_rules(model))
        self._symbols = {
            symbol: model["vocab"][symbol] for symbol in _build_byte_alphabet()
        }
        word_suffix = model.get("end_of_word_suffix") or ""
        self._last_symbols = {
            symbol: model["vocab"][symbol + word_suffix] for symbol in self._symbols
        }
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, segments: Sequence[str]) -> list[bytes]:
        return [
            np.fromiter(self._ids(segment), ID_TYPE).tobytes() for segment in segments
        ]

    def _ids(self, segment: str) -> Iterator[int]:
        for piece in self._added_pattern.split(segment):
            if piece in self._added:
                yield self._added[piece]
                continue
            for word, _ in self._split(self._normalize(piece)):
                symbols = chain(
                    map(self._symbols.get, word[:-1]), (self._last_symbols[word[-1]],)
                )
                yield from self._transducer.tokens(symbols)


class _BatchDecoder:
    """Decodes token id sequences as configured in the tokenizer file, or into readable text."""

    def __init__(self, tokenizer_json: str, readable: bool):
        config = json.loads(tokenizer_json)
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder_type} is not supported")
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._separator = "" if decoder_type or readable else " "
        word_suffix = readable and config["model"].get("end_of_word_suffix")
        symbol_to_byte = {
            symbol: byte for byte, symbol in enumerate(_build_byte_alphabet())
        }

        def token_to_bytes(token: str) -> bytes:
            if word_suffix and token.endswith(word_suffix):
                return token_to_bytes(token.removesuffix(word_suffix)) + b" "
            if self._separator or not symbol_to_byte.keys() >= set(token):
                return (self._separator + token).encode()
            return bytes(map(symbol_to_byte.get, token))

        token_bytes = [
            token_to_bytes(id_to_token[i]) if i in id_to_token else b""
            for i in range(max(id_to_token) + 1)
        ]
        self._machine = TextDecoder(pa.array(token_bytes, pa.large_binary()))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [self._text(ids[start:stop]) for start, stop in pairwise(offsets)],
            pa.string(),
        )

    def _text(self, ids: np.ndarray) -> str:
        chunks = (
            ids[start : start + _IDS_PER_FEED]
            for start in range(0, len(ids), _IDS_PER_FEED)
        )
        pieces = [self._machine.feed(chunk) for chunk in chunks]
        return "".join([*pieces, self._machine.finish()]).removeprefix(self._separator)


def _build_byte_alphabet() -> list[str]:
    """Build the byte-level alphabet: visible bytes map to themselves, the rest to U+0100 onward."""
    substitutes = map(chr, range(0x100, 0x200))
    characters = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]
