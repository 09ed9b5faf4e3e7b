"""Test the BPE transducers against brute force, and full-text encoding against the tokenizers library."""

import hashlib
import json
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from offblock.llm import bpe, jobs, segments
from offblock.llm.segments import TextEncoder, resolve_tokenizer_path
from offblock.llm.transducers import MergeTransducer, TextDecoder
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df


def apply_merges_sequentially(
    symbols: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    for left, right, merged in merges:
        tokens: list[int] = []
        for symbol in symbols:
            tokens[-1:] = (
                [merged]
                if tokens[-1:] == [left] and symbol == right
                else [*tokens[-1:], symbol]
            )
        symbols = tokens
    return symbols


def generate_edge_case_texts() -> list[str | None]:
    """Generate synthetic texts mixing whitespace, letters, marks and special tokens, plus very long words."""
    rng = random.Random(1)
    spaces = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "\u180e",
        "\u200b",
    ]
    fragments = [
        *spaces,
        *"    aZsé.,.'Σİ9²-\u0301日😀",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "ing",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(2000)]
    for _ in range(50):
        texts.append(
            "".join(chr(rng.randrange(0xD800)) + rng.choice(" .a") for _ in range(200))
        )
    long_texts = [
        "a" * 5001,
        "=" * 3000,
        "".join(corpora.generate_words(rng, 3000)),
        "so on " * 400_000,
    ]
    return [*EDGE_CASE_TEXTS, *texts, *long_texts]


@pytest.mark.parametrize("seed", range(20))
def test_streaming_merges_match_sequential_merges(seed):
    rng = random.Random(seed)
    pairs: dict[tuple[int, int], int] = {}
    while len(pairs) < 8:
        pairs.setdefault(
            (rng.randrange(len(pairs) + 2), rng.randrange(len(pairs) + 2)),
            len(pairs) + 2,
        )
    merges = [(*pair, merged) for pair, merged in pairs.items()]
    transducer = MergeTransducer(merges)
    for length in range(0, 400, 7):
        word = rng.choices([0, 1], k=length)
        assert list(transducer.tokens(word)) == apply_merges_sequentially(word, merges)


def test_lookahead_covers_merge_chain_where_last_symbol_determines_first_token():
    merges = [(n, n + 1, 100 + n) for n in reversed(range(9))]
    transducer = MergeTransducer(merges)
    assert transducer.lookahead == 9
    for padding, length in product(range(40), (9, 10)):
        word = [50] * padding + list(range(length))
        assert list(transducer.tokens(word)) == apply_merges_sequentially(word, merges)


def test_streams_tokens_with_bounded_buffer():
    transducer = MergeTransducer([(0, 0, 1), (1, 1, 2)])
    consumed = []
    infinite_stream = (consumed.append(0) or 0 for _ in iter(int, 1))
    for emitted, token in zip(range(1000), transducer.tokens(infinite_stream)):
        assert token == 2 and len(consumed) - 4 * emitted <= transducer.capacity


def test_rejects_merge_rules_that_use_token_before_definition():
    with pytest.raises(ValueError, match="before it is used"):
        MergeTransducer([(2, 0, 3), (0, 1, 2)])


def test_incremental_decoding_matches_full_decoding():
    rng = random.Random(1)
    # Drop random bytes from synthetic text to produce invalid UTF-8.
    data = (
        bytes(byte for byte in "aé日😀".encode() * 200 if rng.random() < 0.9)
        + b"\xf0\x9f"
    )
    decoder = TextDecoder(pa.array([bytes([byte]) for byte in range(256)]))
    chunks = [decoder.feed(np.array([byte, 999])) for byte in data]
    assert "".join(chunks) + decoder.finish() == data.decode(errors="replace")


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def test_ids_and_decoded_text_match_reference_tokenizer(spark, name):
    tokenizer_path = resolve_tokenizer_path(name)
    texts = generate_edge_case_texts()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = (
        bpe.round_trip(create_documents_df(spark, enumerate(texts)), tokenizer_path)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    for row, text in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (row["ids"], row["n_tokens"]) == (ids, len(ids))
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_round_trip_is_lossless(spark, packed):
    tokenizer_path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    decoded = bpe.decode(bpe.encode(docs, tokenizer_path, packed), tokenizer_path)
    assert sorted(row.text for row in decoded.collect()) == sorted(
        text or "" for text in EDGE_CASE_TEXTS * 2
    )
    corpora.assert_preserves_conflicting_columns(decoded, replaced=["ids"])


def test_readable_decoding_null_ids_and_empty_input(spark):
    tokenizer_path = resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    ids = Tokenizer.from_file(tokenizer_path).encode("Héllo,  Wörld").ids
    encoded = spark.createDataFrame(
        [(ids,), (None,), ([None, -5, 10**6],)], "ids array<int>"
    )
    decoded = bpe.decode(encoded, tokenizer_path, readable=True)
    assert [row.text for row in decoded.collect()] == ["héllo , wörld ", "", ""]
    assert (
        bpe.round_trip(create_documents_df(spark, []), tokenizer_path).collect() == []
    )


def test_segment_cache_eviction_does_not_change_output(monkeypatch):
    monkeypatch.setattr(segments, "MAX_REMEMBERED_SEGMENTS", 2)

    def encode_code_points(segment_batch):
        return [segment.encode("utf-32-le") for segment in segment_batch]

    encoder = TextEncoder(
        resolve_tokenizer_path(jobs.BYTE_TOKENIZER), lambda _: encode_code_points
    )
    for text in ("a b c d", "c d e", "a b"):
        assert encoder.encode(pa.array([text]))[0].tolist() == list(map(ord, text))


def test_rejects_unsupported_pre_tokenizer_config(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(jobs.BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not supported"):
        TextEncoder(tmp_path / "other.json", list)


def test_job_matches_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    expected = []
    for doc in jobs.read_documents(spark, sample_dir).collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((doc.doc_id, len(ids), *digests))
    assert sorted(jobs.run_bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
