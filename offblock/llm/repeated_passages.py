"""Remove passages that also occur in an earlier document, using Rabin-Karp hashes of word windows.

There is a window for nearly every word in the corpus, so windows are shuffled as packed runs, one row
per slice of texts and hash bucket. Spark groups the rows by bucket to find each window's earliest
document, and then groups the duplicate windows by document to merge them into intervals.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    transform,
    when,
)

from offblock.llm.batches import (
    dictionary_encode,
    coalesce_batches,
    pack,
    sliced_udf,
    iter_slices,
    make_struct_array,
    unpack,
)
from offblock.llm.frames import (
    document_key,
    shuffle_partitions,
    text_hash,
    sanitize_text,
    with_struct_fields,
    left_join_as_struct,
    word_count,
    working_table,
)
from offblock.llm.words import Words, rabin_karp, mix64
from offblock.operators.joins import checked_lookup
from offblock.session import ship_package
from offblock.sources.stored import interim_tables

WINDOW_WORDS = 50
TEXT_BYTES_PER_BUCKET = 2**22

_SHUFFLED_BYTES_PER_TEXT_BYTE = 2
_INTERVALS_SCHEMA = "array<struct<start: int, stop: int>>"
_PACKED_COLUMNS = ("doc_ids", "versions", "starts", "hashes", "origins")
_RUNS_SCHEMA = "bucket int, " + ", ".join(f"{name} binary" for name in _PACKED_COLUMNS)
# Buckets are read in chunks of this size. A typical bucket fits in one chunk.
_PART_BYTES = 2**25
# A second polynomial picks the bucket, so 64-bit hashes only have to differ within a bounded bucket.
_BUCKET_BASE = 0xD1342543DE82EF95


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that also occurs under a smaller ``doc_id``.

    Duplicates are detected on the original text, and each word is removed with its trailing whitespace.
    Adds ``n_words`` (before removal), ``n_removed``, and the ``removed`` intervals of word positions.

    Null text becomes an empty string. Passages repeated only within one document are kept. Rows with a
    null id are excluded from matching. Duplicate rows get identical results. Rows with the same id but
    different text are separate documents and are not deduplicated against each other.
    """
    key = struct("doc_id", "version").alias("key")
    intervals = find_repeated_intervals(docs, window_words).select(key, "removed")
    joined, match_col = left_join_as_struct(docs, document_key(), intervals)
    removed = coalesce(col(match_col)["removed"], array().cast(_INTERVALS_SCHEMA))
    lengths = transform(removed, lambda interval: interval["stop"] - interval["start"])
    matched_text = when(col(match_col).isNotNull(), sanitize_text())
    result = struct(
        coalesce(
            sliced_udf(_remove_intervals_batch, "string")(matched_text, removed),
            sanitize_text(),
        ).alias("text"),
        word_count(sanitize_text()).alias("n_words"),
        aggregate(lengths, lit(0).cast("long"), lambda total, n: total + n).alias(
            "n_removed"
        ),
        removed.alias("removed"),
    )
    return with_struct_fields(joined, result, dropping=[match_col])


def find_repeated_intervals(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the maximal ``removed`` word intervals for each ``doc_id`` and text ``version`` with duplicates.

    The intervals are half-open. The number of buckets scales with the corpus, which bounds task memory
    and keeps the probability of mistaking one window for another below 10^-12 at any size.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(
        col("doc_id").cast("long"), text_hash(), sanitize_text().alias("text")
    )
    texts = texts.dropna(subset="doc_id")
    sole_version = when(F.min("version") == F.max("version"), F.min("version")).alias(
        "sole_version"
    )
    with interim_tables(docs.sparkSession) as retain:
        text_bytes = F.sum(octet_length("text")).alias("bytes")
        id_stats = working_table(
            texts.groupBy("doc_id").agg(sole_version, text_bytes), "ids"
        )
        # The version only needs to be shuffled for ids that have multiple distinct texts.
        ambiguous_ids = checked_lookup(
            id_stats.where("sole_version IS NULL").select(
                "doc_id", lit(True).alias("tied")
            )
        )
        version = when(col("tied"), col("version")).otherwise(0).alias("version")
        texts = texts.join(ambiguous_ids, "doc_id", "left").select(
            "doc_id", version, "text"
        )
        intervals = _search_repeated_windows(
            texts, id_stats.agg(F.sum("bytes")).first()[0] or 0, window_words
        )
        versioned = intervals.join(id_stats.hint("shuffle_hash"), "doc_id").select(
            "doc_id", coalesce("sole_version", "version").alias("version"), "removed"
        )
        return retain(working_table(versioned, "intervals"))


class _Places(NamedTuple):
    """Window locations as parallel arrays of document id, text version and starting word position."""

    doc_ids: np.ndarray
    versions: np.ndarray
    starts: np.ndarray

    @classmethod
    def none(cls) -> "_Places":
        return cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32))

    @classmethod
    def of(cls, runs: pa.Table) -> "_Places":
        doc_ids, offsets = unpack(runs["doc_ids"], np.int64)
        versions = np.zeros_like(doc_ids)
        has_version = np.repeat(
            runs["versions"].is_valid().to_numpy(), np.diff(offsets)
        )
        versions[has_version] = unpack(runs["versions"].fill_null(b""), np.int64)[0]
        return cls(doc_ids, versions, unpack(runs["starts"], np.int32)[0])

    def take(self, selection: np.ndarray) -> "_Places":
        return _Places(*(values[selection] for values in self))

    def followed_by(self, other: "_Places") -> "_Places":
        return _Places(*map(np.append, self, other))


def _search_repeated_windows(
    texts: DataFrame, text_bytes: int, window_words: int
) -> DataFrame:
    buckets = max(
        math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET), shuffle_partitions(texts)
    )
    num_partitions = min(
        buckets, shuffle_partitions(texts, text_bytes * _SHUFFLED_BYTES_PER_TEXT_BYTE)
    )

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield from _build_window_runs(batch[row_slice], window_words, buckets)

    def find_duplicates(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_duplicates(coalesce_batches(runs, _PART_BYTES), buckets)

    def merge_duplicates(runs: pa.Table) -> pa.Table:
        return _merge_intervals(_propagate_duplicates(runs), window_words)

    ship_package(texts.sparkSession)
    return (
        texts.mapInArrow(hash_windows, _RUNS_SCHEMA)
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_duplicates, _RUNS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            merge_duplicates, f"doc_id long, version long, removed {_INTERVALS_SCHEMA}"
        )
    )


def _build_window_runs(
    docs: pa.RecordBatch, window_words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a slice's windows as runs, deduplicated locally so only one per hash needs a bucket lookup.

    Windows that also occur under a smaller id in the slice are known duplicates. An in-document repeat
    is a duplicate if and only if its first occurrence in that text, stored in ``origins``, is one.
    """
    words = Words(docs["text"])
    windows = words.windows(window_words)
    word_hashes = words.hashes()
    hashes = rabin_karp(word_hashes, windows)
    doc_keys = [docs[name].to_numpy()[windows.texts] for name in ("doc_id", "version")]
    locations = _Places(
        *doc_keys, (windows.starts - words.offsets[windows.texts]).astype(np.int32)
    )
    codes = dictionary_encode(hashes)[0]
    is_duplicate = locations.doc_ids > _min_by_code(locations.doc_ids, codes)
    yield _route_to_document_buckets(locations.take(is_duplicate), buckets)

    pending = np.flatnonzero(~is_duplicate)
    origins = _min_by_code(pending, codes[pending])
    is_repeat = (origins < pending) & (
        locations.versions[origins] == locations.versions[pending]
    )
    yield _route_to_document_buckets(
        locations.take(pending[is_repeat]),
        buckets,
        origins=locations.starts[origins[is_repeat]],
    )

    first_indices = pending[~is_repeat]
    bucket_hashes = rabin_karp(word_hashes, windows, _BUCKET_BASE)[first_indices]
    yield _pack_runs(
        bucket_hashes,
        buckets,
        locations.take(first_indices),
        hashes=hashes[first_indices],
    )


def _find_bucket_duplicates(
    chunks: Iterator[pa.Table], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate windows, passing runs without hashes through unchanged.

    Only the earliest document for each hash is retained between chunks, so a passage that occurs in
    every slice of the corpus uses no more memory than any other.
    """
    hashes = np.empty(0, np.uint64)
    locations = _Places.none()
    for runs in chunks:
        yield from runs.filter(runs["hashes"].is_null()).to_batches()
        pending = runs.filter(runs["hashes"].is_valid())
        hashes = np.append(hashes, unpack(pending["hashes"], np.uint64)[0])
        locations = locations.followed_by(_Places.of(pending))
        is_duplicate = locations.doc_ids > _min_by_code(
            locations.doc_ids, dictionary_encode(hashes)[0]
        )
        yield _route_to_document_buckets(locations.take(is_duplicate), buckets)
        hashes = hashes[~is_duplicate]
        locations = locations.take(~is_duplicate)


def _min_by_code(values: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return, for each value, the minimum of all values with the same code."""
    minima = np.full(codes.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, codes, values)
    return minima[codes]


def _route_to_document_buckets(
    locations: _Places, buckets: int, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Pack duplicates or in-document repeats into runs bucketed by document. Neither needs window hashes."""
    return _pack_runs(
        mix64((locations.doc_ids ^ locations.versions).view(np.uint64)),
        buckets,
        locations,
        **extra_columns,
    )


def _pack_runs(
    bucket_hashes: np.ndarray,
    buckets: int,
    locations: _Places,
    **extra_columns: np.ndarray,
) -> pa.RecordBatch:
    """Pack windows into one row per non-empty bucket. Omitted columns are null."""
    bucket_ids = (bucket_hashes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order].astype(np.int32)
    run_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = np.append(run_starts, len(order))
    nulls = pa.nulls(len(run_starts), pa.binary())
    fields = locations._asdict() | extra_columns
    if not locations.versions.any():
        del fields["versions"]
    packed = {
        name: pack(fields[name][order], offsets) if name in fields else nulls
        for name in _PACKED_COLUMNS
    }
    return pa.record_batch({"bucket": bucket_ids[run_starts], **packed})


def _propagate_duplicates(runs: pa.Table) -> _Places:
    """Return the locations of duplicate windows and their in-document repeats."""
    duplicates = _Places.of(runs.filter(runs["origins"].is_null()))
    pending = runs.filter(runs["origins"].is_valid())
    if not pending.num_rows:
        return duplicates
    repeats = pa.table(
        _Places.of(pending)._asdict()
        | {"origins": unpack(pending["origins"], np.int32)[0]}
    )
    keys = list(_Places._fields)
    origin_keys = ["doc_ids", "versions", "origins"]
    matched = repeats.join(
        pa.table(duplicates._asdict()),
        origin_keys,
        keys,
        "left semi",
        use_threads=False,
    )
    return duplicates.followed_by(_Places(*(matched[name].to_numpy() for name in keys)))


def _merge_intervals(locations: _Places, window_words: int) -> pa.Table:
    """Merge each document's overlapping or adjacent windows into intervals."""
    doc_ids, versions, starts = locations.take(np.lexsort(locations[::-1]))
    is_new_doc = np.ones(len(starts), bool)
    is_new_doc[1:] = (doc_ids[1:] != doc_ids[:-1]) | (versions[1:] != versions[:-1])
    opens_interval = is_new_doc | (np.diff(starts, prepend=0) > window_words)
    closes_interval = np.roll(opens_interval, -1)
    intervals = make_struct_array(
        start=starts[opens_interval], stop=starts[closes_interval] + window_words
    )
    offsets = np.append(np.flatnonzero(is_new_doc[opens_interval]), len(intervals))
    removed = pa.ListArray.from_arrays(offsets, intervals)
    return pa.table(
        {
            "doc_id": doc_ids[is_new_doc],
            "version": versions[is_new_doc],
            "removed": removed,
        }
    )


def _remove_intervals_batch(texts: pa.Array, removed: pa.Array) -> pa.Array:
    pairs = zip(
        texts.cast(pa.large_binary()).to_pylist(), removed.to_pylist(), strict=True
    )
    return pa.array(
        [text and _remove_intervals(text, intervals) for text, intervals in pairs],
        pa.string(),
    )


def _remove_intervals(text: bytes, intervals: list[dict]) -> bytes:
    data = np.frombuffer(text, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.append(
        np.flatnonzero(~is_whitespace & np.append(True, is_whitespace[:-1])), len(text)
    )
    positions = [
        position
        for interval in intervals
        for position in (interval["start"], interval["stop"])
    ]
    boundaries = [0, *word_starts.take(positions, mode="clip"), len(text)]
    return b"".join(
        text[start:stop]
        for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
