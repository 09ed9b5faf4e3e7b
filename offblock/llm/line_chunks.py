"""Deduplicate runs of lines across a corpus using content-defined chunking.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    lit,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from offblock.llm.frames import (
    WORD_PATTERN,
    bind_once,
    text_hash,
    sanitize_text,
    with_struct_fields,
    left_join_as_struct,
    working_table,
)
from offblock.sources.stored import interim_tables

MIN_CHUNK_BYTES = 32


def split_line_chunks(text: Column) -> Column:
    """Split text into an array of chunks, each an array of consecutive lines.

    A rolling hash combines each line's hash with the previous line's. Chunks end at its strict
    local maxima, so a boundary depends on only four lines and is stable under insertions elsewhere.
    Chunks average three lines and have at least two, unless the text is a single line.
    """
    return bind_once(split(text, "\n"), _chunk_lines)


def remove_repeated_chunks(
    docs: DataFrame, min_bytes: int = MIN_CHUNK_BYTES
) -> DataFrame:
    """Remove chunks from ``text`` that are byte-identical to an earlier chunk in the corpus.

    Chunks are ordered by ``doc_id`` (nulls last), then by position, so duplicates within a document
    are also removed. Only chunks with at least ``min_bytes`` bytes and two non-blank lines are
    eligible. Adds ``n_lines`` (before removal), ``n_removed_lines`` and ``n_removed_chunks``.

    Null text becomes an empty string, which counts as one line. Text with all its chunks removed
    also becomes empty. Rows with the same id and text are treated as one document and get
    identical results.
    """
    doc_key = struct(col("doc_id").isNull().alias("no_id"), col("doc_id"), text_hash())
    with interim_tables(docs.sparkSession) as retain:
        duplicates = retain(
            _find_duplicate_chunks(docs.select(doc_key.alias("key"), "text"), min_bytes)
        )
    joined, match_col = left_join_as_struct(docs, doc_key, duplicates)
    duplicate_positions = coalesce(
        col(match_col)["positions"], array().cast("array<int>")
    )
    result = bind_once(
        split_line_chunks(sanitize_text()),
        lambda chunks: _drop_chunks(chunks, duplicate_positions),
    )
    return with_struct_fields(joined, result, dropping=[match_col])


def _find_duplicate_chunks(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``positions`` of the duplicate chunks to remove from each document.

    Chunks are prefiltered by hash, so only candidates are grouped and compared by content.
    """
    chunk_text = array_join("lines", "\n")
    n_nonblank_lines = size(F.filter("lines", lambda line: line.rlike(WORD_PATTERN)))
    chunks = (
        docs.select(
            "key",
            posexplode(split_line_chunks(sanitize_text())).alias("position", "lines"),
        )
        .where((n_nonblank_lines > 1) & (octet_length(chunk_text) >= min_bytes))
        .select(struct("key", "position"), chunk_text, xxhash64("lines"))
        .toDF("place", "body", "hash")
    )
    shared_hashes = working_table(
        chunks.groupBy("hash").count().where(col("count") > 1), "chunk-hashes"
    )
    candidates = working_table(
        chunks.join(shared_hashes.hint("shuffle_hash"), "hash", "semi"),
        "suspect-chunks",
    )
    first_occurrences = (
        candidates.groupBy("hash", "body")
        .agg(F.min("place").alias("place"))
        .select("place")
    )
    duplicates = candidates.join(
        first_occurrences.hint("shuffle_hash"), "place", "anti"
    ).select("place.*")
    return working_table(
        duplicates.groupBy("key").agg(collect_set("position").alias("positions")),
        "repeats",
    )


def _chunk_lines(lines: Column) -> Column:
    def split_at(boundaries: Column) -> Column:
        starts = F.slice(boundaries, 1, size(boundaries) - 1)
        return transform(
            starts,
            lambda start, i: F.slice(lines, start + 1, boundaries[i + 1] - start),
        )

    hashes = transform(lines, lambda line: xxhash64(line))
    return bind_once(
        bind_once(bind_once(hashes, _rolling_hashes), _find_chunk_boundaries), split_at
    )


def _rolling_hashes(hashes: Column) -> Column:
    """Compute a cyclic polynomial hash over a sliding window of two line hashes."""

    def hash_window(current: Column, i: Column) -> Column:
        previous = coalesce(get(hashes, i - 1), lit(0))
        return (
            shiftleft(previous, 1)
            .bitwiseOR(shiftrightunsigned(previous, 63))
            .bitwiseXOR(current)
        )

    return transform(hashes, hash_window)


def _find_chunk_boundaries(rolling: Column) -> Column:
    """Return each chunk's starting line offset, followed by the total line count."""
    n_lines = size(rolling)

    def is_boundary(offset: Column) -> Column:
        last_hash = get(rolling, offset - 1)
        is_local_max = (last_hash > get(rolling, offset - 2)) & (
            last_hash > get(rolling, offset)
        )
        return (
            (offset == 0)
            | (offset == n_lines)
            | (offset.between(2, n_lines - 2) & is_local_max)
        )

    return F.filter(sequence(lit(0), n_lines), is_boundary)


def _drop_chunks(chunks: Column, duplicate_positions: Column) -> Column:
    def get_lines(positions: Column) -> Column:
        return flatten(transform(positions, lambda position: chunks[position]))

    retained_positions = array_except(
        sequence(lit(0), size(chunks) - 1), duplicate_positions
    )
    return struct(
        array_join(get_lines(retained_positions), "\n").alias("text"),
        size(flatten(chunks)).cast("long").alias("n_lines"),
        size(get_lines(duplicate_positions)).cast("long").alias("n_removed_lines"),
        size(duplicate_positions).cast("long").alias("n_removed_chunks"),
    )
