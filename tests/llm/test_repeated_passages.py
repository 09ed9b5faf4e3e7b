"""Test passage deduplication against a brute-force reference."""

import random

import pyarrow as pa
import pytest

from offblock.llm import jobs, repeated_passages, sql
from offblock.llm.repeated_passages import remove_repeated_passages
from tests.comparison import assert_same_table
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    split_words,
)


def brute_force_deduplicate(docs: dict, window_size: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(docs):
        words = split_words(docs[doc_id])
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        removed_indices = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen.update(windows)
    return deduplicated


@pytest.mark.parametrize(
    "size, bytes_per_bucket", [(1, 2**22), (4, 2**11), (50, 2**22)]
)
def test_deduplicated_words_match_brute_force(
    spark, monkeypatch, size, bytes_per_bucket
):
    monkeypatch.setattr(repeated_passages, "TEXT_BYTES_PER_BUCKET", bytes_per_bucket)
    rng = random.Random(size)
    shared_words = generate_words(rng, 120)
    long_passage = generate_words(rng, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 500,
        "a " * 60,
        " ".join(long_passage),
        " ".join(long_passage[-49:] + long_passage[:50]),
    ]
    for _ in range(90):
        parts = [
            generate_words(rng, rng.randrange(3)) + shared_words[rng.randrange(80) :]
            for _ in range(2)
        ]
        texts.append("\n".join(" ".join(part) for part in parts))
    docs = dict(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))
    rows = remove_repeated_passages(
        create_documents_df(spark, docs.items()), size
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in rows
    } == brute_force_deduplicate(docs, size)
    for row in rows:
        assert (
            row.n_words
            == len(split_words(docs[row.doc_id]))
            == row.n_removed + len(split_words(row.text))
        )
        assert all(a.stop < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_handles_whitespace_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "x y z"),
        (1, "a b c a b c"),
        *[(2, " x y z\n\na  b c\tend\n")] * 2,
        (3, None),
    ]
    result = remove_repeated_passages(
        corpora.with_conflicting_columns(create_documents_df(spark, rows)), 3
    )
    deduplicated_row = (2, " x y z\n\nend\n", [(3, 6)])
    expected = [
        (None, "x y z", []),
        (1, "a b c a b c", []),
        deduplicated_row,
        deduplicated_row,
        (3, "", []),
    ]
    assert (
        result.select("doc_id", "text", "removed").orderBy("doc_id").collect()
        == expected
    )
    corpora.assert_preserves_conflicting_columns(
        result, replaced=["N_WORDS", "removed"]
    )


def test_rows_with_same_id_and_different_text_are_separate_documents(spark):
    expected_by_doc = {
        (1, "a b c d"): "a b c d",
        (2, "a b c d"): "",
        (2, "p q r s t"): "p q r s t",
        (2, "p q r b c d"): "p q r ",
        (3, "r s t u"): "u",
    }
    with corpora.working_tables_left(spark) as remaining_tables:
        result = remove_repeated_passages(
            create_documents_df(spark, expected_by_doc).selectExpr(
                "*", "text AS whole"
            ),
            3,
        )
    assert {
        (row.doc_id, row.whole): row.text for row in result.collect()
    } == expected_by_doc and remaining_tables == ["intervals"]


def test_repetitive_text_emits_each_distinct_window_hash_once():
    docs = pa.record_batch(
        {"doc_id": [7, 8], "version": [0, 0], "text": ["tick tock " * 5_000] * 2}
    )
    runs = pa.Table.from_batches(
        repeated_passages._build_window_runs(docs, 50, buckets=8)
    )
    assert (
        sum(len(hashes) // 8 for hashes in runs["hashes"].drop_null().to_pylist()) == 2
    )


def test_repeated_windows_resolve_to_first_occurrence_when_buckets_span_batches(
    spark, monkeypatch, request
):
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    request.addfinalizer(lambda: spark.conf.unset(batch_size_key))
    spark.conf.set(batch_size_key, 1)
    monkeypatch.setattr(repeated_passages, "_PART_BYTES", 1)
    rng = random.Random(3)
    phrases = [" ".join(generate_words(rng, 7)) for _ in range(25)]
    texts = [
        f"{rng.choice(phrases)} own{n} " * 3 + f"{rng.choice(phrases)} " * 2
        for n in range(30)
    ]
    docs = dict(zip(rng.sample(range(100), len(texts)), texts))
    rows = remove_repeated_passages(
        create_documents_df(spark, docs.items()), 4
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in rows
    } == brute_force_deduplicate(docs, 4)
    assert {0, 14, 21, 35} <= {row.n_removed for row in rows}


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_job_matches_sql(spark, sample_dir):
    expected = corpora.run_in_duckdb(sql.PASSAGE_DEDUPLICATION, sample_dir)
    assert_same_table(
        jobs.run_passage_deduplication(spark, sample_dir).toArrow(), expected
    )
