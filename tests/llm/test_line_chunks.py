"""Test content-defined line chunking, and compare chunk deduplication with a brute-force reference."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from offblock.llm import jobs
from offblock.llm.line_chunks import (
    MIN_CHUNK_BYTES,
    split_line_chunks,
    remove_repeated_chunks,
)
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_sentence,
    split_words,
)


def generate_lines(rng: random.Random, count: int) -> list[str]:
    return [generate_sentence(rng, 5) for _ in range(count)]


def collect_chunks(docs) -> dict[int, list[list[str]]]:
    return dict(
        docs.select("doc_id", split_line_chunks(coalesce("text", lit("")))).collect()
    )


def brute_force_deduplicate(docs) -> dict[int, str]:
    seen, deduplicated = set(), {}
    for doc_id, chunks in sorted(collect_chunks(docs).items()):
        retained_chunks = []
        for lines in chunks:
            chunk_text = "\n".join(lines)
            is_eligible = (
                sum(bool(split_words(line)) for line in lines) > 1
                and len(chunk_text.encode()) >= MIN_CHUNK_BYTES
            )
            retained_chunks += (
                [] if is_eligible and chunk_text in seen else [chunk_text]
            )
            seen.add(chunk_text)
        deduplicated[doc_id] = "\n".join(retained_chunks)
    return deduplicated


def test_chunks_cover_text_and_are_shift_resistant(spark):
    rng = random.Random(1)
    passage = generate_lines(rng, 60)
    texts = ["\n".join(generate_lines(rng, shift) + passage) for shift in range(8)]
    chunks = collect_chunks(create_documents_df(spark, enumerate(texts)))
    for shift, text in enumerate(texts):
        assert "\n".join(line for lines in chunks[shift] for line in lines) == text
        assert (
            min(map(len, chunks[shift])) >= 2 and chunks[shift][-14:] == chunks[0][-14:]
        )


def test_deduplicated_text_matches_brute_force(spark, assert_native):
    rng = random.Random(2)
    shared_lines = generate_lines(rng, 30)
    long_passage = generate_lines(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "same line again\n" * 50,
        "\n" * 99,
        "\n".join(long_passage + long_passage),
    ]
    texts += [
        "\n".join(
            generate_lines(rng, n % 5) + shared_lines + generate_lines(rng, n % 3)
        )
        for n in range(60)
    ]
    docs = create_documents_df(spark, enumerate(texts))
    result = remove_repeated_chunks(docs)
    rows = result.orderBy("doc_id").collect()
    assert {row.doc_id: row.text for row in rows} == brute_force_deduplicate(docs)
    assert rows[-60].n_removed_lines == 0 and all(
        row.n_removed_lines >= 18 for row in rows[-59:]
    )
    assert_native(result)


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(7).cast("long"))
    first, second = (
        "\n".join(generate_lines(random.Random(seed), 2)) for seed in (1, 2)
    )
    result = remove_repeated_chunks(
        create_documents_df(spark, enumerate([first, second, second, first]))
    )
    assert [row.text for row in result.orderBy("doc_id").collect()] == [
        first,
        second,
        "",
        "",
    ]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    first, second = (
        "\n".join(generate_lines(random.Random(seed), 3)) for seed in (1, 2)
    )
    rows = [(None, first), (1, first), (1, first), (2, first), (2, second), (3, None)]
    result = remove_repeated_chunks(
        corpora.with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = [
        (None, "", 3),
        (1, first, 0),
        (1, first, 0),
        (2, "", 3),
        (2, second, 0),
        (3, "", 0),
    ]
    assert (
        result.select("doc_id", "text", "n_removed_lines")
        .orderBy("doc_id", "text")
        .collect()
        == expected
    )
    corpora.assert_preserves_conflicting_columns(result, replaced=["n_lines"])


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    result = jobs.run_line_deduplication(spark, sample_dir)
    expected = brute_force_deduplicate(jobs.read_documents(spark, sample_dir))
    assert dict(result.select("doc_id", "text").collect()) == expected
