"""Token files store exactly the reference tokenizer's IDs, preserve order and support random access."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from offblock.llm import jobs
from offblock.llm.segments import resolve_tokenizer_path
from offblock.llm.token_files import (
    TokenFile,
    read_documents,
    read_manifest,
    write_token_files,
)
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df

LENGTH = 8
# The end-of-document ID (0) also encodes "!", and the long text spans many record batches.
TEXTS = [*EDGE_CASE_TEXTS, "! !!", "so on " * 30_000, *["a b c"] * 300]
ROWS = [(None, "no id"), *enumerate(TEXTS, -5), (999, "twice"), (999, "twice")]


def expected_documents(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    documents = []
    start = 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        documents.append((doc_id, start, len(token_ids), token_ids))
        start += len(token_ids)
    return documents


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a data%20set"
    docs = corpora.with_conflicting_columns(create_documents_df(spark, ROWS))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        docs, str(path), resolve_tokenizer_path(jobs.BYTE_TOKENIZER), 0, LENGTH
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return path


def test_read_documents_preserves_order_and_ignores_orphaned_shards(spark, folder):
    shutil.copy(next(folder.glob("*.arrow")), folder / "shard-000000-unfinished.arrow")
    assert read_documents(spark, str(folder)).orderBy(
        "start"
    ).collect() == expected_documents(ROWS)


def test_sequences_are_fixed_length_zero_copy_views_with_only_padding_masked(
    spark, folder
):
    shards = read_manifest(spark, str(folder)).orderBy("shard").collect()
    token_ids = []
    assert len(shards) > 3
    for shard in shards:
        assert shard.start == len(token_ids) and shard.n_sequences == -(
            -shard.n_tokens // LENGTH
        )
        with TokenFile(str(folder / shard.file)) as token_file:
            allocated_bytes = pa.total_allocated_bytes()
            sequences = [
                token_file[index] for index in reversed(range(len(token_file)))
            ][::-1]
            assert (
                pa.total_allocated_bytes() <= allocated_bytes
                and len(token_file) == shard.n_sequences
            )
            for sequence, mask in sequences:
                assert (
                    len(sequence) == len(mask) == LENGTH and sequence.dtype == np.uint16
                )
                token_ids += sequence[mask.to_pylist()].tolist()
    assert token_ids == [
        token for document in expected_documents(ROWS) for token in document[3]
    ]


def test_handles_token_ids_above_uint16_and_empty_input(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    write_token_files(
        create_documents_df(spark, [(1, None)]),
        f"{tmp_path}/wide",
        tokenizer_path,
        end_id=70_000,
    )
    assert read_documents(spark, f"{tmp_path}/wide").collect() == [(1, 0, 1, [70_000])]
    assert (
        write_token_files(
            create_documents_df(spark, []), f"{tmp_path}/none", tokenizer_path, 0
        ).collect()
        == []
    )
    assert read_documents(spark, f"{tmp_path}/none").collect() == []


def test_job_matches_reference_tokenizer(spark, sample_dir):
    docs = (
        jobs.read_documents(spark, sample_dir)
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4")))
        for row in expected_documents(docs)
    ]
    assert (
        sorted(jobs.run_token_file_round_trip(spark, sample_dir).collect()) == expected
    )
