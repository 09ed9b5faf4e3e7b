"""Test that each pipeline stage processes the previous stage's output and handles edge-case rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from offblock.llm import jobs
from offblock.llm.segments import resolve_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_sentence

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    article = generate_sentence(rng, 200)
    page_body = generate_sentence(rng, 80)
    multiline_text = "\n".join(generate_sentence(rng, 10) for _ in range(30))
    texts = [
        article,
        "Too short.",
        f"Home | News | Login\n{page_body}",
        multiline_text,
        multiline_text,
        f"{article} One more word.",
    ]
    texts += [generate_sentence(rng, 60) for _ in range(40)]
    rows = [
        (n, text, "en", "a" if n < 6 else "b", len(text))
        for n, text in enumerate(texts)
    ]
    spark.createDataFrame(rows, jobs.DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    docs = jobs.read_documents(spark, str(tmp_path))
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.columns == COLUMNS and docs.where("n_chars != length(text)").isEmpty()
        )
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs.collect())

    dropped_ids = [
        set(range(len(texts))) - {row.doc_id for row in result} for result in results
    ]
    assert dropped_ids == [{1}, {1, 4}, *[{1, 4, 5}] * 3]
    cleaned_texts = {row.doc_id: row.text for row in results[3]}
    copies = Counter(row.doc_id for row in results[3])
    assert (
        cleaned_texts[2] == page_body
        and copies[0] == 2
        and {copies[n] for n in range(6, 46)} == {1, 2}
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    assert Counter(row.doc_id for row in results[4]) == copies
    for row in results[4]:
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == tokenizer.encode(cleaned_texts[row.doc_id]).ids
        )
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), docs)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    texts = [generate_sentence(random.Random(1), 60), *EDGE_CASE_TEXTS]
    rows = [(n or None, text, None, None, None) for n, text in enumerate(texts)]
    docs = corpora.with_conflicting_columns(
        spark.createDataFrame(rows * 2, jobs.DOCUMENTS_SCHEMA)
    )
    assert stage(spark, docs, "").where("doc_id IS NULL").count() >= 2
    assert stage(spark, docs.where(lit(False)), "").collect() == []
