"""Test line-level quality rules, document metrics and filtering decisions. All texts are synthetic."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

from offblock.llm import jobs, sql
from offblock.llm.quality import QualityRules
from tests.comparison import assert_same_table
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_sentence

LINES = {
    "A plain sentence.": None,
    "He asked: “why?”": None,
    "One sentence ends. The next was cut off in the": None,
    "これは文です。": None,
    "The steps are these:": None,
    "Prices rose by 5% & more in the course of the year.": None,
    " \t": None,
    "A heading without an end": "punctuation",
    "see example.org": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today***.": "punctuation",
    "Home | News | About us | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "ALL RIGHTS RESERVED.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "An essay can mention a privacy policy and still be prose. " * 5: None,
}


def test_detects_line_rule_violations(spark):
    lines = create_documents_df(spark, enumerate(LINES))
    assert (
        dict(lines.select("text", QualityRules().broken_rule(col("text"))).collect())
        == LINES
    )


def test_documents_are_cleaned_and_filtered_by_removed_fraction(spark):
    rng = random.Random(1)
    article = generate_sentence(rng, 60)
    menu = " | ".join(corpora.generate_words(rng, 60))
    article_with_boilerplate = f"Home | News | Login\n{article}\n\nAll rights reserved."
    texts = [article_with_boilerplate, f"{article}\n{menu}", "Short.", "so on. " * 40]
    docs = create_documents_df(
        spark, [*enumerate(texts), (None, article), (None, article), (9, None)]
    )
    assessments = (
        QualityRules()
        .assess(docs)
        .where("doc_id IS NOT NULL")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in assessments] == [False, False, True, True, True]
    assert [row.kept for row in assessments] == [True, False, False, False, False]
    assert assessments[0].n_navigation_lines == assessments[0].n_boilerplate_lines == 1
    assert assessments[-1].lost_share == 0
    assert assessments[1].lost_share == pytest.approx(
        len(menu) / (len(menu) + len(article))
    )
    assert QualityRules().clean(docs).orderBy("doc_id").collect() == [
        *[(None, article)] * 2,
        (0, article + "\n"),
    ]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, [(1, generate_sentence(random.Random(1), 60))])
    )
    corpora.assert_preserves_conflicting_columns(
        QualityRules().assess(docs), replaced=["N_WORDS", "kept"]
    )
    corpora.assert_preserves_conflicting_columns(QualityRules().clean(docs))
    assert QualityRules().assess(create_documents_df(spark, [])).collect() == []


def test_clean_evaluates_udf_once_without_shuffle(spark, sample_dir):
    plan = corpora.get_executed_plan(
        QualityRules().clean(jobs.read_documents(spark, sample_dir))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_metrics_for_edge_case_texts_match_sql(spark, tmp_path):
    repetition_cases = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\nx\n x\nx\r\n\n\n \n ",
        "a b",
        "c a b",
        "#*$%&|<>!",
    ]
    docs = create_documents_df(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *repetition_cases,
                generate_sentence(random.Random(1), 20_000) * 2,
            ]
        ),
    )
    for name in ("documents", "pages"):
        pq.write_table(docs.toArrow(), tmp_path / f"{name}.parquet")
    expected = corpora.run_in_duckdb(sql.QUALITY_MEASURES, tmp_path)
    assert_same_table(
        QualityRules().assess(docs).select(*expected.column_names).toArrow(), expected
    )


def test_job_matches_sql_and_labels(spark, sample_dir):
    assessments = jobs.evaluate_document_quality(spark, sample_dir)
    expected = corpora.run_in_duckdb(sql.QUALITY_MEASURES, sample_dir)
    assert_same_table(assessments.select(*expected.column_names).toArrow(), expected)
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled = assessments.where("NOT base_failed").join(labels, "doc_id")
    retention_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05
