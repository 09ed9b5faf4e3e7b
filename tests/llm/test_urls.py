"""Compare the range join of URLs and rules with brute-force matching. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from offblock.llm import jobs, sql
from offblock.llm.urls import apply_url_rules
from tests.comparison import assert_same_table
from tests.llm import corpora

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = (
    None,
    "",
    *"a.com/x :// x://A.Com x://com?/x x://É.com/X#/y x://a.com./x x://acom/x".split(),
)


def brute_force_match_url(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    _, _, verdict, rule = max(matches, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def test_nested_rules_match_brute_force_without_partition_skew(spark):
    rng = random.Random(1)

    def generate_host() -> str:
        labels = rng.choices(["a", "a-b", "ab", "😀"], k=rng.randrange(4))
        return ".".join([*labels, rng.choice(["com", "co"])])

    def generate_path() -> str:
        return "".join(rng.choices(["/", "/x", "/xy"], k=rng.randrange(4)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        *EDGE_CASE_URLS,
        "x://a.com/" + "x" * 200_000,
        *["https://ab.a.com/x/xy"] * 1500,
    ]
    urls += [
        f"http://{generate_host().upper()}{generate_path()}?to=y://b"
        for _ in range(1500)
    ]
    pages = [*enumerate(urls), (None, urls[-1]), (None, urls[-1])]
    result = apply_url_rules(
        spark.createDataFrame(pages, PAGES), spark.createDataFrame(rules, RULES)
    )
    rows = result.withColumn("task", spark_partition_id()).collect()
    expected = Counter(
        (*page, *brute_force_match_url(page[1], rules)) for page in pages
    )
    assert Counter(row[:-1] for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < len(pages) / 3


def test_handles_edge_case_rules_and_conflicting_columns(spark):
    pages = corpora.with_conflicting_columns(
        spark.createDataFrame([(1, "x://a.org"), (2, None)], PAGES)
    )
    rules = [
        (None, "", "allow"),
        ("", None, "allow"),
        ("a.org", "", None),
        ("ORG", None, "allow"),
    ]
    result = apply_url_rules(
        pages, spark.createDataFrame(rules, RULES), default="block"
    )
    verdicts = result.select("page_id", "rule", "verdict").collect()
    assert sorted(verdicts) == [(1, "org", "allow"), (2, None, "block")]
    corpora.assert_preserves_conflicting_columns(result, replaced=["host", "rule"])
    with pytest.raises(PythonException, match="unknown verdict"):
        apply_url_rules(
            pages, spark.createDataFrame([("org", "/", "maybe")], RULES)
        ).collect()


def test_handles_empty_pages_or_rules(spark):
    pages = spark.createDataFrame([(1, "x://a/")], PAGES)
    rules = spark.createDataFrame([("a", "/", "block")], RULES)
    assert apply_url_rules(pages.limit(0), rules).collect() == []
    assert apply_url_rules(pages.limit(0), rules.limit(0)).collect() == []
    assert apply_url_rules(pages, rules.limit(0)).first()[-2:] == (None, "allow")


def test_job_matches_sql(spark, sample_dir):
    expected = corpora.run_in_duckdb(sql.URL_VERDICTS, sample_dir)
    assert_same_table(jobs.classify_page_urls(spark, sample_dir).toArrow(), expected)
