"""Test water-filling allocation against exact arithmetic, and check that the source mix meets its targets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from offblock.llm import jobs
from offblock.llm.mixing import Mixture
from tests.comparison import assert_same_rows
from tests.llm import corpora

SCHEMA = "doc_id long, text string, source string"


def compute_exact_targets(
    sizes: dict, weights: dict, budget: Fraction, max_epochs: int
) -> dict:
    capped: set = set()
    while len(capped) < len(sizes):
        remaining_budget = budget - sum(max_epochs * sizes[source] for source in capped)
        level = remaining_budget / sum(
            weights[source] for source in sizes if source not in capped
        )
        newly_capped = {
            source
            for source in sizes
            if weights[source] * level > max_epochs * sizes[source]
        } - capped
        if not newly_capped:
            break
        capped |= newly_capped
    return {
        source: (
            max_epochs * sizes[source] if source in capped else weights[source] * level
        )
        for source in sizes
    }


def assert_meets_targets(rows: list, epochs: Fraction) -> None:
    sizes = Counter()
    allocated = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        allocated[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = compute_exact_targets(sizes, weights, epochs * sizes.total(), 2)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        assert (
            abs(allocated[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def docs(spark):
    """Skewed documents: one source has a third of the rows; others are tiny or have null, empty or non-BMP names."""
    rng = random.Random(1)
    sources = ["hot"] * 4 + [None, "", "Z", "a", "é", "\uffff", "😀", "b"]
    rows = [(n, "w " * rng.randrange(200), rng.choice(sources)) for n in range(900)]
    rows += [
        (900, None, "wordless"),
        (901, "one", "tiny"),
        (902, "w\n" * 50_000, "long"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("epochs", [Fraction(3, 10), Fraction(19, 10), Fraction(3)])
def test_allocation_meets_capped_source_targets(docs, assert_native, epochs):
    result = Mixture((5, 2, 1), float(epochs)).allocate(docs)
    assert result.count() == docs.count()
    assert_meets_targets(result.collect(), epochs)
    assert_native(result)


def test_sample_matches_allocation_and_depends_on_seed_not_partitioning(docs):
    mixture = Mixture({"hot": 3, None: 1, "a": 0, "absent": 9}, epochs=0.5)
    allocation = mixture.allocate(docs)
    copies = {
        row.doc_id: row.copies for row in allocation.where("copies > 0").collect()
    }
    sample = mixture.sample(docs.repartition(5)).collect()
    expected = [
        (doc_id, epoch) for doc_id in sorted(copies) for epoch in range(copies[doc_id])
    ]
    assert sorted((row.doc_id, row.epoch) for row in sample) == expected
    assert {row.source for row in sample} == {"hot", None}
    assert (
        not Mixture(mixture.weights, 0.5, seed=1)
        .allocate(docs)
        .subtract(allocation)
        .isEmpty()
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, "a b", "s"), (None, "c", "s"), (1, "d e f", "s"), (1, "d e f", "s")]
    sample = Mixture([1], 2).sample(
        corpora.with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert Counter(sample.select("doc_id", "text", "source").collect()) == Counter(
        rows * 2
    )
    corpora.assert_preserves_conflicting_columns(sample, replaced=["epoch"])


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert Mixture([1]).allocate(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="negative"):
        Mixture({"a": -1})


def test_job_meets_targets_and_is_deterministic(spark, sample_dir):
    result = jobs.compute_source_mix(spark, sample_dir)
    assert_meets_targets(result.collect(), Fraction(3, 2))
    assert_same_rows(jobs.compute_source_mix(spark, sample_dir), result)
