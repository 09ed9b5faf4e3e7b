"""Tests that tree training on large datasets matches MLlib without densifying the feature vectors."""

import gc
import tracemalloc
from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from offblock.ml import blocks, models, tree_models, trees
from offblock.ml.encoding import Encoding
from offblock.ml.models import CLASSIFIERS, REGRESSORS
from offblock.ml.tree_models import Node


def make_encoded_flights(spark):
    df = spark.range(0, 12_000, numPartitions=2).selectExpr(
        "id AS flight_id",
        "randn(1) AS x",
        "int(rand(2) * 5) AS y",
        "1.0 AS flat",
        "string(id % 40) AS kind",
    )
    delay_minutes = expr(
        "int(9 * x * x + 3 * y + if(kind IN ('3', '7'), 40, 0) + 30 * rand(3))"
    )
    df = df.withColumn("dep_delay_new", delay_minutes).withColumn(
        "label", expr("int(dep_delay_new > 35)")
    )
    return Encoding.fit(
        df.where("kind != '9'"), ["x", "y", "flat"], ["kind"]
    ).transform(df)


@pytest.fixture(scope="module")
def encoded(spark):
    return make_encoded_flights(spark)


def collect_scores(model, learner, encoded_df) -> np.ndarray:
    score_fn = (
        models.with_score
        if learner.classes
        else partial(models.with_prediction, name="score")
    )
    return (
        score_fn(encoded_df, model)
        .orderBy("flight_id")
        .select("score")
        .toArrow()["score"]
        .to_numpy()
    )


def forbid_dense_fits(monkeypatch, *learners) -> None:
    monkeypatch.setattr(models, "_MIN_BLOCKED_ROWS", 1)
    for learner in learners:
        monkeypatch.setattr(
            learner.estimator,
            "_fit",
            lambda *_: pytest.fail("the rows were made dense"),
        )


@pytest.mark.parametrize(
    "learner",
    [
        CLASSIFIERS["tree"],
        CLASSIFIERS["tree"].using(impurity="entropy", minInfoGain=0.01),
        REGRESSORS["tree"].using(maxDepth=4),
        REGRESSORS["tree"].using(maxDepth=0),
        REGRESSORS["boosted"].using(maxIter=3),
    ],
)
def test_decision_trees_and_boosted_trees_match_mllib(monkeypatch, encoded, learner):
    expected = models.fit(learner, encoded)
    forbid_dense_fits(monkeypatch, learner)
    actual = models.fit(learner, encoded)
    assert np.allclose(
        collect_scores(actual, learner, encoded),
        collect_scores(expected, learner, encoded),
        rtol=1e-9,
    )
    assert np.allclose(
        actual.featureImportances.toArray(), expected.featureImportances.toArray()
    )


@pytest.mark.parametrize("learner", [CLASSIFIERS["forest"], REGRESSORS["forest"]])
def test_random_forest_accuracy_is_comparable_to_mllib(monkeypatch, encoded, learner):
    labels = encoded.orderBy("flight_id").select(learner.target).toArrow()[0].to_numpy()
    mllib_scores = collect_scores(models.fit(learner, encoded), learner, encoded)
    forbid_dense_fits(monkeypatch, learner)
    model = models.fit(learner, encoded)
    assert len(model.trees) == 50 and max(tree.depth for tree in model.trees) == 5
    assert (
        np.abs(collect_scores(model, learner, encoded) - labels).mean()
        < 1.1 * np.abs(mllib_scores - labels).mean()
    )


def test_split_thresholds_are_unaffected_by_garbage_collection(encoded):
    class ForceGcProxy:
        def __getattr__(self, name):
            gc.collect()
            return getattr(encoded, name)

    expected = tree_models.find_split_thresholds(encoded, [1], "label", 32, 1)[
        1
    ].tolist()
    assert (
        tree_models.find_split_thresholds(ForceGcProxy(), [1], "label", 32, 1)[
            1
        ].tolist()
        == expected
    )


@pytest.mark.parametrize("count", [300, 50_000])
def test_level_histograms_are_computed_in_bounded_memory(count):
    rng = np.random.default_rng(1)
    numeric = rng.integers(0, 4, (count, 40))
    target = rng.integers(0, 90, count)
    one_hot_indices = rng.integers(40, 44, (count, 1))
    block = trees._bin_block(
        blocks.Block(0, 0, numeric, one_hot_indices, {"minutes": target}),
        [np.arange(3) + 0.5] * 40,
    )
    builder = trees._TreeBuilder(
        {"labelCol": "minutes"}, 0, np.arange(40), np.arange(40, 43), 4
    )
    root = Node(0, 1)
    tracemalloc.start()
    histogram = builder._measure(block, [root], {root: builder._candidates(root)}, [])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    bin_mask = (numeric[:, :, None] == np.arange(4)).reshape(count, -1)
    indicators = np.hstack(
        [np.ones((count, 1)), one_hot_indices == np.arange(40, 43), bin_mask]
    )
    assert (histogram == np.array([target**0, target, target**2]) @ indicators).all()
    assert peak_bytes < 8 * 2**20


@pytest.mark.parametrize(
    "scale, passes", [(1, 1), (2**11, 2), (2**24, 3), (-1, 3), (0.5, 3)]
)
def test_histograms_are_exact_and_use_fewer_passes_for_small_integer_targets(
    monkeypatch, scale, passes
):
    rng = np.random.default_rng(2)
    add_calls = []
    original_add = np.add
    numeric = rng.integers(0, 4, (5000, 1))
    target = rng.integers(0, 90, 5000) * scale
    block = blocks.Block(
        0, 0, numeric, np.empty((5000, 0), np.uint8), {"minutes": target}
    )
    builder = trees._TreeBuilder(
        {"labelCol": "minutes"}, 0, np.arange(1), np.arange(0), 4
    )
    root = Node(0, 1)
    monkeypatch.setattr(
        np,
        "add",
        SimpleNamespace(at=lambda *args: add_calls.append(original_add.at(*args))),
    )
    binned = trees._bin_block(block, [np.arange(3) + 0.5])
    histogram = builder._measure(binned, [root], {root: builder._candidates(root)}, [])
    monkeypatch.undo()
    indicators = np.hstack([np.ones((5000, 1)), numeric == np.arange(4)])
    assert (histogram == np.array([target**0, target, target**2]) @ indicators).all()
    assert len(add_calls) == passes


def test_node_scans_only_candidate_categorical_columns(monkeypatch):
    rng, column_counts = np.random.default_rng(3), []
    one_hot_indices = rng.integers(0, 5, (4000, 6)) + np.arange(0, 30, 5)
    label = rng.integers(0, 2, 4000)
    # These rows are missing their first category, so the remaining indices shift left by one column.
    one_hot_indices[:50] = np.hstack([one_hot_indices[:50, 1:], np.full((50, 1), 30)])
    block = trees._bin_block(
        blocks.Block(0, 0, np.empty((4000, 0)), one_hot_indices, {"label": label}), []
    )
    builder = trees._TreeBuilder(
        {"labelCol": "label"}, 2, np.arange(0), np.arange(30), 1
    )
    root = Node(0, 1)
    root.position, root.children, candidates = (
        25,
        (Node(0, 2), Node(0, 3)),
        np.array([10, 14]),
    )

    def spy_sums_by_line(columns, *args):
        column_counts.append(len(columns))
        return blocks.sums_by_line(columns, *args)

    monkeypatch.setattr(trees, "sums_by_line", spy_sums_by_line)
    histogram = builder._measure(
        block, [root], {root.children[0]: (np.arange(0), candidates)}, []
    )
    indicators = np.hstack(
        [np.ones((4000, 1)), (one_hot_indices[:, :, None] == candidates).any(axis=1)]
    )
    assert (
        histogram
        == (np.array([label == 0, label == 1]) & (one_hot_indices != 25).all(axis=1))
        @ indicators
    ).all()
    assert column_counts == [2]
