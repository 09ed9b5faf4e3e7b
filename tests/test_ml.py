"""Encoding, metrics, model selection and held-out accuracy."""

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from offblock.ml import metrics
from offblock.ml.encoding import (
    Encoding,
    feature_names,
    vectors_from_arrays,
    drop_features,
)
from offblock.ml.models import (
    CLASSIFIERS,
    REGRESSORS,
    NoTrainingRowsError,
    fit,
    training_set,
)
from offblock.operators.ordering import Slices
from offblock.operators.sampling import class_counts
from offblock.plans import baselines, predictors, training
from offblock.plans.catalog import JOBS
from offblock.plans.features import MODEL
from offblock.plans.warehouse import Warehouse
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def sets(spark, sample_dir):
    return training.load_training_sets(Warehouse(spark, sample_dir))


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=500)
    scores = np.round(rng.normal(labels, 1), 1)
    rows = zip(labels.tolist(), scores.tolist(), (scores > 0.5).astype(float).tolist())
    return spark.createDataFrame(
        list(rows), "label int, score double, prediction double"
    )


def auc(df, score_col="score") -> float:
    return metrics.area_under_roc(df, [], "label", score_col).first().auc


def test_encoding_is_fitted_on_training_rows_only(spark):
    schema = "x double, flat double, lone double, kind string"
    train_rows = [
        (1.0, 0.1, 5.0, "b"),
        (2.0, 0.1, None, "b"),
        (3.0, 0.1, None, "c"),
        (None, 0.1, None, ""),
    ]
    encoding = Encoding.fit(
        spark.createDataFrame(train_rows, schema), ["x", "flat", "lone"], ["kind"]
    )
    test_rows = [(5.0, 9.0, 9.0, "c"), (None, None, None, "z"), (1.0, 0.1, 5.0, None)]
    encoded = encoding.transform(spark.createDataFrame(test_rows, schema))
    assert feature_names(encoded) == ["x", "flat", "lone", "kind=b", "kind=", "kind=c"]
    assert [
        (row.features.toArray().tolist(), row.hot_positions)
        for row in encoded.collect()
    ] == [
        ([3, 0, 0, 0, 0, 1], [5]),
        ([0, 0, 0, 0, 0, 0], []),
        ([-1, 0, 0, 0, 0, 0], []),
    ]
    assert drop_features(
        encoded, ["flat", "kind="]
    ).first().features.toArray().tolist() == [3, 0, 0, 1]


def test_metrics_match_mllib(scored):
    classification_metrics = metrics.classification_summary(
        scored, [], "label", "prediction"
    ).first()
    mllib_names = {
        "accuracy": "accuracy",
        "weighted_f1": "f1",
        "precision": "precisionByLabel",
        "recall": "recallByLabel",
    }
    for metric_name, mllib_name in mllib_names.items():
        evaluator = MulticlassClassificationEvaluator(
            metricName=mllib_name, metricLabel=1
        )
        assert classification_metrics[metric_name] == pytest.approx(
            evaluator.evaluate(scored)
        )
    regression_metrics = metrics.regression_summary(
        scored, [], "label", "score"
    ).first()
    for name in ("mae", "mse", "rmse", "r2"):
        evaluator = RegressionEvaluator(predictionCol="score", metricName=name)
        assert regression_metrics[name] == pytest.approx(evaluator.evaluate(scored))


def test_confusion_matrix_counts(spark):
    cells = {(1, 1): 4, (0, 1): 3, (1, 0): 2, (0, 0): 11}
    pairs = [cell for cell, count in cells.items() for _ in range(count)]
    df = spark.createDataFrame(pairs, "label int, guess int")
    assert metrics.classification_summary(df, [], "label", "guess").first()[-4:] == (
        4,
        3,
        2,
        11,
    )


@pytest.mark.parametrize("cuts", [(), (0.5,), (-9.0, -1.0, 0.0, 0.05, 1.0, 9.0)])
def test_auc_is_exact_for_any_score_partition_boundaries(scored, cuts):
    normalized_df = scored.withColumn("score", col("score") + 0.0)
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(normalized_df)
    actual = metrics.area_under_roc(scored, [], "label", "score", Slices(cuts)).first()
    assert actual.auc == pytest.approx(expected)


def test_only_training_rows_are_rebalanced_and_test_rows_never_sampled(sets):
    resampled_sets = sets.rebalanced("under").sampled(0.5)
    counts = class_counts(resampled_sets.train, "label")
    assert counts[0] == pytest.approx(counts[1], rel=0.2)
    assert resampled_sets.validation.count() == pytest.approx(
        sets.validation.count() / 2, rel=0.15
    )
    assert resampled_sets.test.count() == sets.test.count()


def test_vectors_can_be_rebuilt_from_their_arrays(sets):
    rebuilt = vectors_from_arrays(
        sets.validation.withColumnRenamed("features", "stored"), sets.train
    )
    assert all(row.features == row.stored for row in rebuilt.collect())


def test_fit_raises_on_empty_training_set(sets):
    with pytest.raises(NoTrainingRowsError):
        fit(CLASSIFIERS["tree"], sets.train.where(lit(False)))


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifiers_exceed_min_validation_auc(spark, sample_dir, sets, name):
    result = JOBS[f"{name}_delay_classifier"](spark, sample_dir)
    assert_same_rows(
        result.select("flight_id", "label"),
        sets.validation.select("flight_id", "label"),
    )
    assert result.where(
        "prediction != int(score > 0.5) OR NOT score BETWEEN 0 AND 1"
    ).isEmpty()
    assert auc(result) > 0.6


@pytest.mark.parametrize("name", REGRESSORS)
def test_regressors_exceed_min_validation_auc(spark, sample_dir, sets, name):
    result = JOBS[f"{name}_delay_regressor"](spark, sample_dir)
    assert result.count() == sets.validation.count()
    assert (
        auc(
            result.withColumn("label", expr("int(dep_delay_new >= 15)")),
            "predicted_minutes",
        )
        > 0.6
    )


def test_seeded_forests_do_not_depend_on_input_partitioning(sets):
    learner = CLASSIFIERS["forest"].using(numTrees=3)
    repartitioned_sets = sets._replace(train=sets.train.repartition(5))
    assert_same_rows(
        predictors.fit_and_classify(learner, repartitioned_sets),
        predictors.fit_and_classify(learner, sets),
    )


def test_seeded_forests_do_not_depend_on_the_number_of_cores(spark, sets, monkeypatch):
    scores = []
    for cores in (1, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        doubled_sets = sets._replace(train=sets.train.union(sets.train))
        scores.append(
            predictors.fit_and_classify(
                CLASSIFIERS["forest"].using(numTrees=3), doubled_sets
            )
        )
    assert_same_rows(*scores)


def test_nested_training_set_does_not_unpersist_outer_cache(sets):
    with training_set(sets.train) as outer_df:
        with training_set(sets.train):
            pass
        assert outer_df.storageLevel.useMemory


def test_three_outcome_classifier_probabilities_and_auc(spark, sample_dir):
    result = predictors.three_outcome_classifier(spark, sample_dir)
    result_pdf = result.toPandas()
    probabilities = result_pdf[["p_on_time", "p_delayed", "p_cancelled"]].to_numpy()
    assert set(result_pdf.label) == {0, 1, 2} and np.allclose(
        probabilities.sum(axis=1), 1
    )
    assert (result_pdf.prediction == probabilities.argmax(axis=1)).all()
    assert auc(result.withColumn("label", expr("int(label = 0)")), "p_on_time") > 0.6


def test_final_predictor_estimates_minutes_only_for_predicted_delays(
    spark, sample_dir, sets
):
    result = predictors.classify_then_regress(spark, sample_dir)
    report = predictors.build_final_report(result)
    assert (
        result.where("(prediction = 0) != isnull(predicted_minutes)").isEmpty()
        and auc(result) > 0.6
    )
    assert sum(row.rows for row in report.confusion.collect()) == sets.test.count()
    assert report.minutes.first().rows == result.where("prediction = 1").count() > 0


def test_final_predictor_slice_counts_sum_to_total(spark, sample_dir):
    correct_count = (
        predictors.classify_then_regress(spark, sample_dir)
        .where("prediction = label")
        .count()
    )
    slices = predictors.final_predictor_errors(spark, sample_dir).where(
        "dimension != 'delay_cause'"
    )
    assert [row[1] for row in slices.groupBy("dimension").sum("correct").collect()] == [
        correct_count
    ] * 5


def test_stacking_preserves_baseline_predictions(spark, sample_dir):
    result = predictors.predicted_class_as_feature(spark, sample_dir)
    baseline_df = predictors.linear_delay_regressor(spark, sample_dir)
    abs_diff = F.abs(col("plain_minutes") - col("predicted_minutes"))
    assert result.join(baseline_df, "flight_id").agg(F.max(abs_diff)).first()[0] < 1e-6
    assert (
        auc(
            result.withColumn("label", expr("int(dep_delay_new >= 15)")),
            "stacked_minutes",
        )
        > 0.6
    )


def test_aircraft_delay_history_ranks_among_top_features(spark, sample_dir, sets):
    tree_importances = (
        predictors.tree_feature_importance(spark, sample_dir)
        .orderBy("importance_rank")
        .collect()
    )
    assert len(tree_importances) == len(feature_names(sets.train))
    assert sum(row.importance for row in tree_importances) == pytest.approx(1)
    assert "perc_delays_last1d" in [row.feature for row in tree_importances[:3]]
    top_forest_features = predictors.forest_feature_importance(spark, sample_dir).where(
        "importance_rank <= 3"
    )
    assert "perc_delays_last1d" in [
        row.feature for row in top_forest_features.collect()
    ]
    weights = predictors.linear_feature_weights(spark, sample_dir)
    assert weights.where("feature = 'perc_delays_last1d'").first().minutes > 0


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_logistic_weights_match_newtons_method(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = (
        training.load_training_sets(Warehouse(spark, data_dir))
        .train.select("features", "label")
        .collect()
    )
    x = np.array([row.features.toArray() for row in rows])
    y = np.array([row.label for row in rows])
    stddevs = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0, ddof=1), np.inf)
    x = np.column_stack([x / stddevs, np.ones(len(x))])
    penalty = np.append(np.full(len(stddevs), 0.2), 0)
    weights = np.zeros(x.shape[1])
    for _ in range(10):
        probabilities = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * probabilities * (1 - probabilities)) @ x / len(x) + np.diag(
            penalty
        )
        weights -= np.linalg.solve(
            hessian, x.T @ (probabilities - y) / len(x) + penalty * weights
        )
    actual = (
        predictors.logistic_feature_weights(spark, data_dir)
        .orderBy("feature_position")
        .collect()
    )
    assert [row.odds_ratio for row in actual] == pytest.approx(
        np.exp(weights[:-1]), abs=1e-6
    )


def test_baselines_outperform_constant_predictors_on_training_set(
    spark, sample_dir, sets
):
    split_metrics = {
        row.split_name: row
        for row in baselines.baseline_comparison(spark, sample_dir).collect()
    }
    counts = class_counts(sets.validation, "label")
    assert split_metrics["validation"].majority_accuracy == pytest.approx(
        counts[0] / (counts[0] + counts[1])
    )
    assert split_metrics["train"].linear_rmse < split_metrics["train"].constant_rmse
    assert (
        split_metrics["train"].logistic_accuracy
        > split_metrics["train"].majority_accuracy
    )


def test_reduced_feature_comparison(spark, sample_dir):
    full, reduced = (
        baselines.reduced_feature_comparison(spark, sample_dir)
        .orderBy("feature_set")
        .collect()
    )
    assert full.feature_count - reduced.feature_count == 10 and full.mae != reduced.mae
    assert full.auc == pytest.approx(
        auc(predictors.logistic_delay_classifier(spark, sample_dir))
    )
    assert reduced.auc > 0.6
