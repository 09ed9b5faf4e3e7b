"""Standalone and chained models, trained on earlier years and applied to a later one."""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, avg, col, get, when

from offblock import domain
from offblock.concurrency import map_concurrently
from offblock.ml.encoding import feature_names, append_feature
from offblock.ml.explain import (
    to_feature_table,
    feature_deviations,
    with_importance_rank,
)
from offblock.ml.metrics import confusion_counts, regression_summary
from offblock.ml.models import (
    CLASSIFIERS,
    REGRESSORS,
    Learner,
    fit,
    with_probabilities,
    with_prediction,
    with_score,
)
from offblock.ml.search import fit_all
from offblock.operators.sampling import class_counts
from offblock.plans.clean import CLEAN
from offblock.plans.evaluation import slice_errors
from offblock.plans.training import (
    VECTORS,
    TrainingSets,
    load_training_sets,
    filter_training_years,
)
from offblock.plans.warehouse import Warehouse
from offblock.sources.stored import materialize

log = logging.getLogger(__name__)


class FinalReport(NamedTuple):
    """Evaluation metrics for the two-stage predictor on the test year."""

    confusion: DataFrame
    minutes: DataFrame


def fit_and_classify(learner: Learner, splits: TrainingSets) -> DataFrame:
    """Fit a classifier on the training set and score the validation set."""
    scored_df = with_score(splits.validation, fit(learner, splits.train))
    return scored_df.select("flight_id", "label", "score", "prediction")


def fit_and_predict_minutes(learner: Learner, splits: TrainingSets) -> DataFrame:
    """Fit a regressor on the training set and predict delay minutes for the validation set."""
    model = fit(learner, splits.train)
    if isinstance(model, LinearRegressionModel):
        weights = zip(feature_names(splits.train), model.coefficients.toArray())
        log.info(
            "coefficients: %s",
            ", ".join(f"{name} {weight:.4g}" for name, weight in weights),
        )
    scored_df = with_prediction(splits.validation, model, "predicted_minutes")
    return scored_df.select("flight_id", "dep_delay_new", "predicted_minutes")


def _sets(spark: SparkSession, data_dir: str) -> TrainingSets:
    return load_training_sets(Warehouse(spark, data_dir))


def logistic_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the validation year's delays with regularised logistic regression."""
    return fit_and_classify(CLASSIFIERS["logistic"], _sets(spark, data_dir))


def tree_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the validation year's delays with a decision tree."""
    return fit_and_classify(CLASSIFIERS["tree"], _sets(spark, data_dir))


def forest_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the validation year's delays with a random forest."""
    return fit_and_classify(CLASSIFIERS["forest"], _sets(spark, data_dir))


def neural_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the validation year's delays with a small neural network."""
    return fit_and_classify(CLASSIFIERS["neural"], _sets(spark, data_dir))


def linear_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the validation year's delay minutes with an elastic net, logging its coefficients."""
    return fit_and_predict_minutes(REGRESSORS["linear"], _sets(spark, data_dir))


def tree_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the validation year's delay minutes with a regression tree."""
    return fit_and_predict_minutes(REGRESSORS["tree"], _sets(spark, data_dir))


def forest_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the validation year's delay minutes with a random forest."""
    return fit_and_predict_minutes(REGRESSORS["forest"], _sets(spark, data_dir))


def boosted_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the validation year's delay minutes with gradient-boosted trees."""
    return fit_and_predict_minutes(REGRESSORS["boosted"], _sets(spark, data_dir))


def three_outcome_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each flight in the validation year is on time, delayed or cancelled."""
    flights = Warehouse(spark, data_dir).table(VECTORS)
    probability_columns = ("p_on_time", "p_delayed", "p_cancelled")
    model = fit(
        CLASSIFIERS["logistic"].for_classes(len(probability_columns)),
        filter_training_years(flights),
    )
    predicted_class = array_position("chances", array_max("chances")) - 1
    return with_probabilities(
        flights.where(col("year") == domain.VALIDATION_YEAR), model
    ).select(
        "flight_id",
        "label",
        *[
            get("chances", label).alias(name)
            for label, name in enumerate(probability_columns)
        ],
        predicted_class.cast("int").alias("prediction"),
    )


def classify_then_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the final predictor: a tree classifies test-year delays, then a linear model predicts minutes.

    Both models train on all earlier years. The regressor trains only on delayed flights, since its
    output is only used for predicted delays.
    """
    splits = _sets(spark, data_dir)
    train_df = splits.train.unionByName(splits.validation)
    delayed_df = train_df.where(col("label") == domain.DELAYED)
    training_tasks = [
        (CLASSIFIERS["tree"], train_df),
        (REGRESSORS["linear"], train_df if delayed_df.isEmpty() else delayed_df),
    ]
    classifier, regressor = map_concurrently(
        spark, lambda task: fit(*task), training_tasks
    )
    predictions = with_prediction(
        with_score(splits.test, classifier), regressor, "minutes"
    ).select(
        "flight_id",
        "label",
        "dep_delay_new",
        "score",
        "prediction",
        when(col("prediction") == 1, col("minutes")).alias("predicted_minutes"),
    )
    predictions = materialize(predictions, "predictions")
    for name, metrics_df in build_final_report(predictions)._asdict().items():
        log.info("test %s: %s", name, metrics_df.toArrow().to_pylist())
    return predictions


def build_final_report(predicted: DataFrame) -> FinalReport:
    """Evaluate ``classify_then_regress``: confusion matrix and regression error on predicted delays."""
    predicted_delays = predicted.where(col("prediction") == 1)
    return FinalReport(
        confusion_counts(predicted, [], "label", "prediction"),
        regression_summary(predicted_delays, [], "dep_delay_new", "predicted_minutes"),
    )


def final_predictor_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the final predictor's missed delays by airport type, cause, state, month and weekday."""
    predictions = classify_then_regress(spark, data_dir)
    predicted_labels = predictions.select(
        "flight_id", col("prediction").alias("predicted_label")
    )
    flights = (
        Warehouse(spark, data_dir).table(CLEAN).where(col("year") == domain.TEST_YEAR)
    )
    return slice_errors(predicted_labels.join(flights, "flight_id"))


def predicted_class_as_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether stacking the neural network's predicted class improves the linear regressor."""
    splits = _sets(spark, data_dir)
    linear_learner = REGRESSORS["linear"]
    classifier, baseline_model = fit_all(
        [CLASSIFIERS["neural"], linear_learner], splits.train
    )

    def with_predicted_class(flights: DataFrame) -> DataFrame:
        return append_feature(with_score(flights, classifier), "prediction")

    stacked_model = fit(linear_learner, with_predicted_class(splits.train))
    scored_df = with_predicted_class(
        with_prediction(splits.validation, baseline_model, "plain_minutes")
    )
    prediction_columns = ["plain_minutes", "stacked_minutes"]
    comparison_df = materialize(
        with_prediction(scored_df, stacked_model, "stacked_minutes").select(
            "flight_id", "dep_delay_new", "prediction", *prediction_columns
        ),
        "predictions",
    )
    mae_exprs = [
        avg(F.abs(col(name) - col("dep_delay_new"))).alias(name)
        for name in prediction_columns
    ]
    log.info("mean absolute error: %s", comparison_df.agg(*mae_exprs).first().asDict())
    return comparison_df


def _compute_feature_importances(learner: Learner, train: DataFrame) -> DataFrame:
    importances = fit(learner, train).featureImportances.toArray()
    return with_importance_rank(
        to_feature_table(
            train.sparkSession, feature_names(train), importances, "importance"
        )
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by impurity-based importance in the decision tree classifier."""
    return _compute_feature_importances(
        CLASSIFIERS["tree"], _sets(spark, data_dir).train
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by impurity-based importance, averaged over the random forest's trees."""
    return _compute_feature_importances(
        CLASSIFIERS["forest"], _sets(spark, data_dir).train
    )


def logistic_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's odds ratio for a delay, per standard deviation.

    The logistic model runs to convergence here, so the weights do not depend on the optimiser.
    """
    train = _sets(spark, data_dir).train
    if len(class_counts(train, "label")) < 2:
        return to_feature_table(spark, [], [], "odds_ratio")
    model = fit(CLASSIFIERS["logistic"].using(maxIter=500, tol=1e-12), train)
    weights = model.coefficients.toArray() * feature_deviations(train)
    return to_feature_table(spark, feature_names(train), np.exp(weights), "odds_ratio")


def linear_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's coefficients, in delay minutes per unit of each feature."""
    train = _sets(spark, data_dir).train
    weights = fit(REGRESSORS["linear"], train).coefficients.toArray()
    return to_feature_table(spark, feature_names(train), weights, "minutes")
