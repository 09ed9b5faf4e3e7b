"""Compare the linear models with constant baselines and with reduced-feature variants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from offblock import domain
from offblock.concurrency import map_concurrently
from offblock.ml.encoding import feature_names, drop_features
from offblock.ml.metrics import (
    area_under_roc,
    binary_metric_aggregates,
    classification_summary,
    regression_metric_aggregates,
    regression_summary,
)
from offblock.ml.models import (
    CLASSIFIERS,
    REGRESSORS,
    Learner,
    with_prediction,
    with_score,
)
from offblock.ml.search import fit_all
from offblock.operators.layout import union_with_source
from offblock.plans.training import (
    VECTORS,
    filter_departed,
    load_training_sets,
    with_split,
)
from offblock.plans.warehouse import Warehouse
from offblock.sources.stored import materialize
from offblock.sources.tables import create_literal_table

_NO_REGULARISATION = {"maxIter": 10, "regParam": 0, "elasticNetParam": 0}

TUNED_LEARNERS = (CLASSIFIERS["logistic"], REGRESSORS["linear"])
UNREGULARISED_LEARNERS = (
    CLASSIFIERS["logistic"].using(**_NO_REGULARISATION),
    # One-hot encoded features are collinear, so without regularisation the normal equations are singular.
    REGRESSORS["linear"].using(**_NO_REGULARISATION, solver="l-bfgs"),
)


def _fit_and_predict(
    learners: Sequence[Learner], train: DataFrame, flights: DataFrame
) -> DataFrame:
    """Fit a classifier and a regressor, and return their predictions with the flights' actual outcomes."""
    classifier, regressor = fit_all(learners, train)
    predictions = with_prediction(with_score(flights, classifier), regressor, "minutes")
    return predictions.select(
        "split_name", "label", "dep_delay_new", "score", "prediction", "minutes"
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unregularised logistic and linear models with majority-class and mean baselines."""
    warehouse = Warehouse(spark, data_dir)
    train = load_training_sets(warehouse).train
    flights = with_split(filter_departed(warehouse.table(VECTORS))).where(
        col("year") < domain.TEST_YEAR
    )
    predictions = _fit_and_predict(UNREGULARISED_LEARNERS, train, flights)
    delay_rate, mean_delay = train.agg(avg("label"), avg("dep_delay_new")).first()
    baselines = {"majority": lit(int(delay_rate > 0.5)), "constant": lit(mean_delay)}

    def prefix_metrics(
        model: str, metrics: dict[str, Column], *names: str
    ) -> list[Column]:
        return [metrics[name].alias(f"{model}_{name}") for name in names or metrics]

    return (
        predictions.withColumns(baselines)
        .groupBy("split_name")
        .agg(
            count("*").alias("flights"),
            *prefix_metrics(
                "majority", binary_metric_aggregates("label", "majority"), "accuracy"
            ),
            *prefix_metrics(
                "constant",
                regression_metric_aggregates("dep_delay_new", "constant"),
                "mae",
                "rmse",
            ),
            *prefix_metrics(
                "logistic", binary_metric_aggregates("label", "prediction")
            ),
            *prefix_metrics(
                "linear", regression_metric_aggregates("dep_delay_new", "minutes")
            ),
        )
    )


def reduced_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic and linear models with and without the redundant weather features."""
    train, validation, _ = load_training_sets(Warehouse(spark, data_dir))
    exclusions = {
        "full": [],
        "reduced": domain.prefix_with_sides(domain.REDUNDANT_READINGS),
    }

    def predict_without(features: Sequence[str]) -> DataFrame:
        return _fit_and_predict(
            TUNED_LEARNERS,
            drop_features(train, features),
            drop_features(validation, features),
        )

    predictions_by_set = dict(
        zip(exclusions, map_concurrently(spark, predict_without, exclusions.values()))
    )
    predictions = materialize(
        union_with_source(predictions_by_set, "feature_set"), "predictions"
    )

    num_features = len(feature_names(train))
    split_counts = {
        "train_flights": train.count(),
        "validation_flights": validation.count(),
    }
    rows = [
        {
            "feature_set": name,
            "feature_count": num_features - len(excluded),
            **split_counts,
        }
        for name, excluded in exclusions.items()
    ]
    schema = "feature_set string, feature_count int, train_flights bigint, validation_flights bigint"
    keys = ["feature_set"]
    return (
        create_literal_table(spark, rows, schema)
        .join(
            classification_summary(predictions, keys, "label", "prediction"),
            keys,
            "left",
        )
        .join(area_under_roc(predictions, keys, "label", "score"), keys, "left")
        .join(
            regression_summary(predictions, keys, "dep_delay_new", "minutes"),
            keys,
            "left",
        )
        .select(
            *keys, "feature_count", *split_counts, "weighted_f1", "auc", "mae", "rmse"
        )
    )
