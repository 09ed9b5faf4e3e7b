"""Model quality on held-out years of over 5,000 flights each."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from offblock import domain
from offblock.ml import metrics
from offblock.plans.catalog import JOBS
from offblock.plans.training import load_training_sets
from offblock.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def sets(spark, large_dir):
    splits = load_training_sets(Warehouse(spark, large_dir))
    assert min(splits.validation.count(), splits.test.count()) >= 5000
    return splits


def compute_mean_baseline_mae(train_df, flights) -> float:
    mean = train_df.agg(avg("dep_delay_new")).first()[0]
    return flights.agg(avg(F.abs(col("dep_delay_new") - mean))).first()[0]


@pytest.mark.parametrize("name", ["logistic", "tree", "forest", "neural"])
def test_classifiers_meet_min_auc(spark, large_dir, name):
    predictions_df = JOBS[f"{name}_delay_classifier"](spark, large_dir)
    assert (
        metrics.area_under_roc(predictions_df, [], "label", "score").first().auc >= 0.65
    )


@pytest.mark.parametrize("name", ["linear", "tree", "forest", "boosted"])
def test_regressors_outperform_mean_baseline(spark, large_dir, sets, name):
    predictions_df = JOBS[f"{name}_delay_regressor"](spark, large_dir)
    mae = (
        metrics.regression_summary(
            predictions_df, [], "dep_delay_new", "predicted_minutes"
        )
        .first()
        .mae
    )
    assert mae < compute_mean_baseline_mae(sets.train, sets.validation)


def test_weather_imputation_outperforms_constant_baselines_on_held_out_years(
    spark, large_dir, sets
):
    imputed_df = JOBS["impute_weather_by_model"](spark, large_dir)

    def collect_matrices(flights) -> list[np.ndarray]:
        table = (
            imputed_df.join(flights, "flight_id", "semi")
            .select("known", "estimates", "filled")
            .toArrow()
        )
        return [
            column.combine_chunks().flatten().to_numpy(False).reshape(len(column), -1)
            for column in table
        ]

    train_means = np.nanmean(collect_matrices(sets.train)[0], axis=0)
    observed, estimates, filled = collect_matrices(sets.validation.union(sets.test))
    assert (
        np.isfinite(estimates).all()
        and (filled == np.where(np.isnan(observed), estimates, observed)).all()
    )
    mae_ratios = np.nanmean(abs(estimates - observed), axis=0) / np.nanmean(
        abs(train_means - observed), axis=0
    )
    for name, ratio in zip(domain.WEATHER_FEATURES, mae_ratios):
        assert ratio < 0.5 or not name.endswith(("temperature", "humidity")), name
    sky_layers = estimates[:, len(domain.READINGS) :]
    assert (sky_layers >= 0).all() and (sky_layers % 1 == 0).all()
    overcast_index = domain.WEATHER_FEATURES.index("sky_ovc")
    assert (observed[:, overcast_index] == estimates[:, overcast_index]).sum() > (
        observed[:, overcast_index] == 0
    ).sum()
