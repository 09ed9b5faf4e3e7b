"""Hyperparameter searches keep cached data within memory limits and avoid redundant model fits."""

import threading
import time

import pytest
from pyspark.sql.functions import expr

from offblock import concurrency
from offblock.ml import models
from offblock.ml.encoding import Encoding
from offblock.ml.models import CLASSIFIERS


@pytest.fixture(scope="module")
def encoded(spark):
    df = spark.range(0, 400, numPartitions=2).selectExpr(
        "id AS flight_id",
        "double(id % 20) AS x",
        "string(id % 3) AS kind",
        "int(id % 20 > 14) AS label",
    )
    df = df.withColumn("dep_delay_new", expr("int(x * x + 50 * (flight_id % 3))"))
    return Encoding.fit(df, ["x"], ["kind"]).transform(df)


def test_failed_fit_releases_cache_reservation(spark):
    with pytest.raises(ValueError), concurrency.reserved_cache(spark, 2**60):
        raise ValueError
    assert (
        not concurrency._reservations and concurrency.get_cache_capacity(spark) > 2**27
    )


def test_linear_model_uses_one_partition_per_core_for_large_training_set(
    monkeypatch, encoded
):
    learner = CLASSIFIERS["logistic"]
    partition_counts = []
    original_fit = learner.estimator._fit

    def fit_spy(estimator, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(estimator, df)

    monkeypatch.setattr(learner.estimator, "_fit", fit_spy)
    monkeypatch.setattr(models, "_MIN_PARTITION_ROWS", 25)
    monkeypatch.setattr(
        type(encoded.sparkSession.sparkContext), "defaultParallelism", 2
    )
    expected = models.fit(learner, encoded).coefficients.toArray()
    monkeypatch.setattr(models, "_MIN_BLOCKED_ROWS", 1)
    assert models.fit(learner, encoded).coefficients.toArray() == pytest.approx(
        expected
    )
    assert partition_counts == [4, 2]
