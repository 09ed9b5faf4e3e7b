"""Tests for sampling, class rebalancing and SMOTE."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from offblock.ml.balance import rebalance
from offblock.operators import neighbors
from offblock.operators.sampling import (
    DEFAULT_SEED,
    class_counts,
    oversample,
    sample,
    undersample,
)
from offblock.operators.smote import smote
from offblock.plans import training
from offblock.plans.warehouse import Warehouse
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def labelled(spark):
    """Return an imbalanced dataset with 16,000 rows of class 0, 3,600 of class 1 and 400 of class 2."""
    return spark.range(20_000).selectExpr(
        "id", "int(id % 50 >= 40) + int(id % 50 = 49) AS label"
    )


def test_sample_depends_on_seed_not_partitioning(labelled):
    sampled_df = sample(labelled, 0.1, "id")
    assert abs(sampled_df.count() - 2000) < 5 * math.sqrt(2000)
    assert_same_rows(sample(labelled.repartition(3), 0.1, "id"), sampled_df)
    assert sampled_df.intersect(sample(labelled, 0.1, "id", seed=2)).count() < 300


def test_undersampling_reduces_only_larger_classes(labelled):
    counts = class_counts(undersample(labelled, "label", "id"), "label")
    assert counts == {0: pytest.approx(3600, abs=300), 1: 3600, 2: 400}


def test_sampling_after_undersampling_preserves_class_balance(labelled):
    counts = class_counts(
        sample(undersample(labelled, "label", "id"), 0.2, "id"), "label"
    )
    assert counts[0] == pytest.approx(counts[1], rel=0.2)


def test_oversampling_replicates_minority_rows_evenly(labelled):
    result_df = oversample(labelled, "label", "id")
    assert class_counts(result_df, "label") == {
        0: 16_000,
        1: pytest.approx(16_000, abs=180),
        2: 16_000,
    }
    counts_df = result_df.groupBy("id", "label").agg(
        count("*").alias("n"), F.max("copy_number").alias("last")
    )
    assert set(counts_df.drop("id").distinct().collect()) == {
        (0, 1, 1),
        (1, 4, 4),
        (1, 5, 5),
        (2, 40, 40),
    }


def test_rebalancing_without_minority_class(labelled):
    on_time_df = labelled.where("label = 0").withColumnRenamed("id", "flight_id")
    assert rebalance(on_time_df, "over").count() == 16_000
    assert rebalance(on_time_df, "under").count() == 0
    with pytest.raises(ValueError, match="unknown rebalancing mode"):
        rebalance(on_time_df, "sideways")


def test_flight_samples_have_expected_splits_and_sizes(spark, sample_dir):
    non_test_df = training.split_by_time(spark, sample_dir).where(
        "split_name != 'test'"
    )
    sampled_df = training.sample_fraction(spark, sample_dir)
    assert sampled_df.select(*non_test_df.columns).subtract(non_test_df).isEmpty()
    for per_mille in training.SAMPLES_PER_MILLE:
        expected = non_test_df.count() * per_mille / 1000
        actual = sampled_df.where(col("per_mille") == per_mille).count()
        assert abs(actual - expected) <= 5 * math.sqrt(expected) + 3

    oversampled_df = training.oversample_delayed(spark, sample_dir)
    counts = class_counts(oversampled_df.where("copy_number = 1"), "label")
    undersampled_counts = class_counts(
        training.undersample_on_time(spark, sample_dir), "label"
    )
    stddev = math.sqrt(counts[1])
    assert undersampled_counts == {
        0: pytest.approx(counts[1], abs=5 * stddev),
        1: counts[1],
    }
    assert class_counts(oversampled_df, "label") == {
        0: counts[0],
        1: pytest.approx(counts[0], abs=3 * stddev),
    }


def check_smote_neighbour_accuracy(
    minority_df, synthetic_df, expected_count: int
) -> float:
    """Assert SMOTE invariants and return the fraction of neighbours within 1.5x the exact 5-NN distance."""
    base_rows = {row.flight_id: row for row in minority_df.collect()}
    points = np.array([row.scaled for row in base_rows.values()])
    knn_radius = {
        key: np.sort(np.linalg.norm(points - row.scaled, axis=1))[:6][-1]
        for key, row in base_rows.items()
    }
    rows = synthetic_df.collect()
    copy_counts = Counter(row.flight_id for row in rows)
    assert (
        len(rows)
        == expected_count
        == len({(row.flight_id, row.copy_number) for row in rows})
    )
    assert max(copy_counts.values()) - min(copy_counts[key] for key in base_rows) <= 1
    num_within_tolerance = 0
    for row in rows:
        base = base_rows[row.flight_id]
        delta = np.subtract(base_rows[row.neighbor_id].scaled, base.scaled)
        assert (
            row.neighbor_id != row.flight_id
            and 1 <= row.copy_number <= copy_counts[row.flight_id]
        )
        assert 0 <= row.gap < 1 and row.hot_positions == base.hot_positions
        assert np.allclose(
            row.scaled, base.scaled + row.gap * delta, rtol=0, atol=1e-12
        )
        num_within_tolerance += np.linalg.norm(delta) <= 1.5 * knn_radius[row.flight_id]
    return num_within_tolerance / expected_count


def create_minority_df(spark, points):
    rows = [
        (i, point, [i % 5])
        for i, point in enumerate(np.asarray(points, float).tolist())
    ]
    return spark.createDataFrame(
        rows, "flight_id long, scaled array<double>, hot_positions array<int>"
    )


@pytest.fixture(scope="module")
def crowded_minority(spark):
    """Return 3,000 minority-class rows, a third of which have identical feature vectors."""
    random_points = np.random.default_rng(0).normal(size=(2000, 4))
    return create_minority_df(
        spark, np.vstack([random_points, np.full((1000, 4), 0.1)])
    )


def test_smote_is_accurate_and_deterministic_with_many_cells(crowded_minority):
    def run_smote(df):
        return smote(df, "flight_id", "scaled", 7001, max_cell_rows=400)

    assert (
        check_smote_neighbour_accuracy(
            crowded_minority, run_smote(crowded_minority), 7001
        )
        > 0.95
    )
    assert_same_rows(
        run_smote(crowded_minority.repartition(3)), run_smote(crowded_minority)
    )


def test_cell_sizes_are_bounded_after_multiple_sharded_passes(
    crowded_minority, monkeypatch
):
    monkeypatch.setattr(neighbors, "SAMPLE_ROWS", 150)
    monkeypatch.setattr(neighbors, "SHARD_ROWS", 400)
    cells_df = neighbors.partition_into_cells(
        crowded_minority, "flight_id", "scaled", 6, 60, seed=1
    )
    sizes = [row["count"] for row in cells_df.groupBy("cell").count().collect()]
    primary_ids = sorted(row.flight_id for row in cells_df.where("NOT guest").collect())
    assert primary_ids == list(range(3000)) and 6 <= min(sizes) and max(sizes) <= 60


def test_smote_splits_oversized_cells_in_multiple_passes(crowded_minority, monkeypatch):
    monkeypatch.setattr(neighbors, "SAMPLE_ROWS", 500)
    synthetic_df = smote(
        crowded_minority, "flight_id", "scaled", 500, neighbors=1, max_cell_rows=8
    )
    assert check_smote_neighbour_accuracy(crowded_minority, synthetic_df, 500) > 0.8


def test_cell_partitioning_rejects_duplicate_ids(spark):
    duplicates_df = spark.range(30).selectExpr("1 AS flight_id", "array(0d) AS scaled")
    with pytest.raises(ValueError, match="must be unique"):
        neighbors.partition_into_cells(
            duplicates_df, "flight_id", "scaled", 2, 10, seed=1
        )


def test_smote_on_very_few_rows(spark):
    pair_df = create_minority_df(spark, [[0], [1]])
    assert (
        check_smote_neighbour_accuracy(
            pair_df, smote(pair_df, "flight_id", "scaled", 5), 5
        )
        == 1
    )
    assert smote(pair_df, "flight_id", "scaled", -3).isEmpty()
    assert smote(create_minority_df(spark, [[0]]), "flight_id", "scaled", 5).isEmpty()


def test_smote_balances_training_set(spark, sample_dir):
    train_df = training.load_training_sets(Warehouse(spark, sample_dir)).train
    counts = class_counts(train_df, "label")
    delayed_df = train_df.where("label = 1").select(
        "flight_id", "scaled", "hot_positions"
    )
    synthetic_df = training.smote_delayed(spark, sample_dir)
    assert (
        check_smote_neighbour_accuracy(delayed_df, synthetic_df, counts[0] - counts[1])
        > 0.99
    )
    multi_cell_df = smote(delayed_df, "flight_id", "scaled", 2000, max_cell_rows=256)
    assert check_smote_neighbour_accuracy(delayed_df, multi_cell_df, 2000) > 0.9


def test_smote_is_accurate_on_real_vectors_with_many_cells(spark, sample_dir):
    datasets = training.load_training_sets(Warehouse(spark, sample_dir))
    train_df = datasets.train.select("flight_id", "scaled", "hot_positions")
    cells_df = neighbors.partition_into_cells(
        train_df, "flight_id", "scaled", 6, 64, DEFAULT_SEED
    )
    assert cells_df.where("NOT guest").select("cell").distinct().count() >= 100
    synthetic_df = smote(train_df, "flight_id", "scaled", 3000, max_cell_rows=64)
    assert check_smote_neighbour_accuracy(train_df, synthetic_df, 3000) > 0.9


def test_row_replication_is_bounded_regardless_of_split_count(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "SAMPLE_ROWS", 1000)
    points_df = create_minority_df(
        spark, np.random.default_rng(1).normal(size=(6000, 8)).tolist()
    )
    cells_df = neighbors.partition_into_cells(
        points_df, "flight_id", "scaled", 6, 30, seed=1
    )
    rows = cells_df.select("flight_id", "guest").collect()
    assert sorted(row.flight_id for row in rows if not row.guest) == list(range(6000))
    assert 1 < max(Counter(row.flight_id for row in rows).values()) <= 4
