"""Tests for parameter grids, model selection and data leakage prevention."""

import numpy as np
import pytest
from offblock.ml.imputation import GaussianImputer
from offblock.plans.features import MODEL


def test_imputer_estimates_each_column_from_other_columns_only(spark):
    rng = np.random.default_rng(0)
    x, noise = rng.normal(size=(2, 500)).tolist()
    schema = "x double, y double, flat double, unseen double"
    train_df = spark.createDataFrame(
        [(a, 10 + 2 * a + b / 10, 7.0, None) for a, b in zip(x, noise)], schema
    )
    rows = [(1.0, y, None, 3.0) for y in (12.0, -50.0, None, float("inf"))] + [
        (None,) * 4
    ]
    result_df = GaussianImputer.fit(train_df, train_df.columns).transform(
        spark.createDataFrame(rows, schema)
    )
    *conditional, unconditional = [row.estimates for row in result_df.collect()]
    assert [row[1] for row in conditional] == pytest.approx([conditional[0][1]] * 4)
    assert conditional[0] == [
        pytest.approx(1, abs=0.05),
        pytest.approx(12, abs=0.1),
        7,
        None,
    ]
    assert unconditional[1] == pytest.approx(10, abs=0.3)
