"""Tests that feature vectors are stored once and their array columns are derived on read."""

from dataclasses import replace

import pytest

from offblock.ml.encoding import Encoding
from offblock.plans.training import VECTORS
from offblock.plans.warehouse import AuditError, Warehouse


def make_synthetic_flights(spark, num_categories: int):
    return spark.range(0, 90, numPartitions=2).selectExpr(
        "id AS flight_id",
        "2019 AS year",
        "id % 3 AS x",
        "sqrt(id) AS y",
        f"string(id % {num_categories}) AS kind",
    )


def stored(spark, folder, encoded_df):
    warehouse = Warehouse(spark, str(folder), str(folder))
    df = warehouse.table(
        replace(VECTORS, build=lambda: encoded_df, inputs=(), audit=None)
    )
    return df, warehouse.stored(VECTORS.name).read()


@pytest.mark.parametrize("kinds", [1, 2, 40], ids=["no categories", "dense", "sparse"])
def test_array_columns_are_dropped_on_write_and_restored_on_read(
    spark, tmp_path, kinds
):
    flights = make_synthetic_flights(spark, kinds)
    encoding = Encoding.fit(flights, ["x", "y"], ["kind"])
    truncated_one_hot = replace(
        encoding.one_hot, vocabulary=encoding.one_hot.vocabulary[1:]
    )
    expected_df = replace(encoding, one_hot=truncated_one_hot).transform(flights)
    actual_df, stored_df = stored(spark, tmp_path, expected_df)
    assert not {"scaled", "hot_positions"} & set(stored_df.columns)
    assert actual_df.dtypes == expected_df.dtypes
    assert (
        actual_df.orderBy("flight_id").collect()
        == expected_df.orderBy("flight_id").collect()
    )


def test_non_finite_stored_vector_fails_audit(spark, tmp_path):
    flights = make_synthetic_flights(spark, 40)
    with_nan_df = flights.replace(2.0, float("nan"), "y")
    _, stored_df = stored(
        spark,
        tmp_path,
        Encoding.fit(flights, ["x", "y"], ["kind"]).transform(with_nan_df),
    )
    with pytest.raises(AuditError, match="1 feature vectors"):
        VECTORS.audit(stored_df, flights)
