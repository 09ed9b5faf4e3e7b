"""Feature importance helpers for explaining fitted models."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.ml import Model
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from offblock.ml.encoding import FEATURES
from offblock.sources.tables import create_literal_table


def to_feature_table(
    spark: SparkSession, features: Sequence[str], values: Iterable[float], name: str
) -> DataFrame:
    """Return one row per feature, with ``feature_position``, ``feature`` and its value in the given column."""
    rows = [
        {"feature_position": index, "feature": feature, name: float(value)}
        for index, (feature, value) in enumerate(zip(features, values))
    ]
    return create_literal_table(
        spark, rows, f"feature_position int, feature string, {name} double"
    )


def with_importance_rank(
    importances_df: DataFrame, model_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank each model's features from 1 by descending ``importance``, breaking ties by position."""
    rank_window = Window.partitionBy(*model_cols).orderBy(
        desc("importance"), "feature_position"
    )
    return importances_df.withColumn("importance_rank", row_number().over(rank_window))


def split_gains(model: Model) -> Iterator[float]:
    """Yield the impurity decrease at every split of a decision tree, random forest or boosted model."""
    trees = (
        model._java_obj.trees() if hasattr(type(model), "trees") else [model._java_obj]
    )
    nodes = [tree.rootNode() for tree in trees]
    while nodes:
        node = nodes.pop()
        if num_descendants := node.numDescendants():
            yield node.gain()
        if num_descendants > 2:
            nodes += [node.leftChild(), node.rightChild()]


def feature_deviations(encoded: DataFrame) -> np.ndarray:
    """Return the sample standard deviation of each feature."""
    return encoded.select(Summarizer.std(col(FEATURES))).first()[0].toArray()
