"""MLlib interop for custom-trained trees: read MLlib's split thresholds and export trees as MLlib models."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.ml import Estimator, Model, classification, regression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offblock.ml.encoding import FEATURES
from offblock.sources.files import SharedPath
from offblock.sources.stored import interim_tables, allocate_working_folder

MODEL_CLASSES = {
    classification.DecisionTreeClassifier: classification.DecisionTreeClassificationModel,
    classification.RandomForestClassifier: classification.RandomForestClassificationModel,
    regression.DecisionTreeRegressor: regression.DecisionTreeRegressionModel,
    regression.RandomForestRegressor: regression.RandomForestRegressionModel,
    regression.GBTRegressor: regression.GBTRegressionModel,
}

_NODE_SCHEMA = (
    "id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, "
    "gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>"
)


@dataclass(eq=False)
class Node:
    """A decision tree node. The root is number 1, and the children of node n are 2n and 2n + 1.

    Rows go to the right child if the binary feature at ``position`` is set, or if their numeric
    ``column`` exceeds the threshold at index ``cut``.
    """

    tree: int
    number: int
    rows: int = 0
    sums: Sequence[float] = ()
    impurity: float = 0.0
    prediction: float = 0.0
    gain: float = -1.0
    position: int = -1
    column: int | None = None
    cut: int = 0
    children: tuple["Node", ...] = ()

    def pruned(self) -> "Node":
        """Prune splits whose two leaves have the same prediction, in place, and return this node."""
        children = [child.pruned() for child in self.children]
        if len({child.prediction for child in children}) == 1 and not any(
            child.children for child in children
        ):
            self.children, self.gain, self.position = (), -1.0, -1
        return self

    def walk(self) -> Iterator["Node"]:
        yield self
        for child in self.children:
            yield from child.walk()


def find_split_thresholds(
    train: DataFrame,
    feature_indices: Sequence[int],
    target: str,
    max_bins: int,
    seed: int,
) -> dict[int, np.ndarray]:
    """Return MLlib's candidate split thresholds per numeric feature, which its Python API does not expose."""
    jvm = train.sparkSession._jvm

    def get_scala_object(name: str) -> JavaObject:
        return getattr(getattr(jvm, f"org.apache.spark.ml.{name}$"), "MODULE$")

    # Keep a reference to the Python estimator, since the JVM object is released along with it.
    estimator = regression.DecisionTreeRegressor(
        featuresCol=FEATURES, labelCol=target, maxBins=max_bins
    )
    java_tree = estimator._to_java()
    instances = get_scala_object("util.DatasetUtils").extractInstances(
        java_tree, train._jdf, jvm.scala.Option.empty()
    )
    categorical = get_scala_object("util.MetadataUtils").getCategoricalFeatures(
        train._jdf.schema().apply(FEATURES)
    )
    metadata = get_scala_object("tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, java_tree.getOldStrategy(categorical)
    )
    splits = get_scala_object("tree.impl.RandomForest").findSplits(
        instances, metadata, seed
    )
    return {
        index: np.array([split.threshold() for split in splits[index]])
        for index in feature_indices
    }


def to_mllib_model(
    spark: SparkSession,
    estimator: Estimator,
    weighted_trees: Sequence[tuple[Node, float]],
    thresholds: Mapping[int, np.ndarray],
    width: int,
    num_classes: int,
) -> Model:
    """Convert weighted trees to the estimator's model type by writing and loading MLlib's save format."""
    model_class = MODEL_CLASSES[type(estimator)]
    tree_estimator_class = (
        classification.DecisionTreeClassifier
        if num_classes
        else regression.DecisionTreeRegressor
    )
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    metadata = {
        "class": _java_class_name(MODEL_CLASSES[tree_estimator_class]),
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": estimator.uid,
        "paramMap": {},
        "defaultParamMap": {},
        "numFeatures": width,
        "numClasses": num_classes,
        "numTrees": len(weighted_trees),
    }
    trees = [_flatten_tree(root, thresholds) for root, _ in weighted_trees]
    with interim_tables(spark):
        folder = allocate_working_folder(spark, "trees")

        def write_parquet(name: str, rows: Sequence[tuple], schema: str) -> None:
            arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
            buffer = pa.BufferOutputStream()
            pq.write_table(
                pa.Table.from_struct_array(pa.array(rows, pa.struct(arrow_schema))),
                buffer,
            )
            SharedPath(spark, f"{folder}/{name}/part-0.parquet").write_bytes(
                buffer.getvalue().to_pybytes()
            )

        metadata_json = json.dumps(
            metadata | {"class": _java_class_name(model_class), "paramMap": params}
        )
        SharedPath(spark, f"{folder}/metadata/part-0").write_bytes(
            metadata_json.encode()
        )
        if hasattr(model_class, "trees"):
            tree_rows = [
                (tree_id, json.dumps(metadata), weight)
                for tree_id, (_, weight) in enumerate(weighted_trees)
            ]
            write_parquet(
                "treesMetadata",
                tree_rows,
                "treeID int, metadata string, weights double",
            )
            node_rows = [
                (tree_id, node) for tree_id, tree in enumerate(trees) for node in tree
            ]
            write_parquet(
                "data", node_rows, f"treeID int, nodeData struct<{_NODE_SCHEMA}>"
            )
        else:
            write_parquet("data", trees[0], _NODE_SCHEMA)
        return model_class.load(folder)


def _java_class_name(model_class: type) -> str:
    return f"{model_class.__module__.replace('pyspark', 'org.apache.spark')}.{model_class.__name__}"


def _flatten_tree(root: Node, thresholds: Mapping[int, np.ndarray]) -> list[tuple]:
    node_ids = {node: node_id for node_id, node in enumerate(root.walk())}
    rows = []
    for node, node_id in node_ids.items():
        if not node.children:
            split = (-1, [], -1)
        elif node.column is None:
            split = (node.position, [0.0], 2)
        else:
            split = (node.position, [thresholds[node.position][node.cut]], -1)
        child_ids = [node_ids[child] for child in node.children] or [-1, -1]
        rows.append(
            (
                node_id,
                node.prediction,
                node.impurity,
                node.sums,
                node.rows,
                node.gain,
                *child_ids,
                split,
            )
        )
    return rows
