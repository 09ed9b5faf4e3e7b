"""Delay classifiers and regressors, with the hyperparameters chosen during model selection."""

import itertools
import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    ClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit, xxhash64

from offblock.concurrency import CONCURRENT_JOBS, get_cache_capacity
from offblock.functions.labels import flag
from offblock.ml import networks, tree_models, trees
from offblock.ml.blocks import BlockedSet
from offblock.ml.encoding import FEATURES, Encoding, feature_names
from offblock.sources.files import SharedPath

ROW_ID = "flight_id"
LABEL = "label"
MINUTES = "dep_delay_new"
SEED = 1234
CLASSIFICATION = "classification"
REGRESSION = "regression"

# Within these bounds, partition count and size both grow with the square root of the training row count.
_MIN_PARTITION_ROWS = 1_200
_MAX_PARTITION_ROWS = 1_000_000
# Up to this row count, any fit makes enough passes to justify shuffling into a few balanced partitions.
_MAX_GATHERED_ROWS = 250_000
# From this row count up, MLlib's dense copy of the data costs more than passing sparse blocks to Python.
_MIN_BLOCKED_ROWS = 100_000
# Approximate memory per flight during training: its cached vector, a linear model's copy and its blocks.
_CACHED_ROW_BYTES = 2_000

_blocked_sets: WeakKeyDictionary[DataFrame, BlockedSet] = WeakKeyDictionary()


class NoTrainingRowsError(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True)
class Learner:
    """An MLlib estimator class and its hyperparameters.

    If ``classes`` is set, the target is the label; otherwise it is the delay in minutes. ``settings``
    are MLlib parameters, except that a neural network specifies ``hiddenLayers`` instead of ``layers``.
    """

    name: str
    estimator: type
    settings: Mapping[str, object]
    classes: int = 0
    variant: str = ""

    @property
    def target(self) -> str:
        return LABEL if self.classes else MINUTES

    @property
    def task(self) -> str:
        return CLASSIFICATION if self.classes else REGRESSION

    @property
    def seeded(self) -> bool:
        return hasattr(self.estimator, "seed")

    def using(self, **settings) -> "Learner":
        """Return a copy of this learner with the given hyperparameters overridden."""
        return replace(self, settings={**self.settings, **settings})

    def for_classes(self, classes: int) -> "Learner":
        """Return a copy of this classifier with the given number of classes."""
        return replace(self, classes=classes)

    def grid(self, **choices: Sequence) -> list["Learner"]:
        """Return one learner per hyperparameter combination, with a ``variant`` such as '10/0.2'."""
        return [
            replace(
                self.using(**dict(zip(choices, values))),
                variant="/".join(map(_format_param_value, values)),
            )
            for values in itertools.product(*choices.values())
        ]

    def dense_row_bytes(self, features: int) -> int:
        """Return the bytes per row that a fit caches in dense form, regardless of vector sparsity.

        Neural networks store a double per feature; tree models store an int per feature and one per tree.
        """
        if hasattr(self.estimator, "layers"):
            return 8 * features
        if hasattr(self.estimator, "maxBins"):
            return 4 * (features + self.settings.get("numTrees", 1))
        return 0

    def sparse_fit(self, train: DataFrame) -> Callable[..., Model] | None:
        """Return a function that fits this learner on a large ``training_set`` without a dense copy, or None."""
        if train not in _blocked_sets:
            return None
        if (
            self.estimator in tree_models.MODEL_CLASSES
            and set(self.settings) <= trees.SETTINGS
        ):
            return trees.fit_trees
        if (
            self.estimator is MultilayerPerceptronClassifier
            and set(self.settings) <= networks.SUPPORTED_PARAMS
        ):
            return networks.fit_network
        return None

    def fit(self, train: DataFrame) -> Model:
        """Fit a model on a DataFrame prepared by ``training_set``."""
        params = dict(self.settings)
        if "hiddenLayers" in params:
            hidden_layers = params.pop("hiddenLayers")
            params["layers"] = [len(feature_names(train)), *hidden_layers, self.classes]
        estimator = self.estimator(featuresCol=FEATURES, labelCol=self.target, **params)
        if sparse_fit := self.sparse_fit(train):
            return sparse_fit(estimator, _blocked_sets[train], self.classes)
        if train in _blocked_sets and not self.seeded:
            # Limit the task count: each iteration is a job whose tasks each return a full gradient or matrix.
            train = train.coalesce(_blocked_sets[train].tasks)
        if self.classes:
            # Declaring the class count saves a pass, and stays correct even if a sample is missing a class.
            label_metadata = {"ml_attr": {"type": "nominal", "num_vals": self.classes}}
            train = train.withMetadata(LABEL, label_metadata)
        return estimator.fit(train)


def _format_param_value(value: object) -> str:
    return "-".join(map(str, value)) if isinstance(value, tuple | list) else str(value)


_TREE_DEFAULTS = {"maxDepth": 5, "maxBins": 32, "minInfoGain": 0, "seed": SEED}

CLASSIFIERS = {
    learner.name: replace(learner, classes=2)
    for learner in (
        Learner(
            "logistic",
            LogisticRegression,
            {"maxIter": 10, "regParam": 0.2, "elasticNetParam": 0},
        ),
        Learner("tree", DecisionTreeClassifier, {**_TREE_DEFAULTS, "impurity": "gini"}),
        Learner(
            "forest",
            RandomForestClassifier,
            {**_TREE_DEFAULTS, "impurity": "entropy", "numTrees": 50},
        ),
        Learner(
            "neural",
            MultilayerPerceptronClassifier,
            {"hiddenLayers": (5, 4), "maxIter": 20, "tol": 1e-5, "seed": SEED},
        ),
    )
}

REGRESSORS = {
    learner.name: learner
    for learner in (
        Learner(
            "linear",
            LinearRegression,
            {"maxIter": 20, "regParam": 0.2, "elasticNetParam": 0.8},
        ),
        Learner("tree", DecisionTreeRegressor, _TREE_DEFAULTS),
        Learner("forest", RandomForestRegressor, {**_TREE_DEFAULTS, "numTrees": 50}),
        Learner(
            "boosted",
            GBTRegressor,
            {**_TREE_DEFAULTS, "maxDepth": 3, "maxIter": 15, "stepSize": 0.1},
        ),
    )
}


# Learners or their names, or a parameter grid per learner name, such as {"tree": {"maxDepth": [3, 5]}}.
Grid = Sequence[Learner | str] | Mapping[str, Mapping[str, Sequence]]


def expand_grid(grid: Grid, registry: Mapping[str, Learner]) -> list[Learner]:
    """Expand a grid into learners, resolving names in ``registry`` (``CLASSIFIERS`` or ``REGRESSORS``)."""
    if unknown := [
        name for name in grid if isinstance(name, str) and name not in registry
    ]:
        raise ValueError(f"unknown models {unknown}; choose from {', '.join(registry)}")
    if isinstance(grid, Mapping):
        return [
            learner
            for name, choices in grid.items()
            for learner in registry[name].grid(**choices)
        ]
    return [
        registry[learner] if isinstance(learner, str) else learner for learner in grid
    ]


def max_concurrent_training_sets(
    spark: SparkSession, rows: int, most: int = CONCURRENT_JOBS
) -> int:
    """Return how many training sets of this size can be cached at once without evicting each other."""
    return max(
        1,
        min(most, int(get_cache_capacity(spark) // (max(rows, 1) * _CACHED_ROW_BYTES))),
    )


def exceeds_memory(encoded: DataFrame) -> bool:
    """Return whether caching these rows as a ``training_set`` would spill the estimators' copies to disk."""
    return encoded.count() * _CACHED_ROW_BYTES > get_cache_capacity(
        encoded.sparkSession
    )


@contextmanager
def training_set(
    encoded: DataFrame,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    seeded: bool = True,
) -> Iterator[DataFrame]:
    """Cache the training columns of ``prepare(encoded)`` for repeated passes by one or more fits.

    MLlib samples per partition. To make seeded models reproducible, the partition count depends only
    on the row count, and rows are partitioned by id. Large datasets skip this shuffle if no ``seeded``
    learner will use them.
    """
    row_count = max(encoded.count(), 1)
    num_partitions = math.ceil(
        max(math.sqrt(row_count / _MIN_PARTITION_ROWS), row_count / _MAX_PARTITION_ROWS)
    )
    training_cols = [
        name for name in (ROW_ID, LABEL, MINUTES, FEATURES) if name in encoded.columns
    ]
    prepared_df = prepare(encoded).select(*training_cols)
    if seeded or row_count <= _MAX_GATHERED_ROWS:
        prepared_df = prepared_df.repartition(
            num_partitions, ROW_ID
        ).sortWithinPartitions(ROW_ID, xxhash64(FEATURES))
    # Make the plan unique. Identical plans share a cache entry, which the first to finish would unpersist.
    owner_id = lit(uuid.uuid4().int >> 65)
    train = prepared_df.withColumn("_owner", owner_id)
    try:
        if not (train_count := train.persist().count()):
            raise NoTrainingRowsError("there are no rows to train on")
        if train_count >= _MIN_BLOCKED_ROWS:
            _blocked_sets[train] = BlockedSet(train, train_count, (LABEL, MINUTES))
        yield train
    finally:
        if blocked_set := _blocked_sets.pop(train, None):
            blocked_set.release()
        train.unpersist()


def fit(learner: Learner, encoded: DataFrame) -> Model:
    """Fit one model on encoded rows.

    Large datasets are not cached for linear models, which scan their input once or twice and keep
    their own copy if they need one.
    """
    if not learner.seeded and encoded.count() > _MAX_GATHERED_ROWS:
        return learner.fit(encoded.select(learner.target, FEATURES))
    with training_set(encoded, seeded=learner.seeded) as train:
        return learner.fit(train)


def with_prediction(rows: DataFrame, model: Model, name: str) -> DataFrame:
    """Add only the prediction column (class or minutes), so that multiple models can share one scan."""
    output_params = {model.predictionCol: name}
    if isinstance(model, ClassificationModel):
        output_params |= {model.rawPredictionCol: "", model.probabilityCol: ""}
    return model.transform(rows, output_params)


def with_probabilities(rows: DataFrame, classifier: Model) -> DataFrame:
    """Add ``chances``, an array of class probabilities indexed by label."""
    output_params = {
        classifier.probabilityCol: "chances",
        classifier.rawPredictionCol: "",
        classifier.predictionCol: "",
    }
    return classifier.transform(rows, output_params).withColumn(
        "chances", vector_to_array("chances")
    )


def with_score(rows: DataFrame, classifier: Model) -> DataFrame:
    """Add ``score``, the probability of a delay, and ``prediction``, which is 1 if the score exceeds 0.5."""
    score = get("chances", 1)
    output_cols = {"score": score, "prediction": flag(score > 0.5)}
    return with_probabilities(rows, classifier).withColumns(output_cols).drop("chances")


def save_model(model: Model, path: str) -> None:
    """Save a model of any type. The path must not already exist."""
    PipelineModel([model]).save(path)


def load_model(path: str) -> Model:
    """Load a model saved by ``save_model``."""
    return PipelineModel.load(path).stages[0]


class Predictor(NamedTuple):
    """A fitted model and the encoding it was trained with, for scoring rows of the model table."""

    encoding: Encoding
    model: Model

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, plus ``score`` for classifiers."""
        encoded = self.encoding.transform(rows)
        if isinstance(self.model, ClassificationModel):
            return with_score(encoded, self.model).select(
                *rows.columns, "score", "prediction"
            )
        return with_prediction(encoded, self.model, "prediction").select(
            *rows.columns, "prediction"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_model(self.model, f"{path}/model")
        SharedPath(spark, f"{path}/encoding.json").write_json(asdict(self.encoding))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Predictor":
        model = load_model(f"{path}/model")
        encoding = SharedPath(spark, f"{path}/encoding.json").read_json()
        return cls(Encoding.from_dict(encoding), model)
