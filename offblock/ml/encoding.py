"""Feature encoding: standardised continuous features followed by one-hot categorical features.

An encoding is fitted on training rows only and then applied unchanged to any rows. It is plain
data, about the size of a model's coefficients, so it can be saved alongside the model.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    row_number,
    unwrap_udt,
    when,
)

from offblock.concurrency import map_concurrently
from offblock.operators.rates import explode_dimensions
from offblock.operators.statistics import column_statistics

FEATURES = "features"

# Cap the vocabulary size, since MLlib sends dense arrays of the vector's length to and from every task.
MAX_CATEGORIES = 1_000_000


def category_index(
    rows: DataFrame,
    features: Sequence[str],
    count_col: str = "rows",
    by: Sequence[str] = (),
) -> DataFrame:
    """Index each feature's non-null values from 0 by descending frequency, then by string value."""
    frequency_window = Window.partitionBy(*by, "feature").orderBy(
        desc(count_col), "category"
    )
    return (
        explode_dimensions(rows, features, keep=by)
        .toDF(*by, "feature", "category")
        .where(col("category").isNotNull())
        .groupBy(*by, "feature", "category")
        .agg(count("*").alias(count_col))
        .withColumn("category_index", row_number().over(frequency_window) - 1)
    )


@dataclass(frozen=True)
class Scaling:
    """Standard scaler holding the mean and sample standard deviation of each continuous feature.

    Unlike MLlib's scaler, it ignores nulls when fitting and detects constant columns by their range,
    since rounding errors can give them a small non-zero standard deviation.
    """

    moments: dict[str, Sequence[float] | None]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> "Scaling":
        return cls.fit_each(rows, lit(0), columns)[0]

    @classmethod
    def fit_each(
        cls, rows: DataFrame, group_key: Column, columns: Sequence[str]
    ) -> dict[int, "Scaling"]:
        """Fit one scaler per group in a single scan. Intended for a small number of groups."""
        scalers = defaultdict(lambda: cls(dict.fromkeys(columns)))
        for stats in column_statistics(
            rows.withColumn("group", group_key), columns, ["group"]
        ).collect():
            if (
                stats.min_value != stats.max_value
                and 0 < (stats.stddev_value or 0) < math.inf
            ):
                scalers[stats.group].moments[stats.column_name] = [
                    stats.mean_value,
                    stats.stddev_value,
                ]
        return scalers

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``scaled`` array column. Nulls and constant columns scale to 0."""

        def scale(name: str, mean: float, stddev: float) -> Column:
            return (coalesce(name, lit(mean)) - mean) / stddev

        scaled = [
            scale(name, *stats) if stats else lit(0.0)
            for name, stats in self.moments.items()
        ]
        return rows.withColumn("scaled", array(*scaled))


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder with one index per ``feature=category`` seen in training, in ``category_index`` order."""

    features: list[str]
    vocabulary: list[str]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> "OneHot":
        return cls.fit_each(rows, lit(0), features)[0]

    @classmethod
    def fit_each(
        cls, rows: DataFrame, group_key: Column, features: Sequence[str]
    ) -> dict[int, "OneHot"]:
        """Fit one encoder per group in a single scan. Intended for a small number of groups."""
        indexed_df = category_index(
            rows.withColumn("group", group_key), features, by=["group"]
        )
        categories = indexed_df.limit(MAX_CATEGORIES + 1).collect()
        if len(categories) > MAX_CATEGORIES:
            raise ValueError(
                f"more than {MAX_CATEGORIES} categories do not fit a feature vector"
            )
        encoders = defaultdict(lambda: cls(list(features), []))
        for row in sorted(
            categories,
            key=lambda row: (features.index(row.feature), row.category_index),
        ):
            encoders[row.group].vocabulary.append(f"{row.feature}={row.category}")
        return encoders

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the sparse vector ``hot`` and its active indices, ``hot_positions``. Unseen values are ignored."""
        terms = [
            concat(lit(f"{name}="), col(name).cast("string")) for name in self.features
        ]
        active_indices = coalesce(unwrap_udt("hot")["indices"], array())
        one_hot_df = _with_one_hot_vector(rows, array(*terms), self.vocabulary)
        return one_hot_df.withColumn("hot_positions", active_indices)


@dataclass(frozen=True)
class Encoding:
    """Encodes rows as feature vectors, with the feature names in the column metadata."""

    scaling: Scaling
    one_hot: OneHot

    @classmethod
    def fit(
        cls, rows: DataFrame, continuous: Sequence[str], categorical: Sequence[str]
    ) -> "Encoding":
        fit_fns = [
            partial(Scaling.fit, rows, continuous),
            partial(OneHot.fit, rows, categorical),
        ]
        return cls(*map_concurrently(rows.sparkSession, lambda fit: fit(), fit_fns))

    @classmethod
    def fit_each(
        cls,
        rows: DataFrame,
        group_key: Column,
        continuous: Sequence[str],
        categorical: Sequence[str],
    ) -> dict[int, "Encoding"]:
        """Fit one encoding per group in two scans overall. Intended for a small number of groups."""
        fit_fns = [
            partial(Scaling.fit_each, columns=continuous),
            partial(OneHot.fit_each, features=categorical),
        ]
        scalers, encoders = map_concurrently(
            rows.sparkSession, lambda fit: fit(rows, group_key), fit_fns
        )
        return {key: cls(scalers[key], encoders[key]) for key in {*scalers, *encoders}}

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in vector index order."""
        return [*self.scaling.moments, *self.one_hot.vocabulary]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``features`` vector and its array representation, ``scaled`` and ``hot_positions``."""
        continuous = list(self.scaling.moments)
        transformed_df = self.one_hot.transform(self.scaling.transform(rows))
        active_indices = F.transform(
            "hot_positions", lambda index: index + len(continuous)
        )
        return _assemble_features(
            transformed_df, continuous, self.one_hot.vocabulary
        ).select(
            *rows.columns, "scaled", active_indices.alias("hot_positions"), FEATURES
        )

    @classmethod
    def from_dict(cls, data: dict) -> "Encoding":
        """Rebuild an encoding from the output of ``dataclasses.asdict``."""
        return cls(Scaling(**data["scaling"]), OneHot(**data["one_hot"]))


def feature_names(
    encoded: DataFrame, attr_types: Sequence[str] = ("numeric", "binary")
) -> list[str]:
    """Return the feature names from the vector column's metadata, in index order."""
    attrs_by_type = encoded.schema[FEATURES].metadata["ml_attr"]["attrs"]
    names = {
        attr["idx"]: attr["name"]
        for attr_type in attr_types
        for attr in attrs_by_type.get(attr_type, [])
    }
    return [names[index] for index in sorted(names)]


def vectors_from_arrays(rows: DataFrame, like: DataFrame) -> DataFrame:
    """Add ``features``, built from ``scaled`` and ``hot_positions`` with the vector metadata of ``like``."""
    continuous = feature_names(like, ["numeric"])
    categories = feature_names(like, ["binary"])
    index_vocabulary = [
        str(len(continuous) + index) for index in range(len(categories))
    ]
    one_hot_df = _with_one_hot_vector(
        rows, col("hot_positions").cast("array<string>"), index_vocabulary
    )
    return _assemble_features(one_hot_df, continuous, categories).select(
        *rows.columns, FEATURES
    )


def arrays_from_vectors(rows: DataFrame) -> DataFrame:
    """Add the ``scaled`` and ``hot_positions`` arrays, extracted from the ``features`` vector."""
    num_continuous = len(feature_names(rows, ["numeric"]))
    vector = unwrap_udt(FEATURES)
    dense_indices = F.transform(
        vector["values"], lambda value, index: when(value != 0, index)
    )
    active_indices = F.filter(
        coalesce(vector["indices"], dense_indices),
        lambda index: index >= num_continuous,
    )
    scaled = F.slice(vector_to_array(col(FEATURES)), 1, num_continuous).cast(
        "array<double>"
    )
    other_cols = rows.drop(FEATURES).columns
    return rows.select(
        *other_cols,
        scaled.alias("scaled"),
        active_indices.alias("hot_positions"),
        FEATURES,
    )


def append_feature(encoded: DataFrame, column: str) -> DataFrame:
    """Append a numeric column to the feature vectors."""
    assembler = VectorAssembler(inputCols=[FEATURES, column], outputCol="_vector")
    return (
        assembler.transform(encoded)
        .drop(FEATURES)
        .withColumnRenamed("_vector", FEATURES)
    )


def drop_features(encoded: DataFrame, names: Collection[str]) -> DataFrame:
    """Remove the named features from the feature vectors."""
    if not names:
        return encoded
    selected_indices = [
        index for index, name in enumerate(feature_names(encoded)) if name not in names
    ]
    slicer = VectorSlicer(
        inputCol=FEATURES, outputCol="_vector", indices=selected_indices
    )
    return (
        slicer.transform(encoded).drop(FEATURES).withColumnRenamed("_vector", FEATURES)
    )


def _with_one_hot_vector(
    rows: DataFrame, terms: Column, vocabulary: list[str]
) -> DataFrame:
    """Add the ``hot`` vector, with a 1 for each of a row's terms that is in the vocabulary."""
    if not vocabulary:
        return rows.withColumn("hot", array_to_vector(array().cast("array<double>")))
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "_terms", "hot")
    return vectorizer.transform(rows.withColumn("_terms", terms)).drop("_terms")


def _assemble_features(
    rows: DataFrame, continuous: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Assemble ``scaled`` and ``hot`` into named ``features``. Size metadata saves MLlib an extra pass."""
    annotated_df = rows.select(
        "*",
        array_to_vector("scaled").alias(
            "_numbers", metadata=_build_vector_metadata(continuous, [])
        ),
        col("hot").alias("_hot", metadata=_build_vector_metadata([], categories)),
    )
    assembler = VectorAssembler(inputCols=["_numbers", "_hot"], outputCol=FEATURES)
    return assembler.transform(annotated_df).withMetadata(
        FEATURES, _build_vector_metadata(continuous, categories)
    )


def _build_vector_metadata(
    continuous: Sequence[str], categories: Sequence[str]
) -> dict:
    """Build MLlib attribute metadata for a vector. Trees skip the threshold search for binary attributes."""
    attributes = [
        {"idx": index, "name": name}
        for index, name in enumerate([*continuous, *categories])
    ]
    attrs_by_type = {
        "numeric": attributes[: len(continuous)],
        "binary": attributes[len(continuous) :],
    }
    non_empty_attrs = {
        attr_type: attrs for attr_type, attrs in attrs_by_type.items() if attrs
    }
    return {"ml_attr": {"attrs": non_empty_attrs, "num_attrs": len(attributes)}}
