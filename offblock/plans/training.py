"""Training data preparation: time-based splits, sampling, class rebalancing and feature encoding."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, explode, lit, unwrap_udt

from offblock import domain
from offblock.functions.labels import step_function
from offblock.functions.numbers import is_finite
from offblock.ml.balance import rebalance, synthesize_delayed_flights
from offblock.ml.encoding import (
    FEATURES,
    Encoding,
    OneHot,
    Scaling,
    arrays_from_vectors,
    category_index,
    feature_names,
)
from offblock.operators.folds import FOLDS, assign_folds, blocked_folds
from offblock.operators.neighbors import MAX_CELL_ROWS
from offblock.operators.sampling import (
    DEFAULT_SEED,
    in_sample,
    oversample,
    sample,
    undersample,
)
from offblock.plans.features import MODEL
from offblock.plans.flights import DEPARTURE, load_departures, with_holidays
from offblock.plans.warehouse import AuditError, Stage, Warehouse

SAMPLES_PER_MILLE = (1, 100)


class TrainingSets(NamedTuple):
    """Encoded flights that departed with a known delay, split by UTC year."""

    train: DataFrame
    validation: DataFrame
    test: DataFrame

    def sampled(self, fraction: float, seed: int = DEFAULT_SEED) -> "TrainingSets":
        """Return a copy with the training and validation sets sampled; the test set is unchanged."""
        return self._replace(
            train=sample(self.train, fraction, "flight_id", seed),
            validation=sample(self.validation, fraction, "flight_id", seed),
        )

    def rebalanced(self, mode: str, seed: int = DEFAULT_SEED) -> "TrainingSets":
        """Return a copy with the training set rebalanced; the others keep their class distribution."""
        return self._replace(train=rebalance(self.train, mode, seed))


def filter_training_years(flights: DataFrame) -> DataFrame:
    """Keep flights from the years used to fit encoders and models."""
    return flights.where(col("year") <= domain.LAST_TRAINING_YEAR)


def filter_cross_validation_years(flights: DataFrame) -> DataFrame:
    """Keep flights from the years used for cross-validation."""
    return flights.where(col("year").between(domain.FIRST_YEAR, domain.VALIDATION_YEAR))


def filter_departed(flights: DataFrame) -> DataFrame:
    """Keep non-cancelled flights with a known delay, so that both targets are defined."""
    return flights.where(
        (col("label") != domain.CANCELLED) & col("dep_delay_new").isNotNull()
    )


def with_split(flights: DataFrame) -> DataFrame:
    """Keep flights up to and including the test year, and add a ``split_name`` column."""
    holdout_splits = {domain.VALIDATION_YEAR: "validation", domain.TEST_YEAR: "test"}
    year = col("year")
    return flights.where(year <= domain.TEST_YEAR).withColumn(
        "split_name", step_function(year, "train", holdout_splits)
    )


def fit_encoding(flights: DataFrame) -> Encoding:
    """Fit the standard feature encoding on rows of the model table."""
    return Encoding.fit(
        flights, domain.CONTINUOUS_FEATURES, domain.CATEGORICAL_FEATURES
    )


def encoded_flights(model_table: DataFrame) -> DataFrame:
    """Return each flight's targets and feature vector, fitting the encoding on the training years."""
    encoded = fit_encoding(filter_training_years(model_table)).transform(model_table)
    return encoded.select(
        "flight_id",
        "year",
        DEPARTURE,
        "label",
        "dep_delay_new",
        "scaled",
        "hot_positions",
        FEATURES,
    )


def _audit_finite_values(stored: DataFrame, _model_table: DataFrame) -> dict[str, int]:
    values = unwrap_udt(FEATURES)["values"]
    invalid_rows = stored.where(
        exists(values, lambda value: value.isNull() | ~is_finite(value))
    )
    if invalid_count := invalid_rows.count():
        raise AuditError(
            f"{invalid_count} feature vectors hold a null, NaN or infinite value"
        )
    return {}


VECTORS = Stage(
    "vectors",
    encoded_flights,
    (MODEL,),
    _audit_finite_values,
    clustered=True,
    derived=("scaled", "hot_positions"),
    restore=arrays_from_vectors,
)


def load_training_sets(warehouse: Warehouse) -> TrainingSets:
    """Load the training, validation and test sets from the materialized feature vectors."""
    flights = with_split(filter_departed(warehouse.table(VECTORS)))
    split = col("split_name")
    return TrainingSets(
        *(flights.where(split == name) for name in ("train", "validation", "test"))
    )


def _load_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same categorical features as the model table, skipping the expensive weather join."""
    flights = with_holidays(load_departures(Warehouse(spark, data_dir)))
    sentinels = {
        name: domain.FLIGHT_SENTINELS[name] for name in ("type", "holiday_in2dayrange")
    }
    return flights.select("flight_id", *domain.CATEGORICAL_FEATURES).na.fill(sentinels)


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = filter_training_years(load_departures(Warehouse(spark, data_dir)))
    return flights.where(col("label") != domain.CANCELLED).select("flight_id", "label")


def split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign flights to the training, validation and test sets by UTC year."""
    flights = with_split(load_departures(Warehouse(spark, data_dir)))
    return flights.select("flight_id", "year", "split_name")


def blocked_time_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Split the years before the test year into equal folds for blocked time series cross-validation."""
    flights = filter_cross_validation_years(
        load_departures(Warehouse(spark, data_dir))
    ).select("flight_id", DEPARTURE)
    return assign_folds(flights, DEPARTURE, blocked_folds(flights, DEPARTURE, folds))


def sample_fraction(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    per_mille: Sequence[int] = SAMPLES_PER_MILLE,
) -> DataFrame:
    """Draw reproducible samples (0.1% and 10% by default) from the training and validation flights."""
    sample_rates = explode(lit(list(per_mille))).alias("per_mille")
    return (
        split_by_time(spark, data_dir)
        .where(col("split_name") != "test")
        .select(sample_rates, "flight_id", "split_name", "year")
        .where(in_sample("flight_id", col("per_mille") / 1000, seed))
    )


def undersample_on_time(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Undersample on-time training flights to roughly match the number of delayed flights."""
    flights = _load_training_labels(spark, data_dir)
    return undersample(flights, "label", "flight_id", domain.DELAYED, seed)


def oversample_delayed(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Oversample delayed training flights to match the number of on-time flights."""
    flights = _load_training_labels(spark, data_dir)
    oversampled = oversample(flights, "label", "flight_id", domain.ON_TIME, seed)
    return oversampled.select("flight_id", "copy_number", "label")


def smote_delayed(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Generate synthetic delayed training rows with SMOTE to balance the two classes."""
    train = load_training_sets(Warehouse(spark, data_dir)).train
    flights = train.select("flight_id", "label", "scaled", "hot_positions")
    return synthesize_delayed_flights(flights, seed, max_cell_rows).drop("label")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each categorical feature's values by descending frequency in the training years."""
    flights = filter_training_years(_load_categorical_features(spark, data_dir))
    return category_index(flights, domain.CATEGORICAL_FEATURES, "flights")


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode categorical features using the vocabulary from the training years."""
    flights = _load_categorical_features(spark, data_dir)
    encoder = OneHot.fit(filter_training_years(flights), domain.CATEGORICAL_FEATURES)
    vector_width = lit(len(encoder.vocabulary)).alias("vector_width")
    return encoder.transform(flights).select("flight_id", "hot_positions", vector_width)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize continuous features using the mean and standard deviation of the training years."""
    flights = Warehouse(spark, data_dir).table(MODEL)
    scaler = Scaling.fit(filter_training_years(flights), domain.CONTINUOUS_FEATURES)
    return scaler.transform(flights).select("flight_id", "scaled")


def build_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the feature vectors and return the training, validation and test rows."""
    vectors = Warehouse(spark, data_dir).rebuild(VECTORS)
    return with_split(filter_departed(vectors)).select(
        "flight_id",
        "split_name",
        "label",
        "dep_delay_new",
        "scaled",
        "hot_positions",
        lit(len(feature_names(vectors))).alias("feature_count"),
    )
