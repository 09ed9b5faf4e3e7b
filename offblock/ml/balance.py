"""Rebalance the on-time and delayed classes in an encoded training set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offblock.domain import DELAYED, ON_TIME
from offblock.ml.encoding import FEATURES, vectors_from_arrays
from offblock.ml.models import LABEL, ROW_ID
from offblock.operators.neighbors import MAX_CELL_ROWS
from offblock.operators.sampling import (
    DEFAULT_SEED,
    class_counts,
    oversample,
    undersample,
)
from offblock.operators.smote import smote

MODES = ("none", "under", "over", "smote")


def rebalance(encoded: DataFrame, mode: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Undersample on-time flights, oversample delayed flights or apply SMOTE; see ``MODES``."""
    if mode == "none":
        return encoded
    if mode == "under":
        return undersample(encoded, LABEL, ROW_ID, DELAYED, seed)
    if mode == "over":
        return oversample(encoded, LABEL, ROW_ID, ON_TIME, seed).drop("copy_number")
    if mode == "smote":
        synthetic = vectors_from_arrays(
            synthesize_delayed_flights(encoded.drop(FEATURES), seed), like=encoded
        )
        return encoded.unionByName(synthetic.select(*encoded.columns))
    raise ValueError(
        f"unknown rebalancing mode {mode!r}; choose from {', '.join(MODES)}"
    )


def synthesize_delayed_flights(
    flights: DataFrame, seed: int = DEFAULT_SEED, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Generate enough delayed flights to balance the classes, using SMOTE on the ``scaled`` column."""
    counts = class_counts(flights, LABEL)
    n_synthetic = counts.get(ON_TIME, 0) - counts.get(DELAYED, 0)
    delayed = flights.where(col(LABEL) == DELAYED)
    return smote(
        delayed, ROW_ID, "scaled", n_synthetic, seed=seed, max_cell_rows=max_cell_rows
    )
