"""Deterministic sampling and class rebalancing.

Random values are derived by hashing the seed and each row's unique id, so the same seed selects
the same rows regardless of input order or partitioning.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, when

from offblock.functions.chance import deterministic_uniform

DEFAULT_SEED = 1234
MAX_CLASSES = 1000


def sample(
    df: DataFrame, fraction: float, id_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep each row with probability ``fraction``. Smaller samples are subsets of larger ones."""
    return df if fraction >= 1 else df.where(in_sample(id_col, fraction, seed))


def in_sample(
    id_col: str, fraction: float | Column, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that is true for the rows ``sample`` selects."""
    return deterministic_uniform(id_col, seed, "sample") < fraction


def class_counts(df: DataFrame, label_col: str) -> dict[int, int]:
    """Return the row count of each class."""
    counts = dict(df.groupBy(label_col).count().take(MAX_CLASSES + 1))
    if len(counts) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has more than {MAX_CLASSES} values, too many for a class label"
        )
    return counts


def undersample(
    df: DataFrame,
    label_col: str,
    id_col: str,
    minority: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Downsample every larger class to approximately the size of the minority class."""
    counts = class_counts(df, label_col)
    fraction = _lookup_by_class(
        label_col,
        {label: counts.get(minority, 0) / size for label, size in counts.items()},
    )
    return df.where(deterministic_uniform(id_col, seed, "undersample") < fraction)


def oversample(
    df: DataFrame,
    label_col: str,
    id_col: str,
    majority: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replicate the rows of every smaller class to approximately the size of the majority class.

    Rows in a class get the same number of copies, plus at most one more at random. Copies are
    numbered from 1 in ``copy_number``.
    """
    counts = class_counts(df, label_col)
    ratio = _lookup_by_class(
        label_col,
        {
            label: max(1.0, counts.get(majority, 0) / size)
            for label, size in counts.items()
        },
    )
    extra_copy = (deterministic_uniform(id_col, seed, "oversample") < ratio % 1).cast(
        "int"
    )
    copy_numbers = sequence(lit(1), ratio.cast("int") + extra_copy)
    return df.withColumn("copy_number", explode(copy_numbers))


def _lookup_by_class(label_col: str, values: Mapping[int, float]) -> Column:
    cases = [
        when(col(label_col).eqNullSafe(label), value) for label, value in values.items()
    ]
    return coalesce(*cases, lit(1.0))
