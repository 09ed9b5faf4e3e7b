"""Evaluation metrics as grouped aggregates, so one scan evaluates any number of models and datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from offblock.functions.numbers import ratio_or_zero
from offblock.operators.ordering import Slices

CLASSIFIER_METRICS = ("accuracy", "precision", "recall", "weighted_f1")
CONFUSION_COUNTS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)
REGRESSOR_METRICS = ("mae", "mse", "rmse", "r2")


def confusion_counts(
    scored_df: DataFrame, by: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    """Count the ``rows`` in each non-empty cell of each group's confusion matrix."""
    return scored_df.groupBy(*by, label_col, prediction_col).agg(
        count("*").alias("rows")
    )


def class_metrics(
    scored_df: DataFrame, by: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    """Compute counts, precision, recall and F1 per group and class. Undefined metrics are 0.

    The group's ``accuracy`` and support-weighted ``weighted_f1`` are repeated on each of its rows.
    """
    row_count = col("rows")
    zero = lit(0).cast("long")

    def build_counts(
        class_col: str, support: Column, predicted: Column, correct: Column
    ) -> Column:
        counts = {"support": support, "predicted": predicted, "correct": correct}
        fields = [value.alias(name) for name, value in counts.items()]
        return struct(col(class_col).cast("int").alias("label"), *fields)

    label_counts = build_counts(
        label_col,
        row_count,
        zero,
        when(col(label_col) == col(prediction_col), row_count).otherwise(zero),
    )
    prediction_counts = build_counts(prediction_col, zero, row_count, zero)
    group_window = Window.partitionBy(*by)
    total = F.sum("support").over(group_window)
    f1 = 2 * col("correct") / (col("support") + col("predicted"))
    return (
        confusion_counts(scored_df, by, label_col, prediction_col)
        .select(*by, inline(array(label_counts, prediction_counts)))
        .groupBy(*by, "label")
        .agg(*[F.sum(name).alias(name) for name in ("support", "predicted", "correct")])
        .withColumns(
            {
                "class_precision": ratio_or_zero("correct", "predicted"),
                "class_recall": ratio_or_zero("correct", "support"),
                "class_f1": f1,
                "accuracy": F.sum("correct").over(group_window) / total,
                "weighted_f1": F.sum(f1 * col("support")).over(group_window) / total,
            }
        )
    )


def classification_summary(
    scored_df: DataFrame,
    by: Sequence[str],
    label_col: str,
    prediction_col: str,
    positive_label: int = 1,
) -> DataFrame:
    """Return one row per group with overall metrics and one-vs-rest metrics for the positive class."""

    def sum_positive_class(count_col: str) -> Column:
        return F.sum(when(col("label") == positive_label, col(count_col)).otherwise(0))

    true_positives, predicted, actual = map(
        sum_positive_class, ("correct", "predicted", "support")
    )
    return (
        class_metrics(scored_df, by, label_col, prediction_col)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("rows"),
            F.max("accuracy").alias("accuracy"),
            ratio_or_zero(true_positives, predicted).alias("precision"),
            ratio_or_zero(true_positives, actual).alias("recall"),
            F.max("weighted_f1").alias("weighted_f1"),
            true_positives.alias("true_positives"),
            (predicted - true_positives).alias("false_positives"),
            (actual - true_positives).alias("false_negatives"),
            (F.sum("support") - predicted - actual + true_positives).alias(
                "true_negatives"
            ),
        )
    )


def binary_metric_aggregates(label_col: str, prediction_col: str) -> dict[str, Column]:
    """Return classifier metrics for 0/1 labels as aggregate expressions that can be combined with others."""

    def count_class(label: int) -> tuple[Column, Column, Column]:
        actual = col(label_col) == label
        predicted = col(prediction_col) == label
        return count_if(actual & predicted), count_if(predicted), count_if(actual)

    class_counts = [count_class(0), count_class(1)]
    row_count = count("*")
    f1_terms = [
        actual * ratio_or_zero(2 * correct, predicted + actual)
        for correct, predicted, actual in class_counts
    ]
    true_positives, predicted, actual = class_counts[1]
    return {
        "accuracy": try_divide(class_counts[0][0] + true_positives, row_count),
        "precision": ratio_or_zero(true_positives, predicted),
        "recall": ratio_or_zero(true_positives, actual),
        "weighted_f1": try_divide(sum(f1_terms), row_count),
    }


def regression_metric_aggregates(
    label_col: str, prediction_col: str
) -> dict[str, Column]:
    """Return the ``mae``, ``mse``, ``rmse`` and ``r2`` aggregates. ``r2`` is null if the label is constant."""
    error = col(prediction_col) - col(label_col)
    mse = avg(error * error)
    unexplained_ratio = when(
        F.min(label_col) < F.max(label_col), try_divide(mse, var_pop(label_col))
    )
    return {
        "mae": avg(F.abs(error)),
        "mse": mse,
        "rmse": sqrt(mse),
        "r2": 1 - unexplained_ratio,
    }


def regression_summary(
    scored_df: DataFrame, by: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row per group with its ``rows`` count and the ``regression_metric_aggregates``."""
    metrics = [
        value.alias(name)
        for name, value in regression_metric_aggregates(
            label_col, prediction_col
        ).items()
    ]
    return scored_df.groupBy(*by).agg(count("*").alias("rows"), *metrics)


def adjusted_r2(r2: Column, row_count: Column, features: int) -> Column:
    """Return R2 adjusted for the number of features, or null if there are no residual degrees of freedom."""
    return when(
        row_count > features + 1,
        1 - (1 - r2) * (row_count - 1) / (row_count - features - 1),
    )


def area_under_roc(
    scored_df: DataFrame,
    by: Sequence[str],
    label_col: str,
    score_col: str,
    slices: Slices | None = None,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per group, for label 1 against label 0.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting
    half. Pairs are counted within each slice of the score range, then across slices from their totals.
    """
    valid_df = scored_df.where(
        col(label_col).isin(0, 1) & col(score_col).isNotNull() & ~isnan(score_col)
    )
    slices = slices or Slices.fit(valid_df, col(score_col), scored_df.count())
    score_counts_df = valid_df.groupBy(*by, score_col).agg(
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    )
    positives = col("positives").cast("double")
    negatives = col("negatives")
    totals = [F.sum(name).alias(name) for name in ("positives", "negatives", "wins")]
    cum_negatives_by_score = F.sum(negatives).over(
        Window.partitionBy(*by, "slice").orderBy(score_col)
    )
    cum_negatives_by_slice = F.sum(negatives).over(
        Window.partitionBy(*by).orderBy("slice")
    )
    return (
        slices.assign(score_counts_df, col(score_col), "slice")
        .withColumn("wins", positives * (cum_negatives_by_score - negatives / 2))
        .groupBy(*by, "slice")
        .agg(*totals)
        .withColumn(
            "wins", col("wins") + positives * (cum_negatives_by_slice - negatives)
        )
        .groupBy(*by)
        .agg(*totals)
        .withColumn("auc", try_divide("wins", positives * negatives))
        .drop("wins")
    )
