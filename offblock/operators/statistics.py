"""Summary statistics, exact percentiles and the chi-square test."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    dense_rank,
    floor,
    stddev_samp,
    when,
)

from offblock.functions.chance import chi_square_tail
from offblock.operators.layout import unpivot_by_position, name_at_index
from offblock.operators.rates import DIMENSION_KEYS, explode_dimensions


def column_statistics(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column's non-null values."""
    numeric_df = rows.select(*by, *[col(name).cast("double") for name in columns])
    statistics = {
        "value_count": count,
        "mean_value": avg,
        "stddev_value": stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    return (
        unpivot_by_position(numeric_df, by)
        .groupBy(*by, "place")
        .agg(*[agg_func("value").alias(name) for name, agg_func in statistics.items()])
        .select(*by, name_at_index("place", columns).alias("column_name"), *statistics)
    )


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    total_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the non-null count and linearly interpolated percentiles per group.

    Only a histogram is shuffled and sorted, so this suits low-cardinality values such as whole minutes.
    """
    window = Window.partitionBy(*keys)
    histogram = (
        rows.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumns(
            {
                "_through": F.sum("_rows").over(window.orderBy(value_col)),
                total_col: F.sum("_rows").over(window),
            }
        )
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("_through") > rank, col(value_col).cast("double")))

    def percentile(quantile: float) -> Column:
        rank = (col(total_col) - 1) * float(quantile)
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        return lower + (upper - lower) * (rank - floor(rank))

    return histogram.groupBy(*keys, total_col).agg(
        *[percentile(quantile).alias(name) for name, quantile in quantiles.items()]
    )


def chi_square(rows: DataFrame, features: Sequence[str], outcome_col: str) -> DataFrame:
    """Run Pearson's chi-square test of independence between each categorical feature and the outcome.

    Null is treated as a category. Only non-empty contingency table cells are stored. An empty cell
    contributes its expected count; per category, these sum to the category total minus the expected
    counts of its non-empty cells.
    """
    contingency_df = (
        explode_dimensions(rows, features, [outcome_col])
        .groupBy(*DIMENSION_KEYS, outcome_col)
        .count()
    )

    def marginal_total(*keys: str) -> Column:
        return (
            F.sum("count").over(Window.partitionBy("dimension", *keys)).cast("double")
        )

    total = col("total")
    category_total = col("in_category")
    expected = category_total * col("in_outcome") / total
    nonempty_term = F.sum((col("count") - expected) ** 2 / expected)
    empty_term = category_total * (total - F.sum("in_outcome")) / total
    dof = ((count("*") - 1) * (F.max("outcomes") - 1)).cast("int")
    p_value = chi_square_tail(col("statistic"), col("degrees_of_freedom"))
    return (
        contingency_df.withColumns(
            {
                "total": marginal_total(),
                "in_category": marginal_total("group_value"),
                "in_outcome": marginal_total(outcome_col),
                "outcomes": dense_rank().over(
                    Window.partitionBy("dimension").orderBy(outcome_col)
                ),
            }
        )
        .groupBy(*DIMENSION_KEYS, total, category_total)
        .agg(
            (nonempty_term + empty_term).alias("deviation"),
            F.max("outcomes").alias("outcomes"),
        )
        .groupBy(col("dimension").alias("feature"))
        .agg(
            when(dof > 0, F.sum("deviation")).otherwise(0.0).alias("statistic"),
            dof.alias("degrees_of_freedom"),
        )
        .withColumn("p_value", p_value)
    )
