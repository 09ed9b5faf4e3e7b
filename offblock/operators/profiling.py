"""Data profiling: missing values and distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from offblock.operators.layout import unpivot_by_position, name_at_index
from offblock.sources.tables import materialize_summary

# A default HyperLogLog sketch has about 5% error; summing 64 over disjoint hash buckets divides that by 8.
_SKETCH_SHARDS = 64


def count_missing_values(
    df: DataFrame, by: Sequence[str] = (), placeholder: str | None = None
) -> DataFrame:
    """Return ``row_count`` and ``missing_count`` per group and ``column_name``.

    Nulls, NaNs and strings equal to ``placeholder`` count as missing.
    """

    def is_missing(name: str, dtype: str) -> Column:
        value = col(name)
        if dtype in ("float", "double"):
            return value.isNull() | value.isNaN()
        if dtype == "string" and placeholder is not None:
            return value.isNull() | (value == placeholder)
        return value.isNull()

    dtypes = {name: dtype for name, dtype in df.dtypes if name not in by}
    missing_counts = [
        count_if(is_missing(name, dtype)).alias(name) for name, dtype in dtypes.items()
    ]
    return (
        df.groupBy(*by)
        .agg(count("*").alias("row_count"), *missing_counts)
        .unpivot([*by, "row_count"], list(dtypes), "column_name", "missing_count")
        .select(*by, "column_name", "row_count", "missing_count")
    )


def drop_sparse(
    df: DataFrame, candidate_cols: Sequence[str], null_threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Drop candidate columns whose fraction of missing values is at least ``null_threshold``.

    Returns the pruned DataFrame and a report with one row per candidate. The counts are computed
    eagerly because the output schema depends on them.
    """
    null_fraction = try_divide("missing_count", "row_count")
    report_df = materialize_summary(
        count_missing_values(df.select(*candidate_cols)).select(
            "column_name",
            "row_count",
            col("missing_count").alias("null_count"),
            null_fraction.alias("null_share"),
            coalesce(null_fraction < null_threshold, lit(True)).alias("kept"),
        )
    )
    sparse_cols = [row.column_name for row in report_df.collect() if not row.kept]
    return df.drop(*sparse_cols), report_df


def exact_counts(df: DataFrame, keys: Mapping[str, str]) -> dict[str, int]:
    """Return ``row_count``, ``distinct_rows`` and each key column's distinct count under its given name.

    Full-row deduplication is skipped if any key is unique, since all rows are then distinct.
    """
    distinct_aggs = [count_distinct(key).alias(name) for name, key in keys.items()]
    row_count, *key_counts = df.agg(count("*"), *distinct_aggs).first()
    distinct_rows = row_count if row_count in key_counts else df.distinct().count()
    return {
        "row_count": row_count,
        "distinct_rows": distinct_rows,
        **dict(zip(keys, key_counts)),
    }


def estimated_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``value_count`` and a ``distinct_estimate`` (about 1% error) per ``column_name``."""
    hashes = [
        when(col(name).isNotNull(), xxhash64(name)).alias(name) for name in columns
    ]
    return (
        unpivot_by_position(df.select(*hashes))
        .groupBy("place", pmod("value", lit(_SKETCH_SHARDS)))
        .agg(
            count("value").alias("values"),
            approx_count_distinct("value").alias("distinct"),
        )
        .groupBy(name_at_index("place", columns).alias("column_name"))
        .agg(
            F.sum("values").alias("value_count"),
            F.sum("distinct").alias("distinct_estimate"),
        )
    )
