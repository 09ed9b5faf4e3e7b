"""Helpers for reading Parquet with an explicit schema and running SQL over named DataFrames."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its schema."""


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, folder or glob pattern with an explicit schema.

    Spark silently fills missing columns with nulls, so the columns are checked against a footer first.
    """
    actual_columns = {name.lower() for name in spark.read.parquet(path).columns}
    missing_columns = [
        name for name in schema.names if name.lower() not in actual_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{path} lacks required columns: {', '.join(missing_columns)}"
        )
    return spark.read.schema(schema).parquet(path)


def run_sql(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL query, which may contain CTEs, against the named DataFrames in ``tables``.

    The names are scoped to this query, so the session's views are unaffected.
    """
    query = statement.strip().rstrip(";")
    if not tables:
        return spark.sql(query)
    ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **tables)


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a local relation from a few rows, such as settings or model coefficients."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Collect a summary to the driver and return it as a local relation.

    Use only when the row count is independent of data volume, such as one row per column or model.
    """
    return summary_df.sparkSession.createDataFrame(summary_df.toArrow())
