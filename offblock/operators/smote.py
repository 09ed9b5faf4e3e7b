"""SMOTE: oversampling by interpolating between minority rows and their neighbors (Chawla et al., 2002)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema

from offblock.functions.chance import deterministic_uniform
from offblock.operators.joins import checked_lookup
from offblock.operators.neighbors import (
    MAX_CELL_ROWS,
    as_matrix,
    partition_into_cells,
    find_nearest_neighbors,
)
from offblock.operators.ordering import with_running_total
from offblock.operators.sampling import DEFAULT_SEED

_CELL_SLICES = 4096


def smote(
    minority_df: DataFrame,
    id_col: str,
    vector_col: str,
    num_synthetic: int,
    neighbors: int = 5,
    seed: int = DEFAULT_SEED,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Generate exactly ``num_synthetic`` rows, distributed as evenly as possible over the input rows.

    Each is identified by its base row's ``id_col`` and a ``copy_number``. Its vector is interpolated
    by the fraction ``gap`` towards ``neighbor_id``, one of the nearest neighbors in the base row's
    cell or its overlap. ``vector_col`` is an array of doubles; all other columns are copied from the
    base row. The result is empty for fewer than two input rows.
    """
    cells = partition_into_cells(
        minority_df, id_col, vector_col, neighbors + 1, max_cell_rows, seed
    )
    sizes = cells.where(~col("guest")).groupBy("cell").count()
    sizes = sizes.withColumn("slice", pmod("cell", lit(_CELL_SLICES)))
    offsets = checked_lookup(
        with_running_total(sizes, "count", "cell", "slice").select(
            "cell", "before", "total"
        )
    )

    def cumulative_copies(rank_offset: int) -> Column:
        """Allocate i * num_synthetic // total copies to the first i rows overall, so the sum is exact."""
        rank = (col("before") + col("place") + rank_offset).cast("decimal(19)")
        return call_function("div", rank * num_synthetic, col("total"))

    copy_key = struct(id_col, "copy_number")
    neighbor = col("near")[
        (deterministic_uniform(copy_key, seed, "smote neighbour") * size("near")).cast(
            "int"
        )
    ]
    gap = col("gap")
    interpolated = zip_with(
        vector_col, col("partner")[vector_col], lambda x, y: x + gap * (y - x)
    )
    return (
        _with_neighbors(cells, id_col, vector_col, neighbors)
        .join(offsets, "cell")
        .withColumn("copies", (cumulative_copies(1) - cumulative_copies(0)).cast("int"))
        .where((col("total") > 1) & (col("copies") > 0))
        .withColumn("copy_number", explode(sequence(lit(1), "copies")))
        .withColumns(
            {
                "partner": neighbor,
                "gap": deterministic_uniform(copy_key, seed, "smote gap"),
            }
        )
        .withColumns({"neighbor_id": col("partner")[id_col], vector_col: interpolated})
        .select(
            id_col,
            "copy_number",
            "neighbor_id",
            "gap",
            *minority_df.drop(id_col).columns
        )
    )


def _with_neighbors(
    cells: DataFrame, id_col: str, vector_col: str, num_neighbors: int
) -> DataFrame:
    """Return each cell's primary rows with their index (``place``) and neighbor ids and vectors (``near``)."""
    added_cols = {"place": lit(0), "near": array(struct(id_col, vector_col))}
    schema = cells.withColumns(added_cols).schema.toNullable()

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("guest", "ascending"), (id_col, "ascending")])
        num_primary = cell["guest"].combine_chunks().false_count
        k = min(num_neighbors, cell.num_rows - 1)
        neighbors = cell.select([id_col, vector_col]).take(
            find_nearest_neighbors(as_matrix(cell[vector_col]), num_primary, k).ravel()
        )
        structs = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in neighbors], neighbors.column_names
        )
        return (
            cell.slice(0, num_primary)
            .append_column("place", pa.array(np.arange(num_primary)))
            .append_column(
                "near",
                pa.ListArray.from_arrays(np.arange(num_primary + 1) * k, structs),
            )
            .cast(to_arrow_schema(schema))
        )

    return cells.groupBy("cell").applyInArrow(search_cell, schema)
