"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from offblock.llm.frames import with_join_hint, working_table
from offblock.sources.stored import discard


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's smallest node, given edges from ``node`` to a smaller ``root``.

    The result has one row for each node that is not the smallest of its component. Each iteration
    makes every node's smallest neighbour its parent and moves edge endpoints to their parents, so
    long paths shrink geometrically and the edge count never grows. High-degree nodes only go
    through aggregations and joins, where adaptive query execution can handle the skew.
    """
    materialized = edges = working_table(edges.select("node", "root"), "links")
    while True:
        parents = working_table(
            edges.groupBy("node").agg(F.min("root").alias("root")), "hooks"
        )
        updated_edges = working_table(_propagate_roots(edges, parents), "links")
        discard(materialized)
        if updated_edges.where("moved").isEmpty():
            discard(updated_edges)
            return parents
        discard(parents)
        materialized = updated_edges
        edges = updated_edges.where(col("node") != col("root")).drop("moved")


def _propagate_roots(edges: DataFrame, parents: DataFrame) -> DataFrame:
    node_parents = with_join_hint(parents.toDF("node", "own_hook"))
    root_parents = with_join_hint(parents.toDF("root", "next_hook"))
    is_parent_edge = col("root") == col("own_hook")
    new_src = when(is_parent_edge, col("node")).otherwise(col("own_hook"))
    new_dst = coalesce("next_hook", "root")
    return (
        edges.join(node_parents, "node")
        .join(root_parents, "root", "left")
        .select(
            greatest(new_src, new_dst).alias("node"),
            least(new_src, new_dst).alias("root"),
            (~is_parent_edge | col("next_hook").isNotNull()).alias("moved"),
        )
    )
