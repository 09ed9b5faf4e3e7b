"""Partition the pairwise comparisons within candidate groups into tasks of bounded size.

A candidate group is a ``pivot`` and its member ``node`` rows, each weighted by ``load``. Members are
hashed into blocks with a total load of about ``block_rows``. A tile pairs a ``block`` with a ``partner``
block. Each member has one row per tile it belongs to, with the ``root`` of its current cluster.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from offblock.llm.frames import with_join_hint, working_table


def block_counts(members: DataFrame, block_rows: int) -> DataFrame:
    """Return the number of ``blocks`` needed for each candidate group."""
    num_blocks = ceil(F.sum("load") / block_rows).alias("blocks")
    return working_table(members.groupBy("pivot").agg(num_blocks), "block-counts")


def class_layouts(members: DataFrame, block_rows: int) -> DataFrame:
    """Return the block layout of each candidate group that has multiple clusters.

    ``largest`` is the root of the largest cluster, ``settled`` is that cluster's block count, and
    ``loose`` is the block count for all other members.
    """
    cluster_loads = members.groupBy("pivot", "root").agg(F.sum("load").alias("load"))
    largest = F.max(struct("load", "root"))
    layouts = cluster_loads.groupBy("pivot").agg(
        largest["root"].alias("largest"),
        ceil(largest["load"] / block_rows).alias("settled"),
        ceil((F.sum("load") - largest["load"]) / block_rows).alias("loose"),
    )
    return working_table(layouts.where(col("loose") > 0), "class-layouts")


def build_pivot_tiles(members: DataFrame, counts: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot to every tile."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    member_blocks = when(col("node") == col("pivot"), all_blocks).otherwise(
        array(_assign_block("blocks"))
    )
    assigned = members.join(with_join_hint(counts), "pivot").withColumn(
        "own", explode(member_blocks)
    )
    return _explode_tiles(
        assigned.withColumn("root", col("node")), col("own"), array("own")
    )


def build_largest_cluster_tiles(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build tiles that compare members outside the largest cluster with each other and with that cluster."""
    is_outside = col("root") != col("largest")
    num_outside_blocks = col("loose")
    block = when(is_outside, _assign_block("loose")).otherwise(
        num_outside_blocks + _assign_block("settled")
    )
    partners = sequence(
        lit(0), num_outside_blocks + when(is_outside, col("settled")).otherwise(0) - 1
    )
    return _explode_tiles(
        members.join(with_join_hint(layouts), "pivot"), block, partners
    )


def with_anchors(members: DataFrame, block_rows: int) -> DataFrame:
    """Build tiles that compare each member with every ``anchor`` whose ``size`` is at most its ``reach``.

    Each candidate group runs two searches, so the cluster with the most anchors is never compared with
    itself: its members probe the anchors outside it, and all other members probe all anchors. In each
    search, anchors are sorted by ascending size and probes by descending reach. A member's candidates
    then form a prefix of the opposite side, and it is paired only with the blocks covering that prefix.
    """
    is_outside = col("root") != col("largest")
    is_anchor = col("anchor")
    is_probe = col("seeks")
    cluster_loads = (
        members.where(is_anchor)
        .groupBy("pivot", "root")
        .agg(F.sum("load").alias("load"))
    )
    largest = cluster_loads.groupBy("pivot").agg(
        F.max(struct("load", "root"))["root"].alias("largest")
    )
    members = members.join(
        with_join_hint(working_table(largest, "largest-classes")), "pivot"
    )

    def make_role(search_id: Column, probe_side: bool) -> Column:
        sort_key = col("reach" if probe_side else "size").cast("long").alias("mark")
        return struct(
            search_id.alias("search"), lit(probe_side).alias("seeks"), sort_key
        )

    def encode_block_id(block: Column, probe_side: Column) -> Column:
        return 4 * block + 2 * col("search") + probe_side.cast("int")

    roles = array(
        make_role(when(is_outside, 0).otherwise(1), probe_side=True),
        when(is_anchor, make_role(lit(0), probe_side=False)),
        when(is_anchor & is_outside, make_role(lit(1), probe_side=False)),
    )
    member_roles = members.select(
        "pivot", "node", "root", "load", inline(array_compact(roles))
    )
    joined = member_roles.join(
        _compute_cumulative_loads(member_roles).hint("shuffle_hash"),
        ["pivot", "search", "seeks", "mark"],
    )
    block = floor((col("ahead") + _assign_block("abreast")) / block_rows)
    partners = sequence(lit(0), ceil(col("faced") / block_rows) - 1)
    return _explode_tiles(
        joined,
        encode_block_id(block, is_probe),
        transform(partners, lambda partner: encode_block_id(partner, ~is_probe)),
    )


def _compute_cumulative_loads(member_roles: DataFrame) -> DataFrame:
    """Compute running load totals for each side of a search and each sort key (``mark``).

    ``abreast`` is the load at that key, ``ahead`` is the preceding load on the same side, and ``faced``
    is the load to compare against on the opposite side. The windows run over distinct sizes, so they
    are bounded by the longest text rather than by the size of the candidate group.
    """
    is_probe = col("seeks")
    load = col("abreast")
    search_window = Window.partitionBy("pivot", "search")
    running_probe_load = F.sum(when(is_probe, load)).over(
        search_window.orderBy(desc("mark"))
    )
    running_anchor_load = F.sum(when(~is_probe, load)).over(
        search_window.orderBy("mark")
    )
    preceding_load = (
        when(is_probe, running_probe_load).otherwise(running_anchor_load) - load
    )
    opposite_load = when(is_probe, running_anchor_load).otherwise(running_probe_load)
    cumulative_loads = (
        member_roles.groupBy("pivot", "search", "seeks", "mark")
        .agg(F.sum("load").alias("abreast"))
        .withColumns({"ahead": preceding_load, "faced": opposite_load})
    )
    return working_table(cumulative_loads.where(col("faced") > 0), "line-places")


def _explode_tiles(members: DataFrame, block: Column, partners: Column) -> DataFrame:
    return members.select(
        "pivot",
        "node",
        "root",
        block.alias("block"),
        explode(partners).alias("partner"),
    )


def _assign_block(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))
