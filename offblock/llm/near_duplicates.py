"""Cluster near-duplicate documents using SetSketch and locality-sensitive hashing (LSH).

1. Sketch every text. Documents with identical shingle sets are represented by the lowest id.
2. Split the registers into LSH bands. The first document in a band's bucket is its *pivot*, and all
   buckets with the same pivot form a *candidate group* (see ``_circles``). Two documents that share
   a band therefore share a group.
3. Compare each group in *tiles* (pairs of blocks) of bounded size. A joint estimate prunes unlikely
   pairs, the full shingle sets verify the rest, and only edges that merge two clusters are emitted.
4. Most groups fit in one tile. In larger groups, each block is first paired only with the pivot,
   which merges a large cluster of near-duplicates in linear time. Documents still in different
   clusters are then compared block by block, skipping pairs ruled out by shingle counts: pages that
   only share a template, outliers of a cluster, or two similar clusters below the threshold.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from offblock.llm import tiles
from offblock.llm.batches import (
    lengths_to_offsets,
    pack,
    sliced_udf,
    make_struct_array,
    unpack,
)
from offblock.llm.components import connected_components
from offblock.llm.frames import (
    document_key,
    with_join_hint,
    text_hash,
    sanitize_text,
    with_struct_fields,
    left_join_as_struct,
    working_table,
)
from offblock.llm.setsketch import (
    REGISTER_TYPE,
    NUM_REGISTERS,
    JointEstimate,
    band_width,
    sketch_sets,
)
from offblock.llm.words import Words, rabin_karp
from offblock.sources.stored import interim_tables

# When sizing blocks, a text counts as one extra row per this many shingles.
_SHINGLES_PER_ROW = 2_000
# Comparing a group against this many ``loose`` blocks costs about as much as counting its shingles.
_SMALL_BLOCK_COUNT = 4


@dataclass(frozen=True)
class NearDuplicates:
    """Clusters documents whose word shingle sets have a Jaccard similarity of at least ``min_percent``.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words forms a single
    shingle. ``block_rows`` only controls task size and does not affect the results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    block_rows: int = 256

    def __post_init__(self):
        if (
            min(self.shingle_words, self.block_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "shingle_words and block_rows must be positive, and min_percent from 1 to 100"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

        ``component_id`` is the smallest id in the connected component, and that document is kept.
        Null, empty or blank text has no shingles and matches nothing. Rows with a null id have no
        component and are kept. Duplicate rows get identical results, while rows with the same id
        but different text are separate documents.
        """
        with interim_tables(docs.sparkSession) as retain:
            return retain(
                working_table(self._classified(docs).drop("version"), "classes")
            )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, returning the rows that ``classes`` marks as kept with all their columns."""
        with interim_tables(docs.sparkSession) as retain:
            keys = (
                self._classified(docs)
                .where("NOT kept")
                .select(struct("doc_id", "version").alias("key"))
            )
            duplicates = retain(working_table(keys.distinct(), "copies"))
        joined, match_col = left_join_as_struct(docs, document_key(), duplicates)
        return joined.where(col(match_col).isNull()).drop(match_col)

    def _classified(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            col("doc_id").cast("long"), text_hash(), sanitize_text().alias("text")
        )
        sketch_udf = sliced_udf(
            self._sketch, "struct<n_shingles: long, digest: binary, registers: binary>"
        )
        sketches = working_table(
            with_struct_fields(texts, sketch_udf("text"), dropping=["text"]), "sketches"
        )
        # Materialize the generated node ids before use so they stay consistent across task retries.
        representatives = working_table(
            sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
            .groupBy("digest", "n_shingles", "registers")
            .agg(
                F.min("doc_id").alias("doc_id"),
                min_by("version", "doc_id").alias("version"),
            )
            .withColumn("node", monotonically_increasing_id()),
            "originals",
        )
        members = _with_roots(
            representatives.select("digest", "doc_id", "node"),
            self._roots(representatives, texts),
        )
        min_doc_ids = working_table(
            members.groupBy("root").agg(F.min("doc_id").alias("first")), "first-ids"
        )
        labels = members.join(with_join_hint(min_doc_ids), "root").select(
            "digest", "first"
        )
        component_id = when(col("doc_id").isNotNull(), coalesce("first", "doc_id"))
        return sketches.join(labels.hint("shuffle_hash"), "digest", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
            "version",
        )

    def _roots(self, representatives: DataFrame, texts: DataFrame) -> DataFrame:
        groups = self._circles(representatives)
        candidates = working_table(
            representatives.join(
                groups.select("node").distinct().hint("shuffle_hash"), "node", "semi"
            )
            .hint("shuffle_hash")
            .join(texts, ["doc_id", "version"])
            .select("node", "n_shingles", "registers", "text")
            .distinct(),
            "candidates",
        )
        block_counts = tiles.block_counts(groups, self.block_rows)
        roots = connected_components(
            self._compare(tiles.build_pivot_tiles(groups, block_counts), candidates)
        )

        multi_block_pivots = block_counts.where(col("blocks") > 1).select("pivot")
        if multi_block_pivots.isEmpty():
            return roots
        members = _with_roots(
            groups.join(with_join_hint(multi_block_pivots), "pivot"), roots
        )
        remaining_tiles = self._tiles_across_classes(
            working_table(members, "members"), candidates
        )
        new_edges = working_table(self._compare(remaining_tiles, candidates), "links")
        return (
            roots
            if new_edges.isEmpty()
            else connected_components(roots.unionByName(new_edges))
        )

    def _circles(self, representatives: DataFrame) -> DataFrame:
        """Build candidate groups: one row per ``pivot`` and ``node``, with a ``load`` for sizing blocks."""
        band_bytes = band_width(self.min_percent / 100) * REGISTER_TYPE.itemsize
        band_starts = sequence(
            lit(1),
            lit(NUM_REGISTERS * REGISTER_TYPE.itemsize - band_bytes + 1),
            lit(band_bytes),
        )
        bands = representatives.withColumn("start", explode(band_starts)).select(
            xxhash64("start", substring("registers", col("start"), band_bytes)).alias(
                "bucket"
            ),
            "node",
            (floor(col("n_shingles") / _SHINGLES_PER_ROW) + 1).alias("load"),
        )
        buckets = bands.groupBy("bucket").agg(
            F.min("node").alias("pivot"), count("*").alias("size")
        )
        pivots = working_table(buckets.where(col("size") > 1).drop("size"), "pivots")
        members = bands.join(pivots.hint("shuffle_hash"), "bucket").drop("bucket")
        return working_table(members.distinct(), "circles")

    def _tiles_across_classes(
        self, members: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Build tiles covering every cross-cluster pair in a candidate group that could still match."""
        layouts = tiles.class_layouts(members, self.block_rows)
        small_group_tiles = tiles.build_largest_cluster_tiles(
            members, layouts.where(col("loose") <= _SMALL_BLOCK_COUNT)
        )
        large_group_pivots = layouts.where(col("loose") > _SMALL_BLOCK_COUNT).select(
            "pivot"
        )
        if large_group_pivots.isEmpty():
            return small_group_tiles
        large_groups = working_table(
            members.join(with_join_hint(large_group_pivots), "pivot"), "crowds"
        )
        return small_group_tiles.unionByName(
            tiles.with_anchors(self._hopeful(large_groups, candidates), self.block_rows)
        )

    def _hopeful(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Filter to members that share enough shingles with other clusters in ``members`` to match.

        Two sets with Jaccard similarity t overlap in t / (1 + t) of their summed sizes. A member's
        overlap with all other clusters therefore bounds the ``size`` of any match. ``reach`` is that
        bound capped at the member's own size, and ``anchor`` flags members that could be the
        smaller side of a matching pair.
        """
        hashes = sliced_udf(self._shingle_hashes, "array<long>")("text")
        texts = candidates.join(
            members.select("node", "root").distinct().hint("shuffle_hash"), "node"
        )
        shingle_sets = working_table(
            texts.select("node", "root", "n_shingles", hashes.alias("hashes")),
            "shingles",
        )
        shingles = shingle_sets.withColumn("hash", explode("hashes")).drop("hashes")
        cross_cluster_flags = shingles.groupBy("hash").agg(
            (F.min("root") < F.max("root")).alias("several")
        )
        shared_shingles = working_table(
            cross_cluster_flags.where("several"), "common-shingles"
        ).hint("shuffle_hash")
        size = col("n_shingles")
        min_percent = self.min_percent
        max_match_size = floor((100 + min_percent) * col("count") / min_percent) - size
        eligible_nodes = (
            shingles.join(shared_shingles, "hash", "semi")
            .groupBy("node", "n_shingles")
            .count()
            .where(100 * col("count") >= min_percent * size)
            .select("node", size, least(max_match_size, size), max_match_size >= size)
            .toDF("node", "size", "reach", "anchor")
        )
        return working_table(
            members.join(eligible_nodes.hint("shuffle_hash"), "node"), "hopeful-members"
        )

    def _compare(self, tile_assignments: DataFrame, candidates: DataFrame) -> DataFrame:
        """Compare the documents in each tile and return the resulting edges."""

        def find_edges(tile: pa.Table) -> pa.Table:
            return self._links(tile)

        return (
            tile_assignments.join(candidates.hint("shuffle_hash"), "node")
            .withColumns(
                {"low": least("block", "partner"), "high": greatest("block", "partner")}
            )
            .groupBy("pivot", "low", "high")
            .applyInArrow(find_edges, "node long, root long")
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words(pc.ascii_lower(texts))
        shingles = words.windows(self.shingle_words, shortest=1)
        return _sets(rabin_karp(words.hashes(), shingles), shingles.texts, len(texts))

    def _shingle_hashes(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view(np.int64) for hashes in self._hashed_sets(texts)],
            pa.list_(pa.int64()),
        )

    def _sketch(self, texts: pa.Array) -> pa.StructArray:
        sets = self._hashed_sets(texts)
        sizes = np.array([len(elements) for elements in sets])
        registers = sketch_sets(
            np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets)
        )
        return make_struct_array(
            n_shingles=sizes,
            digest=pa.array(
                [xxhash.xxh3_128_digest(elements.tobytes()) for elements in sets]
            ),
            registers=pack(registers.ravel(), np.arange(len(sets) + 1) * NUM_REGISTERS),
        )

    def _links(self, tile: pa.Table) -> pa.Table:
        """Return node-to-root edges that merge the same clusters as all matching pairs in the tile would."""
        registers = unpack(tile["registers"], REGISTER_TYPE)[0].reshape(
            -1, NUM_REGISTERS
        )
        sizes, blocks, partners, initial_roots = (
            tile[name].to_numpy() for name in ("n_shingles", "block", "partner", "root")
        )
        roots, shingle_sets = initial_roots.copy(), None
        for row in range(1, tile.num_rows):
            candidate_rows = np.flatnonzero(
                (roots[:row] != roots[row]) & (blocks[:row] == partners[row])
            )
            if len(candidate_rows):
                estimate = JointEstimate(
                    registers[row],
                    registers[candidate_rows],
                    sizes[row],
                    sizes[candidate_rows],
                )
                candidate_rows = candidate_rows[
                    estimate.may_reach(self.min_percent / 100)
                ]
            if len(candidate_rows):
                shingle_sets = shingle_sets or _ShingleSets(
                    tile["text"].combine_chunks(), self.shingle_words
                )
                roots_to_merge = roots[
                    [
                        row,
                        *candidate_rows[
                            shingle_sets.similar(row, candidate_rows, self.min_percent)
                        ],
                    ]
                ]
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        nodes, first_rows = np.unique(initial_roots, return_index=True)
        is_merged = nodes != roots[first_rows]
        return pa.table(
            {"node": nodes[is_merged], "root": roots[first_rows][is_merged]}
        )


class _ShingleSets:
    """Exact shingle sets for a tile's texts, integer-encoded by their words to avoid hash collisions."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = Words(pc.ascii_lower(texts))
        shingles = words.windows(shingle_words, shortest=1)
        codes = words.window_codes(shingles)
        self._sets = _sets(codes, shingles.texts, len(texts))
        self._marked = np.zeros(len(codes), bool)

    def similar(
        self, row: int, candidate_rows: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return a mask of the candidates whose Jaccard similarity to ``row`` is at least ``min_percent``."""
        query_set = self._sets[row]
        candidate_sets = [self._sets[candidate] for candidate in candidate_rows]
        sizes = np.array([len(elements) for elements in candidate_sets])
        self._marked[query_set] = True
        hits = self._marked[np.concatenate(candidate_sets)]
        self._marked[query_set] = False
        intersection_sizes = np.add.reduceat(
            hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= min_percent * (
            len(query_set) + sizes - intersection_sizes
        )


def _sets(values: np.ndarray, set_ids: np.ndarray, n_sets: int) -> list[np.ndarray]:
    """Return the sorted distinct values for each set id. ``set_ids`` must be in ascending order."""
    runs = (
        np.sort(values[start:end])
        for start, end in pairwise(np.searchsorted(set_ids, np.arange(n_sets + 1)))
    )
    return [np.concatenate([run[:1], run[1:][run[1:] != run[:-1]]]) for run in runs]


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(with_join_hint(roots), "node", "left")
    return joined.withColumn("root", coalesce("root", "node"))
