"""Test SetSketch, connected components and near-duplicate clustering against brute-force references."""

import random
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import Row

from offblock.llm import jobs, setsketch, sql, tiles
from offblock.llm.components import connected_components
from offblock.llm.near_duplicates import NearDuplicates
from tests.comparison import assert_same_table
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    get_shingles,
)


def build_sketches(sets) -> np.ndarray:
    set_indices = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    return setsketch.sketch_sets(np.concatenate(sets), set_indices, len(sets))


def random_elements(*shape: int) -> np.ndarray:
    return np.random.default_rng(shape).integers(2**64, size=shape, dtype=np.uint64)


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_near_duplicates(docs: dict, shingle_size: int) -> list[tuple]:
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in docs.items()
    }
    pairs = combinations([doc_id for doc_id in docs if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return sorted(
        (n, len(shingles[n]), root, root == n)
        for n, root in find_connected_components(docs, edges).items()
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = random_elements(3000)
    first, second, union, empty = build_sketches(
        [elements[:5], elements[3:], elements, elements[:0]]
    )
    assert (setsketch.merge(first, second) == union).all() and (
        setsketch.merge(first, empty) == first
    ).all()


@pytest.mark.parametrize(
    "shared, only_first, only_second",
    [(4, 1, 0), (80, 10, 10), (800, 0, 200), (50, 150, 50)],
)
def test_joint_estimate_is_unbiased_and_retains_pairs_at_threshold(
    shared, only_first, only_second
):
    elements = random_elements(1000, shared + only_first + only_second)
    first = build_sketches(elements[:, : shared + only_first])
    second = build_sketches(elements[:, only_first:])
    true_jaccard = shared / elements.shape[1]
    estimate = setsketch.JointEstimate(
        first, second, shared + only_first, shared + only_second
    )
    assert estimate.similarity().mean() == pytest.approx(true_jaccard, abs=0.005)
    assert estimate.similarity().std() <= 1.05 * (first == second).mean(axis=1).std()
    assert (estimate.may_reach(0.8) == (true_jaccard >= 0.8)).all()
    width = setsketch.band_width(0.8)
    bands = (first == second)[:, : setsketch.NUM_REGISTERS // width * width].reshape(
        1000, -1, width
    )
    assert bands.all(axis=2).mean() == pytest.approx(true_jaccard**width, abs=0.01)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(200, 500))]
    edges += [rng.sample(range(500, 800), 2) for _ in range(200)]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = find_connected_components(range(1000), edges)
    assert sorted(connected_components(edges_df).collect()) == [
        (n, r) for n, r in expected.items() if n != r
    ]


@pytest.fixture(scope="module")
def tangled() -> dict:
    """Corpus with many near-duplicates around the threshold, a transitive chain, boundary pairs and edge cases."""
    rng = random.Random(2)
    base_words, chain_words, long_passage = (
        generate_words(rng, count) for count in (100, 400, 60_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_passage),
        " ".join(long_passage[5000:]),
    ]
    for _ in range(120):
        replacements = {
            rng.randrange(100): word for word in generate_words(rng, rng.randrange(6))
        }
        texts.append(
            " ".join(replacements.get(i, word) for i, word in enumerate(base_words))
        )
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    for num_dropped in (20, 21):
        words = generate_words(rng, 103)
        texts += [
            " ".join(words),
            " ".join(words[num_dropped:]).upper().replace("É", "é"),
        ]
    return dict(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))


@pytest.mark.parametrize("block_rows", [8, 256])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, tangled, block_rows
):
    clusters = NearDuplicates(4, block_rows=block_rows).classes(
        create_documents_df(spark, tangled.items())
    )
    assert sorted(clusters.collect()) == brute_force_near_duplicates(tangled, 4)


def test_pages_sharing_only_a_template_skip_blockwise_comparison(spark, monkeypatch):
    rng = random.Random(3)
    anchor_counts = []
    original_with_anchors = tiles.with_anchors
    template = generate_words(rng, 150)
    docs = {n: " ".join(template + generate_words(rng, 25)) for n in range(300)}
    docs |= {1000 + n: f"{docs[n]} and more" for n in range(200, 205)}
    docs[2000] = " ".join(template[:120])

    def with_anchors_spy(members, block_rows):
        anchor_counts.append(members.where("anchor").select("node").distinct().count())
        return original_with_anchors(members, block_rows)

    monkeypatch.setattr(tiles, "with_anchors", with_anchors_spy)
    clusters = NearDuplicates(4, block_rows=16).classes(
        create_documents_df(spark, docs.items())
    )
    assert (
        sorted(clusters.collect()) == brute_force_near_duplicates(docs, 4)
        and anchor_counts[0] <= 11
    )


def test_disjoint_clusters_with_outliers_have_linear_comparison_cost(
    spark, monkeypatch
):
    rng = random.Random(4)
    tiled_row_counts = []
    original_compare = NearDuplicates._compare
    shared_words = generate_words(rng, 165)
    templates = [shared_words + generate_words(rng, 35) for _ in range(2)]
    texts = [
        template + generate_words(rng, 1) for template in templates for _ in range(150)
    ]
    texts += [generate_words(rng, 30) + templates[0][30:] for _ in range(100)]
    docs = dict(enumerate(map(" ".join, texts)))

    def compare_spy(self, tiled, candidates):
        tiled_row_counts.append(tiled.count())
        return original_compare(self, tiled, candidates)

    monkeypatch.setattr(NearDuplicates, "_compare", compare_spy)
    clusters = NearDuplicates(4, block_rows=8).classes(
        create_documents_df(spark, docs.items())
    )
    assert sorted(clusters.collect()) == brute_force_near_duplicates(docs, 4)
    pivot_row_count, cross_cluster_row_count = tiled_row_counts
    assert cross_cluster_row_count <= pivot_row_count


def test_members_are_paired_with_all_anchors_within_size_bound(spark):
    rng, members = random.Random(5), []
    for node in range(400):
        size = rng.randrange(80, 120)
        slack = rng.choice([0, 0, 1, 5, 30])
        fields = {
            "pivot": node % 2,
            "node": node,
            "root": min(node, 150),
            "load": rng.randint(1, 3),
        }
        members.append(
            Row(
                **fields,
                loose=node < 150,
                size=size,
                reach=size - slack,
                anchor=not slack,
            )
        )
    tile_nodes = defaultdict(list)
    for row in tiles.with_anchors(spark.createDataFrame(members), 16).collect():
        tile_nodes[row.pivot, row.block, row.partner].append(row.node)
    compared_pairs = {
        (a, b)
        for (p, x, y), nodes in tile_nodes.items()
        for a in nodes
        for b in tile_nodes.get((p, y, x), ())
    }
    pairs = [
        (a, b)
        for a, b in permutations(members, 2)
        if a.pivot == b.pivot and (a.loose or b.loose)
    ]
    assert {
        (a.node, b.node) for a, b in pairs if b.anchor and b.size <= a.reach
    } <= compared_pairs
    assert (
        all(members[a].loose or members[b].loose for a, b in compared_pairs)
        and max(map(len, tile_nodes.values())) <= 32
    )


def test_rows_with_same_id_and_different_text_are_separate_documents(spark):
    first, second, third = (
        corpora.generate_sentence(random.Random(seed), 80) for seed in range(3)
    )
    expected = [(1, first), (2, second), (2, f"{second} again"), (3, third)]
    docs = create_documents_df(
        spark, [*expected, (2, first), (2, f"{first} too"), (3, f"{second} too")]
    )
    with corpora.working_tables_left(spark) as remaining_tables:
        assert sorted(NearDuplicates().drop(docs).collect()) == expected
    assert remaining_tables == ["copies"]


def test_drop_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, "a b"), (1, "a b"), (2, "A  B")] * 2 + [(3, None), (4, "")]
    deduplicated = NearDuplicates().drop(
        corpora.with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert [row.doc_id for row in deduplicated.orderBy("doc_id").collect()] == [
        None,
        None,
        1,
        1,
        3,
        4,
    ]
    corpora.assert_preserves_conflicting_columns(deduplicated)


def test_handles_empty_input(spark):
    assert NearDuplicates().classes(create_documents_df(spark, [])).collect() == []


def test_job_matches_sql(spark, sample_dir):
    expected = corpora.run_in_duckdb(sql.NEAR_DUPLICATE_CLASSES, sample_dir)
    assert_same_table(
        jobs.cluster_near_duplicates(spark, sample_dir).toArrow(), expected
    )
