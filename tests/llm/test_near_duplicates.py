import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatledger.llm import near_duplicates as module
from seatledger.llm.components import connected_components
from seatledger.llm.frames import Workspace
from seatledger.llm.minmax_hash import MinMaxHash
from seatledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from seatledger.llm.tiles import map_tiles, plan_tiles
from seatledger.sources.tables import local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_sparse_ids,
    prose,
    with_edits,
)


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force(texts: dict) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        words = tuple((text or "").encode().lower().split())
        shingles[doc_id] = {
            words[n : n + 5] for n in range(max(len(words) - 4, 1)) if words
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    labels = reference_connected_components(shingles, edges)
    return {n: (len(shingles[n]), labels[n], labels[n] == n) for n in shingles}


def found(docs_df) -> dict:
    return collect_by_id(
        find_near_duplicates(docs_df), "n_shingles", "component_id", "kept"
    )


def make_near_duplicate_corpus() -> dict:
    """Build a corpus with exact duplicates, variants above and below the similarity threshold,
    a chain of successive edits and documents that share a passage.
    """
    base = prose(0, 200)
    chain = [prose(1, 150)]
    passage = prose(2, 80)
    for step in range(25):
        chain.append(with_edits(chain[-1], step, 3))
    texts = [
        *[base] * 30,
        *(with_edits(base, seed, 1 + seed % 9) for seed in range(90)),
        *chain,
        *(f"{passage} {prose(100 + n, 5 + n)}" for n in range(40)),
        *(prose(200 + n, 60) for n in range(20)),
        *EDGE_CASE_TEXTS * 2,
        *[
            "Two Words",
            "two\twords",
            "words two",
            "É a",
            "é a",
            "a a a a a a",
            "a a a a",
        ],
    ]
    random.Random(0).shuffle(texts)
    return assign_sparse_ids(texts)


def test_duplicate_clusters_match_brute_force(spark):
    assert found(documents(spark, make_near_duplicate_corpus())) == brute_force(
        make_near_duplicate_corpus()
    )


def test_results_unchanged_with_small_tiles_and_no_broadcasts(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(module, "SKETCHES_PER_BLOCK", 8)
    monkeypatch.setattr(module, "SHINGLES_PER_BLOCK", 1500)
    assert found(documents(spark, make_near_duplicate_corpus())) == brute_force(
        make_near_duplicate_corpus()
    )


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    passage = prose(0, 160)
    texts = {n: f"{passage} {prose(100 + n, 65)}" for n in range(150)}
    texts[150] = with_edits(texts[7], 0, 1)
    screened_group_sizes = set()

    def spy_plan_tiles(members_df, block_weight, workspace):
        if block_weight == 20:
            sizes = members_df.groupBy("group").count().collect()
            screened_group_sizes.update(row["count"] for row in sizes)
        return plan_tiles(members_df, block_weight, workspace)

    monkeypatch.setattr(module, "SKETCHES_PER_BLOCK", 20)
    monkeypatch.setattr(module, "plan_tiles", spy_plan_tiles)
    assert found(documents(spark, texts)) == brute_force(texts)
    assert brute_force(texts)[150][1] == 7 and max(screened_group_sizes) <= 21


def test_comparisons_scale_linearly_for_templated_pages(spark, monkeypatch):
    template, n_pages = prose(0, 160), 600
    texts = {n: f"{template} {prose(100 + n, 40)}" for n in range(n_pages)}
    # Add a near-duplicate, and pages with so little unique text that their prefixes include template shingles.
    texts |= {
        -1: texts[7] + " more",
        **{-n: f"{template} {prose(n, 20)}" for n in (2, 3)},
    }
    comparisons = []

    def spy_map_tiles(planned_df, function, names):
        tiles = planned_df.select("group", "is_core", F.explode("tiles")).groupBy(
            "group", "col"
        )
        pair_counts_df = tiles.agg(
            (F.count_if(~F.col("is_core")) * F.count("*")).alias("pairs")
        )
        comparisons.append(pair_counts_df.agg(F.sum("pairs")).first()[0] or 0)
        return map_tiles(planned_df, function, names)

    monkeypatch.setattr(module, "SKETCHES_PER_BLOCK", 100)
    monkeypatch.setattr(module, "map_tiles", spy_map_tiles)
    expected = brute_force(texts)
    assert found(documents(spark, texts)) == expected
    assert (expected[7][1], expected[-2][1]) == (-1, -3)
    _, n_screened, n_verified = comparisons
    assert n_screened < 2 * MinMaxHash().bands * n_pages and n_verified < 20 * n_pages


def test_similarity_threshold_is_inclusive(spark):
    first, second = (prose(seed, 104).split() for seed in (0, 1))
    texts = dict(enumerate(map(" ".join, [first, first[:79], second, second[:78]])))
    clusters_df = find_near_duplicates(documents(spark, texts))
    assert collect_by_id(clusters_df, "component_id") == {0: 0, 1: 0, 2: 2, 3: 3}


def test_long_texts_are_compared_without_truncation(spark):
    head, tail = prose(0, 30_000), prose(1, 70_000)
    texts = {
        1: f"{head} {tail}",
        2: f"{head} {prose(2, 70_000)}",
        3: f"{head[99:]} {tail}",
    }
    assert collect_by_id(
        find_near_duplicates(documents(spark, texts)), "component_id"
    ) == {1: 1, 2: 2, 3: 1}


def test_drop_near_duplicates_preserves_columns_and_deduplicates_ids(spark):
    text = prose(0, 100)
    docs_df = documents(
        spark, [(1, text), (1, text), (2, text + " more"), (None, text), (3, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_id(deduplicated_df, "text") == {1: text, None: text, 3: None}


def test_empty_input_returns_no_rows(spark):
    assert found(documents(spark, [])) == {}


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    shingles = np.random.default_rng(0).integers(2**63, size=800).astype(np.uint64)
    hasher = MinMaxHash(bands=800, rows=5)
    matches = hasher.signature(shingles[:700]) == hasher.signature(shingles[100:])
    assert [half.mean() for half in np.split(matches, 2)] == pytest.approx(
        [0.75, 0.75], abs=0.03
    )
    assert MinMaxHash().miss_probability(0.75) < 1e-5


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(300, 400)), (500, 500)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Workspace(spark) as workspace:
        components_df = connected_components(
            local_table(spark, edges, "doc_id long, other_id long"), workspace
        )
        assert collect_by_id(components_df, "component_id") == {
            n: label for n, label in expected.items() if label < n
        }


@pytest.mark.parametrize(("block_weight", "n_tiles"), [(20, 1999), (1280, 100)])
def test_tile_count_scales_linearly_for_mostly_connected_group(
    spark, block_weight, n_tiles
):
    rows = [(1, n, max(n, 1998), 1) for n in range(2000)]
    members_df = local_table(
        spark, rows, "group long, doc_id long, label long, weight long"
    )
    with Workspace(spark) as workspace:
        tiles_by_id = collect_by_id(
            plan_tiles(members_df, block_weight, workspace), "tiles"
        )
    assert len(tiles_by_id.pop(1999)) == n_tiles
    assert {len(tiles) for tiles in tiles_by_id.values()} == {1}
