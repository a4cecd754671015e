"""Tests for DartMinHash signatures, and for near-duplicate clustering against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_sentence,
)
from tests.support.compare import assert_same_rows
from tillroll.llm import set_links
from tillroll.llm.arrays import sizes_to_offsets, hash64
from tillroll.llm.dart_minhash import compute_signatures
from tillroll.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tillroll.llm.set_links import link_similar_sets


def compute_set_signatures(sets: list[dict], size: int) -> np.ndarray:
    elements = hash64(np.array([element for s in sets for element in s]))
    weights = np.array([weight for s in sets for weight in s.values()])
    return compute_signatures(
        elements, weights, sizes_to_offsets([len(s) for s in sets]), size
    )


def jaccard(a: Counter, b: Counter) -> float:
    intersection = sum(min(a[element], b[element]) for element in a.keys() & b.keys())
    return intersection / (a.total() + b.total() - intersection) if a or b else 1


def shingles(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def find_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def cluster_brute_force(sets: list[Counter]) -> list[int]:
    pairs = combinations(range(len(sets)), 2)
    return find_components(
        len(sets), ((a, b) for a, b in pairs if jaccard(sets[a], sets[b]) >= 0.8)
    )


def apply_random_edits(words: list[str], n_edits: int, rng) -> list[str]:
    positions = rng.sample(range(len(words)), n_edits)
    return [
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ({1: 1}, {1: 4}),
        ({1: 0.3, 2: 2.5}, {1: 1.2, 2: 2.0, 3: 0.1}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        (dict.fromkeys(range(50_000), 2), dict.fromkeys(range(25_000), 3)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(a, b):
    signature_a, signature_b = compute_set_signatures([a, b], 4096)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        jaccard(Counter(a), Counter(b)), abs=0.03
    )


def test_signature_is_independent_of_other_sets_in_batch():
    sets = [{5: 1}, {}, dict.fromkeys(range(3000), 1), {5: 0.5, 6: 9}]
    batch_signatures = compute_set_signatures(sets, 160)
    assert [row.all() for row in batch_signatures] == [True, False, True, True]
    assert all(
        (compute_set_signatures([s], 160) == row).all()
        for s, row in zip(sets, batch_signatures)
    )


@pytest.mark.parametrize("block_sets", [3, 6, 512])
def test_connected_components_within_group_match_brute_force(spark, block_sets):
    rng = random.Random(3)
    sets = [list(range(start, start + 18)) for start in rng.sample(range(130), 70)]
    sets_df = spark.createDataFrame([*enumerate(sets)], "id long, elements array<long>")
    members_df = sets_df.selectExpr("0L AS group", "id")
    edges = link_similar_sets(
        members_df, sets_df.selectExpr("*", "18 AS size"), 0.8, block_sets
    ).collect()
    assert find_components(len(sets), edges) == cluster_brute_force(
        [*map(Counter, sets)]
    )


def test_large_near_duplicate_group_produces_one_edge_per_duplicate(spark):
    sets_df = spark.range(3000).selectExpr(
        "id", "array_append(sequence(-20L, -1L), id) AS elements", "21 AS size"
    )
    edges_df = link_similar_sets(
        sets_df.selectExpr("0L AS group", "id"), sets_df, 0.8, block_sets=10
    )
    assert_same_rows(edges_df.filter("a <> b"), [(i, 0) for i in range(1, 3000)])


def test_large_group_sharing_only_boilerplate_is_regrouped_not_tiled(
    spark, monkeypatch
):
    sets_df = spark.range(3000).selectExpr(
        "id",
        "sequence(-10L, -1L) || sequence(id div 2 * 10, id div 2 * 10 + 9) AS elements",
    )
    original_link_tiles = set_links._link_tiles
    tile_row_counts = []

    def link_tiles_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_link_tiles(tiles_df, *args)

    monkeypatch.setattr(set_links, "_link_tiles", link_tiles_spy)
    members_df = sets_df.selectExpr("0L AS group", "id")
    sets_df = sets_df.selectExpr("*", "20 AS size")
    edges_df = (
        link_similar_sets(members_df, sets_df, 0.8, block_sets=10)
        .filter("a <> b")
        .distinct()
    )
    assert_same_rows(edges_df, [(i + 1, i) for i in range(0, 3000, 2)])
    assert tile_row_counts == [3000]


@pytest.mark.parametrize("block_sets", [2, 512])
def test_clusters_match_brute_force(spark, block_sets):
    rng = random.Random(4)
    edit_chain = [generate_words(1, 150)]
    for _ in range(25):
        edit_chain.append(
            apply_random_edits(edit_chain[-1], rng.choice([2, 3, 3, 3, 4]), rng)
        )
    variants = [
        apply_random_edits(generate_words(2, 120), rng.randrange(6), rng)
        for _ in range(90)
    ]
    boilerplate = [
        generate_words(3, 90) + generate_words(seed, rng.randrange(5, 40))
        for seed in range(100, 160)
    ]
    pairs = [
        apply_random_edits(generate_words(i // 2, 140), i % 2 * 3, rng)
        for i in range(400, 480)
    ]
    repeated_words = [["ha"] * count for count in (5, 6, 84, 104, 135)]
    texts = [
        " ".join(words)
        for words in edit_chain + variants + boilerplate + pairs + repeated_words
    ]
    texts += [*EDGE_CASE_TEXTS, "WORD ", texts[0], texts[0].upper().replace(" ", "\n")]
    rng.shuffle(texts)

    clusters_df = cluster_near_duplicates(
        documents(spark, texts), block_sets=block_sets
    )
    expected = cluster_brute_force([*map(shingles, texts)])
    assert_same_rows(
        clusters_df,
        [(doc_id, cluster_id, 1) for doc_id, cluster_id in enumerate(expected)],
    )


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    long_text = generate_sentence(1, 300_000)
    same_prefix_text = generate_sentence(1, 200_000) + generate_sentence(2, 100_000)
    rows = [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, same_prefix_text),
        (4, None),
        (5, ""),
        (None, "a"),
    ]
    rows += [
        (None, "a"),
        (6, generate_sentence(6)),
        (6, generate_sentence(6)),
        (7, generate_sentence(6)),
        (8, "x"),
        (8, "y"),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[i] for i in (0, 2, 3, 5, 6, 7, 10)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
