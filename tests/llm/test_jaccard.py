"""Tests for the Jaccard join and connected components against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest

from tests.builders import frame, rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    sort_rows,
    generate_text,
    table,
)
from tillmart.llm.components import connected_components
from tillmart.llm.jaccard import JaccardJoin, SimilarityConfig
from tillmart.llm.shingles import Banding


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_changes):
        words[i] = f"new{seed}"
    return " ".join(words)


DRIFT_WORDS = generate_text(2, 300).split()
CORPUS = [
    *EDGE_CASE_DOCS,
    (10, "TWICE, the same row!"),
    (11, "?!"),
    (12, "?!"),
    (13, "!?"),
    (14, ""),
    (15, "a text without an ID"),
    (16, "a b c d e f g h"),
    (17, "a b c d e f g h i"),
    (18, mutate_text(EDGE_CASE_DOCS[-1][1], 0, 100)),
    *((100 + n, mutate_text(generate_text(1, 200), n % 45, n % 5)) for n in range(60)),
    *((200 + n, " ".join(DRIFT_WORDS[8 * n : 8 * n + 100])) for n in range(20)),
    *(
        (300 + n, f"{generate_text(3, 80)} {generate_text(300 + n, 25)}")
        for n in range(20)
    ),
]


def jaccard_similarity(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a and b else 0


def make_shingles(text: str | None) -> set:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    if not words:
        return {text} if text else set()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def find_components(num_nodes: int, edges) -> list[frozenset]:
    components = [frozenset([node]) for node in range(num_nodes)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return components


SHINGLE_SETS = [make_shingles(text) for _, text in CORPUS]
SIMILAR_PAIRS = [
    (a, b)
    for a, b in combinations(range(len(SHINGLE_SETS)), 2)
    if jaccard_similarity(SHINGLE_SETS[a], SHINGLE_SETS[b]) >= 0.8
]
CANONICAL_DOCS = [
    min(
        (CORPUS[n] for n in component if CORPUS[n][0] is not None),
        key=lambda doc: doc[0],
    )
    for component in find_components(len(CORPUS), SIMILAR_PAIRS)
]


@pytest.fixture(scope="module")
def join(spark) -> JaccardJoin:
    docs_df = table(
        spark, DOCS_SCHEMA, CORPUS, "row", "_row", "number", "node", "block"
    )
    return JaccardJoin(docs_df, SimilarityConfig(block_nodes=8))


def test_clusters_and_edge_counts_match_brute_force(join, no_broadcast):
    assert rows(join.classes()) == sort_rows(
        (doc_id, CANONICAL_DOCS[n][0], sum(n in pair for pair in SIMILAR_PAIRS))
        for n, (doc_id, _) in enumerate(CORPUS)
    )


def test_keeps_one_row_per_cluster_with_all_columns(join):
    assert rows(join.one_per_class()) == sort_rows(
        (*doc, *["extra"] * 6) for doc in set(CANONICAL_DOCS)
    )


def test_pairs_use_lowest_id_of_each_distinct_shingle_set(join):
    id_index_pairs = sort_rows(
        (doc_id, n) for n, (doc_id, _) in enumerate(CORPUS) if doc_id is not None
    )
    min_ids = {
        frozenset(SHINGLE_SETS[n]): doc_id for doc_id, n in reversed(id_index_pairs)
    }
    assert rows(join.pairs()) == sorted(
        (*sorted([min_ids[a], min_ids[b]]), jaccard_similarity(a, b))
        for a, b in combinations(min_ids, 2)
        if jaccard_similarity(a, b) >= 0.8
    )


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin(table(spark, DOCS_SCHEMA, [])).classes().isEmpty()


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.95), (1, 0.99)]
)
def test_uses_most_selective_banding_that_meets_target_recall(threshold, recall):
    bands, rows_per_band = banding = Banding.for_recall(threshold, recall, 256)
    assert bands * rows_per_band <= 256
    assert (
        banding.recall(threshold)
        >= recall
        > Banding(bands - 1, rows_per_band).recall(threshold)
    )
    assert (
        Banding(256 // (rows_per_band + 1), rows_per_band + 1).recall(threshold)
        < recall
    )


def test_finds_components_of_chains_stars_and_cycles_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 400)]
        + [(7, 6), (60, 0)]
    )
    edges += [(rng.randrange(400, 700), rng.randrange(700, 1000)) for _ in range(250)]
    actual = {}
    edges_df = frame(spark, "a long, b long", [*edges, (80, 80), (None, 81)])
    for node, component in connected_components(edges_df).collect():
        actual.setdefault(component, []).append(node)
    expected = {nodes for nodes in find_components(1000, edges) if len(nodes) > 1}
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
