"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from adoptgauge.errors import InvalidSettingError
from adoptgauge.frames import create_small_df
from adoptgauge.llm import jaccard_join, minhash, queries
from adoptgauge.llm.components import find_connected_components, find_local_components
from adoptgauge.llm.corpus import read_table
from adoptgauge.llm.jaccard_join import cluster_near_duplicates, keep_one_per_class
from adoptgauge.llm.minhash import SimilarityConfig
from adoptgauge.schemas import LONG, build_schema
from adoptgauge.session import session_settings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    plain_words,
    generate_words,
    word_ngrams,
    with_extra_columns,
)


def brute_force_clusters(texts):
    def get_shingles(text):
        words = plain_words(text.lower())
        return set(word_ngrams(words, 5)) or {tuple(words) or text}

    shingle_sets = [get_shingles(text or "") for text in texts]
    cluster_ids, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        sizes = len(shingle_sets[a]), len(shingle_sets[b])
        if 5 * min(sizes) >= 4 * max(sizes) and 9 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 4 * sum(sizes):
            n_links[a] += 1
            n_links[b] += 1
            ids_to_merge = (cluster_ids[a], cluster_ids[b])
            cluster_ids = [
                min(ids_to_merge) if cluster_id in ids_to_merge else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(range(len(shingle_sets)), cluster_ids, n_links, strict=True))


def make_edited_text(words, n_edits, seed):
    edit_positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return " ".join(
        f"new{seed}" if position in edit_positions else word
        for position, word in enumerate(words)
    )


def test_links_and_clusters_match_brute_force_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", 16)
    monkeypatch.setattr(jaccard_join, "PAIRS_AT_ONCE", 3_000)
    variants = [
        make_edited_text(generate_words(0, 150), seed % 5, seed) for seed in range(90)
    ]
    chain = [
        " ".join(generate_words(1, 400)[start : start + 100])
        for start in range(0, 300, 8)
    ]
    threshold_texts = [" ".join(generate_words(2, n + 4)) for n in (100, 80, 63)]
    long_texts = [
        make_edited_text(generate_words(3, 60_000), 200, seed) for seed in (1, 2)
    ]
    texts = [
        *variants,
        *chain,
        *threshold_texts,
        *long_texts,
        variants[1].upper(),
        "one two",
        "One, two!",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        assert collect_sorted_by_id(
            cluster_near_duplicates(make_documents_df(spark, texts))
        ) == brute_force_clusters(texts)


def test_links_and_representatives_match_brute_force_for_dense_groups_and_outliers(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", 16)
    base_words = generate_words(5, 300)
    similar_words = base_words[:275] + generate_words(6, 25)
    texts = [
        make_edited_text(words, 1 + seed % 2, seed)
        for words in (base_words, similar_words)
        for seed in range(70)
    ]
    texts += [
        make_edited_text(base_words, 3 + seed % 6, seed) for seed in range(100, 130)
    ] + texts[:10]
    random.Random(0).shuffle(texts)
    docs = make_documents_df(spark, texts).union(make_documents_df(spark, texts[:20]))
    expected = brute_force_clusters(texts)
    assert collect_sorted_by_id(cluster_near_duplicates(docs)) == expected
    assert [
        row.doc_id for row in collect_sorted_by_id(keep_one_per_class(docs))
    ] == sorted({cluster_id for _, cluster_id, _ in expected})


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows assigned to tiles by each join in a test."""

    def spy_on_tiles(*tables):
        tiles = make_tiles(*tables)
        row_counts.append(tiles.count())
        return tiles

    make_tiles, row_counts = jaccard_join._tiles, []
    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    return row_counts


def test_links_many_near_duplicates_without_pairwise_comparison(spark, tile_rows):
    words, n_docs = generate_words(7, 200), 3_000
    clusters = cluster_near_duplicates(
        make_documents_df(
            spark, [make_edited_text(words, 1, seed) for seed in range(n_docs)]
        )
    )
    assert collect_sorted_by_id(clusters) == [
        (doc_id, 0, n_docs - 1) for doc_id in range(n_docs)
    ]
    assert tile_rows == [0]


def test_deduplicates_variants_similar_only_to_original_without_pairwise_comparison(
    spark, tile_rows
):
    words = generate_words(8, 200)
    texts = [make_edited_text(words, 3, seed) for seed in range(4_000)] + [
        " ".join(words),
        "something else",
    ]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(
            keep_one_per_class(make_documents_df(spark, texts))
        )
    ] == [0, 4_001]
    assert tile_rows == [0]


def test_dedup_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    docs = make_documents_df(
        spark,
        ["a b", "a b", "a b", "a b", "a b", "c", "d"],
        [None, None, 4, 4, 9, 5, 5],
    )
    deduplicated = collect_sorted_by_id(
        keep_one_per_class(with_extra_columns(docs, "class_id", "row", "place"))
    )
    assert [(row.doc_id, row.text) for row in deduplicated] == [
        (None, "a b"),
        (None, "a b"),
        (4, "a b"),
        (5, "c"),
    ]
    assert {row[2:] for row in deduplicated} == {("class_id", "row", "place")}


def test_duplicate_row_counts_once(spark):
    texts = [make_edited_text(generate_words(4, 200), 1, seed) for seed in (1, 1, 2)]
    assert collect_sorted_by_id(
        cluster_near_duplicates(make_documents_df(spark, texts, [1, 1, 2]))
    ) == [(1, 1, 1), (2, 1, 1)]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config = SimilarityConfig()
    texts = [
        " ".join(generate_words(seed, n + 4))
        for n in (100, 80, 35)
        for seed in range(300)
    ]
    signatures = minhash.compute_signatures(
        minhash.shingle_sets(pa.array(texts), 5), config.bands
    ).T.copy()
    left = np.tile(np.arange(300), 2)
    right = np.arange(300, 900)
    _, retained_right = minhash.prune_candidate_pairs(
        signatures, left, right, np.zeros(900, int), config.least_matches()
    )
    assert retained_right.tolist() == list(range(300, 600))


def test_min_matches_is_smallest_count_where_posterior_reaches_tolerance():
    config = SimilarityConfig(tolerance=1e-3)
    grid = np.linspace(0, 1, 100_001)

    def compute_posterior(matches, n):
        density = grid**matches * (1 - grid) ** (n - matches)
        return density[grid >= config.threshold].sum() / density.sum()

    for band, min_matches in enumerate(config.least_matches(), 1):
        assert (
            compute_posterior(min_matches - 1, 4 * band)
            < config.tolerance
            <= compute_posterior(min_matches, 4 * band)
        )


def test_shuffled_path_graph_is_one_connected_component(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in [*pairwise(path), (41, 40)]]
    expected = [0] * 40 + [40, 40]
    assert find_local_components(*np.array(edges).T, 42).tolist() == expected
    roots = dict(
        find_connected_components(
            create_small_df(spark, edges, build_schema(node=LONG, root=LONG))
        ).collect()
    )
    assert [roots.get(node, node) for node in range(42)] == expected


@pytest.mark.parametrize(
    "setting",
    [{"threshold": 0}, {"threshold": 0.1}, {"shingle_words": 0}, {"tolerance": 1}],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(InvalidSettingError):
        SimilarityConfig(**setting)


def test_report_matches_brute_force(spark, sample):
    texts = [
        row.text for row in collect_sorted_by_id(read_table(spark, sample, "documents"))
    ]
    assert collect_sorted_by_id(
        queries.near_duplicate_classes(spark, sample)
    ) == brute_force_clusters(texts)
