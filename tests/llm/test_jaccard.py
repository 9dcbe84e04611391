"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import corpus, make_edge_case_rows, plain_words, prose, words
from tests.support import collect_sorted_tuples
from tillguard.llm import queries, tiles
from tillguard.llm.arrays import lengths_to_offsets, splitmix64
from tillguard.llm.chosen_paths import ChosenPathConfig
from tillguard.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillguard.llm.shingles import count_shared_shingles, sketch
from tillguard.operators import skew
from tillguard.sources import scratch

# Tiny buckets and blocks force even a few dozen texts to be split in every round and compared across many tiles.
SMALL_BLOCK_JOIN = JaccardJoinConfig(
    search=ChosenPathConfig(bucket_sets=4), block=tiles.BlockSize(sets=7)
)


def brute_force_clusters(rows):
    """Return ``(doc_id, cluster_id, degree)`` for each row by comparing all pairs. Ids must be unique."""
    shingles = {}
    for doc_id, text in rows:
        tokens = plain_words(text)
        shingles[doc_id] = {
            hash(tuple(tokens[i : i + 5])) for i in range(len(tokens) - 4)
        } or {tuple(tokens) or text or ""}
    degrees, clusters = dict.fromkeys(shingles, 0), {
        doc_id: {doc_id} for doc_id in shingles
    }
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if 5 * min_size >= 4 * max_size and 9 * len(shingles[a] & shingles[b]) >= 4 * (
            min_size + max_size
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    return sorted(
        (doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingles
    )


@pytest.fixture(scope="module")
def texts():
    """Texts covering near duplicates, sliding windows, a shared prefix, exact duplicates and pairs at the threshold."""
    rng = random.Random(3)
    original = words(200, 1)
    chain_words = words(400, 2)
    boundary_words = words(105, 3)
    near_duplicates = [
        " ".join(f"x{n}" if rng.random() < 0.015 else word for word in original)
        for n in range(45)
    ]
    chain = [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)]
    shared_prefix_texts = [
        f"{prose(60, 4)} {prose(1 + 2 * n, 100 + n)}" for n in range(20)
    ]
    duplicates = [near_duplicates[0].upper()] * 30 + [
        "Short one.",
        "short, ONE",
        "short two",
    ]
    all_texts = [
        *near_duplicates,
        *chain,
        *shared_prefix_texts,
        *duplicates,
        *(" ".join(boundary_words[:size]) for size in (84, 104, 105)),
    ]
    rng.shuffle(all_texts)
    return all_texts


def test_small_buckets_and_tiles_match_brute_force(spark, texts):
    assert collect_sorted_tuples(
        cluster_near_duplicates(corpus(spark, texts), SMALL_BLOCK_JOIN)
    ) == brute_force_clusters(enumerate(texts))


def test_salted_joins_match_brute_force_with_broadcast_disabled(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
    assert collect_sorted_tuples(
        cluster_near_duplicates(corpus(spark, texts), SMALL_BLOCK_JOIN)
    ) == brute_force_clusters(enumerate(texts))


def test_counts_edges_in_dense_cluster_without_comparing_its_blocks(spark, monkeypatch):
    variants = [f"{prose(200, 1)} visit{n}" for n in range(400)] + [
        f"{prose(200, 1)} {prose(n, n)}" for n in (30, 49, 60)
    ]
    row_counts, original_compare = [], tiles._compare
    monkeypatch.setattr(
        tiles,
        "_compare",
        lambda df, threshold: row_counts.append(df.count())
        or original_compare(df, threshold),
    )
    clusters_df = cluster_near_duplicates(
        corpus(spark, variants), JaccardJoinConfig(block=tiles.BlockSize(sets=10))
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_clusters(
        enumerate(variants)
    )
    assert row_counts[0] < 2 * len(variants)


def test_deduplication_keeps_lowest_id_per_cluster(spark, texts):
    cluster_ids = {
        cluster_id for _, cluster_id, _ in brute_force_clusters(enumerate(texts))
    }
    assert collect_sorted_tuples(
        drop_near_duplicates(corpus(spark, texts), SMALL_BLOCK_JOIN), "doc_id"
    ) == sorted(zip(cluster_ids))


def test_deduplicates_loose_clusters_exactly_with_few_block_comparisons(
    spark, monkeypatch
):
    rng, original = random.Random(5), words(200, 1)

    def make_variant(variant_id, num_edits):
        edit_positions = rng.sample(range(200), num_edits)
        return " ".join(
            f"x{variant_id}" if i in edit_positions else word
            for i, word in enumerate(original)
        )

    # Three-edit variants fall outside the cluster's inner sets but match one-edit variants. Six edits give a singleton.
    variants = [
        make_variant(i, num_edits)
        for i, num_edits in enumerate([1] * 200 + [3] * 400 + [6] * 5)
    ]
    row_counts, original_compare = [], tiles._compare
    monkeypatch.setattr(
        tiles,
        "_compare",
        lambda df, threshold: row_counts.append(df.count())
        or original_compare(df, threshold),
    )
    deduplicated_df = drop_near_duplicates(
        corpus(spark, variants), JaccardJoinConfig(block=tiles.BlockSize(sets=30))
    )
    cluster_ids = {
        cluster_id for _, cluster_id, _ in brute_force_clusters(enumerate(variants))
    }
    assert len(cluster_ids) > 1
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sorted(zip(cluster_ids))
    assert sum(row_counts) < 6 * len(variants)


def test_sample_clusters_match_brute_force(spark, sample_folder):
    rows = collect_sorted_tuples(
        queries.table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    assert collect_sorted_tuples(
        queries.near_duplicate_classes(spark, sample_folder)
    ) == brute_force_clusters(rows)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    prefix = prose(60_000, 1)
    rows = [
        *make_edge_case_rows(f"{prefix} {prose(9000, 2)}"),
        (1, f"{prefix} {prose(9000, 3)}"),
        (2, "One id!"),
        (3, "--"),
    ]
    edge_case_df = corpus(spark, rows)
    assert collect_sorted_tuples(cluster_near_duplicates(edge_case_df)) == [
        (1, 1, 0),
        (2, 2, 1),
        (3, 3, 0),
        (9001, 9001, 2),
        (9002, 9001, 2),
        (9003, 9003, 0),
        (9004, 9004, 1),
        (9004, 9004, 1),
        (9005, 2, 1),
        (9005, 9005, 0),
        (None, 9001, 2),
        (None, None, 0),
    ]
    expected_rows = [rows[i] for i in (1, 2, 4, 5, 8, 9, 10, 11)]
    assert collect_sorted_tuples(
        drop_near_duplicates(edge_case_df)
    ) == collect_sorted_tuples(corpus(spark, expected_rows))


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(cluster_near_duplicates(corpus(spark, []))) == []


@pytest.mark.parametrize("depth", [4, 12])
def test_planned_runs_reach_target_recall_at_threshold(depth):
    config = ChosenPathConfig(recall=0.9, rounds=1)
    rng = np.random.default_rng(1)
    roots = splitmix64(np.arange(config.runs_needed(depth), dtype=np.uint64))

    def random_pair_collides(root_hashes):
        shingles = rng.integers(2**64, size=100, dtype=np.uint64)
        sketches = np.stack([sketch(shingles[:90]), sketch(shingles[10:])])
        left_paths, right_paths = (
            config.descend(
                sketches, np.full(len(root_hashes), row), root_hashes, depth
            )[1]
            for row in (0, 1)
        )
        return not set(left_paths).isdisjoint(right_paths)

    assert (
        np.mean([random_pair_collides(roots) for _ in range(300)])
        >= 0.9
        > np.mean([random_pair_collides(roots[:1]) for _ in range(300)])
    )


def test_shared_shingle_counts_are_exact_across_column_bands():
    rng = random.Random(2)
    shingle_sets = [rng.sample(range(5000), 1500) for _ in range(16)]
    shared_counts = count_shared_shingles(
        lengths_to_offsets([1500] * 16),
        np.array(shingle_sets, np.uint64).ravel(),
        slice(0, 6),
        slice(6, 16),
    )
    assert shared_counts.tolist() == [
        [len(set(a) & set(b)) for b in shingle_sets[6:]] for a in shingle_sets[:6]
    ]
