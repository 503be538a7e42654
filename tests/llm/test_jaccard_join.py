"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from payout_directory.llm import jaccard_join
from payout_directory.llm.jaccard_join import drop_near_duplicates, similarity_classes
from payout_directory.llm.lsh_forest import LABEL_BITS, LEVELS, LshForest
from tests.llm.support import (
    documents,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows


def brute_force_clusters(rows):
    words_by_id = {doc_id: (text or "").lower().split() for doc_id, text in rows}
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_id.items()
        if words
    }
    link_counts = Counter()
    clusters = {doc_id: {doc_id} for doc_id in words_by_id}
    for left, right in combinations(shingles, 2):
        if 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            link_counts.update((left, right))
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in words_by_id
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


@pytest.mark.parametrize("block_texts", [7, 500])
def test_clusters_and_link_counts_match_brute_force(
    spark, many_partitions, block_texts
):
    rng = random.Random(4)
    texts = [
        apply_random_edits(rng, generate_text(0, 120), rng.randrange(4))
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(rng, generate_text(seed, 40 * seed), rng.randrange(5))
        for seed in range(1, 12)
        for _ in range(5)
    ]
    texts += [
        " ".join(generate_text(50, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts += [
        f"{generate_text(51, 60)} {generate_text(seed, 30)}" for seed in range(100, 140)
    ]
    texts += [
        generate_text(52, 8),
        generate_text(52, 9),
        generate_text(52, 11),
        "Two Words",
        " two\nwords",
        "two",
        None,
        None,
        "",
        " ",
    ]
    texts += [
        generate_text(53, 40_000),
        apply_random_edits(rng, generate_text(53, 40_000), 100),
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    clusters_df = similarity_classes(documents(spark, rows), block_texts=block_texts)
    assert_rows(
        clusters_df, brute_force_clusters(rows), "doc_id", "class_id", "n_links"
    )


def test_templated_documents_are_clustered_without_pairwise_comparison(
    spark, monkeypatch
):
    verification_inputs = []
    original_verified = jaccard_join._verified
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda df, *args: verification_inputs.append(df)
        or original_verified(df, *args),
    )
    template = generate_text(1, 60)
    rows = [(doc_id, f"{template} {doc_id}") for doc_id in range(3000)] + [
        (-1, f"{template} {generate_text(2, 10)}")
    ]
    assert_rows(
        similarity_classes(documents(spark, rows)),
        [(-1, 3000)] * 3001,
        "class_id",
        "n_links",
    )
    assert (
        verification_inputs[0].agg(F.max(F.expr("array_size(groups)"))).first()[0] == 2
    )
    assert (
        verification_inputs[0]
        .filter("key.doc_id >= 0 AND array_max(groups.blocks) > 1")
        .isEmpty()
    )


def test_prefix_collision_rate_satisfies_recall_bound():
    forest = LshForest()
    rng = np.random.default_rng(1)
    hash_pools = rng.integers(2**64, size=(2000, 100), dtype=np.uint64)
    path_diffs = np.array(
        [forest.paths(pool[:90]) ^ forest.paths(pool[10:]) for pool in hash_pools]
    )
    for depth in range(forest.shortest_prefix, LEVELS + 1):
        matched = path_diffs >> LABEL_BITS * (LEVELS - depth) == 0
        assert matched.mean() == pytest.approx(0.8**depth, abs=0.01)
        assert matched.any(axis=1).mean() >= forest.recall_at(0.8, depth) - 0.002


def test_search_prefix_length_depends_on_minimum_similarity():
    forest = LshForest()
    paths = np.random.default_rng(1).integers(2**63, size=(1, forest.trees))
    diverging_paths = paths ^ (1 << LABEL_BITS)
    assert forest.candidates(paths, diverging_paths, np.array([[0.8]])).all()
    assert not forest.candidates(paths, diverging_paths, np.array([[0.99]])).any()
    assert (
        LshForest(threshold=0.5).shortest_prefix
        < forest.shortest_prefix
        < LshForest(recall=0.9).shortest_prefix
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1)


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark, either_join):
    first, second, third = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (7, first.upper()),
        (5, second),
        (None, third),
        (1, third + " more"),
    ]
    rows += [(8, None), (9, "")]
    docs = with_colliding_columns(documents(spark, rows), "class_id")
    expected = [
        (5, 5, 2),
        (5, 5, 2),
        (7, 5, 2),
        (5, 5, 0),
        (None, None, 1),
        (1, None, 1),
        (8, 8, 0),
        (9, 9, 0),
    ]
    assert_rows(similarity_classes(docs), expected, "doc_id", "class_id", "n_links")
    deduplicated_df = drop_near_duplicates(docs)
    assert_rows(
        deduplicated_df,
        [(5, first), (5, second), (None, third), (8, None), (9, "")],
        "doc_id",
        "text",
    )
    assert deduplicated_df.columns == docs.columns and preserves_colliding_columns(
        deduplicated_df
    )
    assert drop_near_duplicates(docs.limit(0)).isEmpty()
