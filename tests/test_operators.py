"""Tests comparing DataFrame operators with brute-force implementations on skewed data."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from payout_directory.operators import bloom, groups, joins, ordering, set_similarity
from payout_directory.operators.components import with_group_id
from payout_directory.operators.edit_distance import nearest_texts
from payout_directory.operators.pairs import blocked_self_join
from payout_directory.operators.set_cover import greedy_cover
from payout_directory.operators.set_similarity import similar_sets
from tests.support import assert_rows, to_multiset, edit_distance, create_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def draw():
    return random.Random(7)


def test_except_distinct_is_null_safe(spark):
    incoming = create_dataframe(
        spark,
        "name id",
        [("a", 1), ("a", 1), (None, 1), ("b", 1), ("b", 1), ("", 1), (None, None)],
    )
    existing = create_dataframe(
        spark, "extra id name", [(0, 1, "a"), (0, 1, None), (0, 2, "c")]
    )
    assert_rows(
        joins.except_distinct(incoming, existing), [("b", 1), ("", 1), (None, None)]
    )
    assert joins.except_distinct(incoming.limit(0), existing).isEmpty()
    assert joins.except_distinct(incoming, existing.limit(0)).count() == 5


def test_new_rows_compares_keys_and_preserves_other_columns(spark):
    incoming = create_dataframe(
        spark, "key note", [("a", 1), (None, 2), ("b", 3), ("b", 3), ("b", 4), ("", 5)]
    )
    existing = create_dataframe(spark, "key", [("a",), (None,), (None,)])
    assert_rows(
        joins.new_rows(incoming, existing, ["key"]), [("b", 3), ("b", 4), ("", 5)]
    )


def test_new_rows_by_digest_is_null_safe_and_deduplicates(spark):
    notes = [
        (1, "a"),
        (1, "b"),
        (1, "B"),
        (1, None),
        (2, "a"),
        (2, None),
        (None, "a"),
        (None, ""),
        (None, None),
    ]
    existing = create_dataframe(
        spark, "key digest", [(1, "A"), (1, None), (None, "A"), (0, ""), (3, "B")] * 2
    )
    actual = joins.new_rows(
        create_dataframe(spark, "key note", notes * 3),
        existing,
        ["key"],
        digest=F.upper("note"),
    )
    assert_rows(
        actual, [(1, "b"), (1, "B"), (2, "a"), (2, None), (None, ""), (None, None)]
    )
    assert_rows(
        joins.new_rows(
            create_dataframe(spark, "key note", notes * 2),
            existing.limit(0),
            ["key"],
            F.upper("note"),
        ),
        notes,
    )


def test_first_and_last_per_key_return_entire_rows(spark):
    df = create_dataframe(
        spark,
        "key time note",
        [("a", 2, "x"), ("a", 1, None), (None, 5, "y"), (None, 6, None)],
    )
    assert_rows(
        groups.first_per_key(df, ["key"], ["time"], F.count("*").alias("n")),
        [("a", 1, None, 2), (None, 5, "y", 2)],
    )
    assert_rows(
        groups.last_per_key(df, ["key"], ["time"]), [("a", 2, "x"), (None, 6, None)]
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, draw, partitions
):
    rows = [
        (draw.choice([1, 1, 2, 3, 4, 5]), name)
        for name in draw.sample(range(10**6), 3000)
    ]
    numbered = ordering.with_row_number(
        create_dataframe(spark, "key name", rows).repartition(partitions),
        ["key", "name"],
        "n",
        41,
    )
    assert_rows(
        numbered, [(number, *row) for number, row in enumerate(sorted(rows), start=41)]
    )


def test_group_row_numbers_are_consecutive_across_partitions(spark, draw):
    rows = [
        (draw.choice([0, 0, draw.randrange(-50, 50)]), name)
        for name in draw.sample(range(10**6), 3000)
    ]
    key_counts = Counter()
    expected = []
    for key, name in sorted(rows):
        key_counts[key] += 1
        expected.append((key, name, key_counts[key]))
    assert_rows(
        ordering.with_group_row_number(
            create_dataframe(spark, "key name", rows), ["key"], ["name"], "n"
        ),
        expected,
    )


def test_previous_rows_are_found_across_periods(spark, draw):
    rows = sorted(
        (draw.choice([0, 0, draw.randrange(30)]), time, draw.choice([None, time]))
        for time in range(1500)
    )
    expected = [
        (*row, previous[0] == row[0], previous[2] if previous[0] == row[0] else None)
        for previous, row in zip([(None, None, None), *rows], rows)
    ]
    actual = ordering.with_previous(
        create_dataframe(spark, "key time note", rows),
        ["key"],
        ["time"],
        F.expr("time DIV 40"),
        ["note"],
    )
    assert_rows(
        actual.selectExpr(
            "key", "time", "note", "previous IS NOT NULL", "previous.note AS earlier"
        ),
        expected,
    )


def test_connected_components_handle_long_paths_and_hot_keys(spark, draw):
    nodes = draw.sample(range(-5000, 5000), 1500)
    path_nodes = nodes[:500]
    hot_key_nodes = nodes[500:1000]
    other_nodes = nodes[1000:]
    edges = [
        (node, f"link {index + offset}")
        for index, node in enumerate(path_nodes)
        for offset in (0, 1)
    ]
    edges += [(node, "crowd") for node in hot_key_nodes * 2]
    edges += [
        (draw.choice(other_nodes), f"other {draw.randrange(300)}") for _ in range(400)
    ]

    components = {node: {node} for node in nodes}
    first_node_by_key = {}
    for node, key in edges:
        merged = components[node] | components[first_node_by_key.setdefault(key, node)]
        components.update(dict.fromkeys(merged, merged))

    grouped = with_group_id(
        create_dataframe(spark, "node", zip(nodes)),
        create_dataframe(spark, "node trait", edges),
        "node",
    )
    assert_rows(
        grouped, [(node, min(component)) for node, component in components.items()]
    )


def test_blocked_self_join_emits_each_pair_once_for_split_keys(spark):
    members = {"crowded": range(60), None: range(3), "alone": [5]}
    df = create_dataframe(
        spark,
        "key id",
        [(key, member) for key, ids in members.items() for member in ids],
    )
    expected = [
        (key, *pair) for key, ids in members.items() for pair in combinations(ids, 2)
    ]
    assert_rows(blocked_self_join(df, ["key"], "id", block_rows=7), expected)


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_similar_sets_matches_brute_force(spark, draw, threshold):
    sets = []
    for size in (1, 2, 3, 4, 5, 8, 15, 16, 18, 31, 33, 35, 64, 70, 300):
        tokens = draw.sample(range(400), size)
        for _ in range(14):
            subset = draw.sample(tokens, size - draw.randint(0, size // 5))
            variant = {*subset, *draw.sample(range(400), draw.randint(0, 1))}
            sets.append(
                (len(sets), draw.choice([1, 1, 1, 2]), sorted(map(str, variant)))
            )
    scores = (
        (
            left_id,
            right_id,
            len({*left_tokens} & {*right_tokens}) / len({*left_tokens, *right_tokens}),
        )
        for (left_id, left_scope, left_tokens), (
            right_id,
            right_scope,
            right_tokens,
        ) in combinations(sets, 2)
        if left_scope == right_scope
    )
    expected = [
        (left_id, right_id, round(score, 9))
        for left_id, right_id, score in scores
        if score >= threshold
    ]
    assert any(score == 0.8 for _, _, score in expected)
    assert_rows(
        similar_sets(create_dataframe(spark, "id scope tokens", sets), threshold),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_similar_sets_finds_pairs_at_threshold_when_rarest_tokens_differ(
    spark, threshold
):
    sets, expected = [], []
    for overlap in range(1, 70):
        max_diff = int(overlap / threshold + 1e-9) - overlap
        for left_only in {0, max_diff // 2, max_diff}:
            scope = len(sets)
            sets.append(
                (scope, scope, [str(token) for token in range(-left_only, overlap)])
            )
            sets.append(
                (
                    scope + 1,
                    scope,
                    [str(token) for token in range(overlap + max_diff - left_only)],
                )
            )
            expected.append(
                (scope, scope + 1, round(overlap / (overlap + max_diff), 9))
            )
    assert_rows(
        similar_sets(create_dataframe(spark, "id scope tokens", sets), threshold),
        expected,
    )


def test_similar_sets_prunes_spurious_candidates_before_exact_comparison(
    spark, draw, monkeypatch
):
    sets = [
        (set_id, 1, [str(token) for token in draw.sample(range(150), 25)])
        for set_id in range(2000)
    ]
    near_duplicates = [
        (set_id + 2000, scope, tokens[1:]) for set_id, scope, tokens in sets[:50]
    ]
    # Stub Jaccard similarity to 1.0 so every candidate pair that reaches the exact comparison is returned.
    monkeypatch.setattr(set_similarity, "jaccard", lambda left, right: F.lit(1.0))
    candidates = similar_sets(
        create_dataframe(spark, "id scope tokens", sets + near_duplicates), 0.8
    )
    assert candidates.count() == 50
    assert_rows(candidates, [(set_id, set_id + 2000, 1.0) for set_id in range(50)])


def test_nearest_texts_matches_brute_force(spark, draw):
    letters = "abé🏦 "

    def apply_random_edits(text):
        for _ in range(draw.randint(0, 3)):
            index = draw.randint(0, len(text))
            text = (
                text[:index]
                + draw.choice(["", draw.choice(letters)])
                + text[index + draw.randint(0, 1) :]
            )
        return text

    lengths = [0, 1, 2, 3, 5, 6, 7, 11, 12, 13, 30] * 8
    targets = [
        (draw.choice([1, 2]), "".join(draw.choices(letters, k=size)), key)
        for key, size in enumerate(lengths)
    ]
    probes = [(scope, apply_random_edits(text)) for scope, text, _ in targets * 8]
    nearest = {
        (scope, text): min(
            (edit_distance(text, target), key)
            for target_scope, target, key in targets
            if target_scope == scope
        )
        for scope, text in probes
    }
    expected = [
        (*probe, key, distance)
        for probe, (distance, key) in nearest.items()
        if distance <= 2
    ]
    assert_rows(
        nearest_texts(
            create_dataframe(spark, "scope text", probes),
            create_dataframe(spark, "scope text id", targets),
        ),
        expected,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).selectExpr("id", "'name ' || id % 50 AS name")
    bloom_filter = bloom.build_bloom_filter(keys.filter("id < 20000"))
    absent_ids = to_multiset(
        bloom.filter_definitely_absent(keys, ["id", "name"], bloom_filter), "id"
    )
    assert min(absent_ids) >= (20_000,)
    assert len(absent_ids) >= 19_900
    assert (
        bloom.filter_definitely_absent(
            keys, ["id", "name"], bloom.build_bloom_filter(keys.limit(0))
        ).count()
        == 40_000
    )


def test_greedy_cover_matches_sequential_implementation(spark, draw):
    demand = [
        (
            draw.choice([1, 1, 2, 3]),
            draw.sample(range(5), draw.randint(1, 3)),
            draw.randint(1, 2),
        )
        for _ in range(80)
    ]
    expected = []
    for scope in (1, 2, 3):
        remaining = [
            (options, items)
            for row_scope, options, items in demand
            if row_scope == scope
        ]
        for step in range(1, 6):
            gains = {
                option: sum(items for options, items in remaining if option in options)
                for option in range(5)
            }
            best = max(gains, key=gains.get)
            if gains[best]:
                expected.append((scope, step, best, gains[best]))
            remaining = [
                (options, items) for options, items in remaining if best not in options
            ]
    assert_rows(
        greedy_cover(create_dataframe(spark, "scope options items", demand)), expected
    )
