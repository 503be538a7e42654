"""Test multi-index Hamming search against a brute-force reference."""

import random

import pytest

from payout_directory.llm.hamming_search import nearest_codes, sign_code
from tests.llm.support import table, with_colliding_columns
from tests.support import assert_rows

CODE_SCHEMA = "id BIGINT, code BINARY"


def brute_force_top_k(queries, rows, k):
    def hamming_distance(left, right):
        return (
            int.from_bytes(left, "little") ^ int.from_bytes(right, "little")
        ).bit_count()

    return [
        (query_id, rank, row_id, distance)
        for query_id, query in queries
        for rank, (distance, row_id) in enumerate(
            sorted((hamming_distance(query, code), row_id) for row_id, code in rows)[
                :k
            ],
            start=1,
        )
    ]


@pytest.mark.parametrize(
    ("width", "cell_rows", "cell_queries"), [(3, 10_000, 100), (7, 300, 9)]
)
def test_nearest_codes_matches_brute_force_on_skewed_data(
    spark, width, cell_rows, cell_queries
):
    rng = random.Random(width)
    hot_code = rng.randbytes(width)
    codes = [hot_code] * 500 + [hot_code[:-1] + rng.randbytes(1) for _ in range(200)]
    codes += [rng.randbytes(width) for _ in range(800)]
    rows = list(zip(rng.sample(range(-5000, 5000), len(codes)), codes))
    queries = [*rows[::60], (9001, rng.randbytes(width))]
    actual_df = nearest_codes(
        table(spark, CODE_SCHEMA, queries),
        table(spark, CODE_SCHEMA, rows),
        6,
        cell_rows,
        cell_queries,
    )
    assert_rows(actual_df, brute_force_top_k(queries, rows, 6))


def test_handles_small_inputs_with_duplicates_and_nulls(spark):
    valid_rows = [(1, b"\xff\xff"), (1, b"\xff\xff"), (2, b""), (3, b"\x01")]
    df = with_colliding_columns(
        table(spark, CODE_SCHEMA, [*valid_rows, (None, b"\x01"), (4, None)]),
        "distance",
        "shard",
    )
    assert_rows(nearest_codes(df, df), brute_force_top_k(valid_rows, valid_rows, 10))
    assert nearest_codes(df, df.limit(0)).isEmpty()
    assert nearest_codes(df.limit(0), df).isEmpty()


def test_sign_code_sets_bit_for_each_positive_element(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 0.5, -0.5, 2.0, 3.0],),
        ([],),
        (None,),
    ]
    codes_df = table(spark, "vector ARRAY<FLOAT>", vectors).select(sign_code("vector"))
    assert [row[0] for row in codes_df.collect()] == [
        bytes([0b10000101, 0b10000000]),
        None,
        None,
    ]
