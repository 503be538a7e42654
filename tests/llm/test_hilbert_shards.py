"""Test Hilbert curve indexing and the resulting shard and file layout."""

from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from payout_directory.llm.hilbert_shards import file_ranges, hilbert_index, write_shards
from tests.llm.support import (
    documents,
    preserves_colliding_columns,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.support import assert_rows, to_multiset


def assert_shards_balanced_and_contiguous(df, n_shards):
    assignments = to_multiset(df, "shard", "slot")
    sizes = Counter(shard for shard, _ in assignments.elements())
    assert set(sizes) <= set(range(n_shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    assert set(assignments) == {
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    }


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells = table(spark, "cell ARRAY<INT>", zip(product(range(1 << bits), repeat=axes)))
    curve = sorted(
        cells.select(hilbert_index(F.col("cell"), axes, bits), "cell").collect()
    )
    assert [index for index, _ in curve] == list(range(1 << axes * bits))
    assert {
        sum(abs(a - b) for a, b in zip(prev.cell, curr.cell))
        for prev, curr in pairwise(curve)
    } == {1}


def test_range_filter_on_either_dimension_skips_most_files(
    spark, tmp_path, many_partitions
):
    dimension_exprs = ("exp(id % 64) AS score", "char(48 + id DIV 64) AS tag")
    grid = spark.range(4096).selectExpr("id AS doc_id", "'x' AS text", *dimension_exprs)
    assert_shards_balanced_and_contiguous(
        write_shards(grid, f"{tmp_path}/out", ["score", "tag"], 4, run_bytes=512), 4
    )
    file_stats = file_ranges(spark, f"{tmp_path}/out", ["score", "tag"])
    assert to_multiset(file_stats, "n_rows") == {(256,): 16}
    assert file_stats.filter("exp(20) BETWEEN score.min AND score.max").count() == 4
    assert file_stats.filter("'A' BETWEEN tag.min AND tag.max").count() == 4


def test_sharding_of_skewed_and_edge_case_rows_is_independent_of_partitioning(
    spark, tmp_path, many_partitions
):
    rows = [(doc_id, "same", "en", "hot") for doc_id in range(300)] + [
        (7, "again", None, None)
    ] * 60
    rows += [
        (doc_id, generate_text(doc_id, doc_id % 9), "de", f"s{doc_id % 5}")
        for doc_id in range(300, 500)
    ]
    rows += [(None, None), (501, "é" * 500_000)]
    docs = with_colliding_columns(documents(spark, rows), "shard", "slot")
    dimensions = ["lang", "source", "n_chars"]
    sharded_df = write_shards(docs, f"{tmp_path}/one", dimensions, 11, run_bytes=500)
    assert_shards_balanced_and_contiguous(sharded_df, 11)
    assert_rows(sharded_df, [row[:2] for row in rows], "doc_id", "text")
    assert (
        preserves_colliding_columns(sharded_df)
        and len(to_multiset(sharded_df.filter("source = 'hot'"), "run")) >= 3
    )
    assignment_columns = ("doc_id", "shard", "slot")
    assert_rows(
        write_shards(docs.repartition(3), f"{tmp_path}/two", dimensions, 11),
        to_multiset(sharded_df, *assignment_columns),
        *assignment_columns,
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    sharded_df = write_shards(
        documents(spark, [(doc_id, "text") for doc_id in range(n_rows)]),
        f"{tmp_path}/out",
        ["lang"],
        8,
    )
    assert len(to_multiset(sharded_df, "shard")) == n_rows
    assert_rows(sharded_df, [(0,)] * n_rows, "slot")
