"""Blocked joins for jobs that output pairs of records sharing a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payout_directory.operators.joins import join_on
from payout_directory.operators.sizing import get_shuffle_partitions
from payout_directory.storage import stage

BLOCK_ROWS = 500
# A pair filtered out inside the join is much cheaper than one emitted as a row.
FILTERED_BLOCK_ROWS = 2000


def blocked_self_join(
    df: DataFrame, keys: Sequence[str], id_col: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one row per pair of ids that share ``keys``, with the key columns and ``first < second``.

    The join is null-safe, and ids must be unique within a key. Rows are hashed into blocks of about ``block_rows``,
    and each pair of blocks (a tile) gets its own join key, which distributes a hot key across the cluster.
    """
    counts = df.groupBy(*keys).count().filter("count > 1")
    blocked = join_on(
        df, counts.withColumn("blocks", F.ceil(F.col("count") / block_rows)), keys
    ).select(
        F.struct(*keys).alias("key"),
        id_col,
        "blocks",
        F.pmod(F.xxhash64(id_col), F.col("blocks")).alias("own"),
    )
    left = blocked.selectExpr(
        "key",
        "own AS row",
        "explode(sequence(own, blocks - 1)) AS column",
        f"{id_col} AS one",
    )
    right = blocked.selectExpr(
        "key", "explode(sequence(0, own)) AS row", "own AS column", f"{id_col} AS other"
    )
    # An explicit partition count stops Spark from coalescing tiles based on their tiny input size.
    num_partitions = get_shuffle_partitions(df)
    join_keys = ["key", "row", "column"]
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return pairs.filter("row < column OR one < other").selectExpr(
        "key.*", "least(one, other) AS first", "greatest(one, other) AS second"
    )


def pairs_across(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    id_col: str,
    block_rows: int = FILTERED_BLOCK_ROWS,
) -> DataFrame:
    """Inner join on keys with high fan-out, for callers that filter out most of the resulting pairs.

    For each hot key, ``left`` is hashed by ``id_col`` into blocks of about ``block_rows`` and ``right`` is replicated
    to every block. Blocks per key are capped at the partition count, so the shuffle stays linear in the input size.
    """
    num_partitions = get_shuffle_partitions(left)
    counts = left.groupBy(*keys).agg(
        F.least(F.ceil(F.count("*") / block_rows), F.lit(num_partitions)).alias(
            "_blocks"
        )
    )
    hot_keys = stage(counts.filter("_blocks > 1"))
    num_blocks = F.coalesce("_blocks", F.lit(1))
    join_keys = [*keys, "_block"]

    def partition_by_block(df: DataFrame, block: Column) -> DataFrame:
        blocked = join_on(df, hot_keys, keys, "left").withColumn("_block", block)
        return blocked.drop("_blocks").repartition(num_partitions, *join_keys)

    blocked_left = partition_by_block(left, F.pmod(F.xxhash64(id_col), num_blocks))
    replicated_right = partition_by_block(
        right, F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    return blocked_left.join(replicated_right.hint("merge"), join_keys).drop("_block")
