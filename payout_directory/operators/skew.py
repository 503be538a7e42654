"""Mitigate data skew by distributing the rows of hot keys across many tasks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payout_directory.operators.joins import join_marking_repeats, join_on
from payout_directory.operators.sizing import is_broadcastable, get_shuffle_partitions

# Use more salts than tasks, because hash partitioning distributes them unevenly.
SALTS_PER_TASK = 4
MAX_SALTS = 1000
COPIES_PER_CHUNK = 1000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
    *,
    alike: Sequence[str] = (),
) -> DataFrame:
    """Join like ``join_on``, salting the hot keys (such as a national bank) of a large, skewed ``left`` table.

    Unless ``right`` is broadcastable, one pass over the key columns finds the keys with more than ``1 / num_salts``
    of the left rows, so there are fewer hot keys than salts. Their rows are salted by hashing the ``by`` columns, and
    only their matches in ``right`` are replicated for every salt. Adaptive query execution detects skew by compressed
    size instead, so it would miss a hot key whose rows are very similar.

    If ``alike`` is given and the join needs a shuffle, also adds ``is_repeat`` as in ``join_marking_repeats``.
    Duplicates are flagged separately within each salt.
    """
    if is_broadcastable(right):
        return join_on(left, right, keys, how)
    join_fn = partial(join_marking_repeats, alike=alike) if alike else join_on
    num_salts = min(SALTS_PER_TASK * get_shuffle_partitions(left), MAX_SALTS)
    key_hash = F.xxhash64(*keys)
    key_counts = left.groupBy(key_hash).count()
    hot_key_counts = key_counts.filter(
        F.col("count") * num_salts > key_counts.agg(F.sum("count")).scalar()
    )
    hot_keys = [row[0] for row in hot_key_counts.collect()]
    if not hot_keys:
        return join_fn(left, right, keys, how)
    salts_per_key = F.when(key_hash.isin(hot_keys), num_salts).otherwise(1)
    salted = left.withColumn("_salt", F.pmod(F.hash(*by), salts_per_key))
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return join_fn(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def left_join_skewed_children(
    parents: DataFrame, children: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    """Left join ``parents`` to ``children`` skewed on ``key``, salting on ``by``, which should distinguish children.

    The right side of a left join cannot be split, so this unions a salted inner join with the unmatched parents.
    """
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    return salted_join(children, parents, [key], by).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def repeated(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times (at least once). Large counts are split into chunks across tasks.

    This reverses a count aggregation, so a join can run on one row per key and be expanded afterwards.
    """
    chunks = df.selectExpr(
        "*", f"explode(sequence(0, {count_col} - 1, {COPIES_PER_CHUNK})) AS _done"
    )
    copies = F.expr(
        f"explode(sequence(1, least({count_col} - _done, {COPIES_PER_CHUNK}))) AS _copy"
    )
    return (
        chunks.repartition(*chunks.columns)
        .select("*", copies)
        .drop(count_col, "_done", "_copy")
    )
