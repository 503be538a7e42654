"""Null-safe joins and set differences, matching how the directory's keys are compared."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join on ``keys``, keeping the left side's key columns.

    Also use this wherever ``left`` may be skewed. Adaptive query execution (AQE) splits a hot key only if both
    sides come directly from a shuffle and nothing downstream relies on the join's partitioning. A regular join
    next to a ``groupBy`` on the same key breaks that; a null-safe join hashes differently and does not.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_marking_repeats(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    alike: Sequence[str],
) -> DataFrame:
    """Join like ``join_on`` and add ``is_repeat``: true for all but one left row with the same ``keys`` and ``alike``.

    Flagging duplicates reuses the join's shuffle and sort. AQE cannot split that shuffle, so salt any hot keys.
    """
    join_key = F.struct(*keys)
    flagged = _flag_duplicates(left, join_key, alike).drop(*keys)
    return (
        flagged.join(right.withColumn("_key", join_key).drop(*keys), "_key", how)
        .select("_key.*", "*")
        .drop("_key")
    )


def except_distinct(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not in ``existing``, comparing all columns of ``incoming``.

    Both sides go through one aggregation, so there is a single shuffle with map-side deduplication.
    """
    columns = incoming.columns
    combined = incoming.withColumn("_stored", F.lit(False)).union(
        existing.select(*columns, F.lit(True))
    )
    return (
        combined.groupBy(*columns)
        .agg(F.max("_stored").alias("_stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )


def new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    digest: Column | None = None,
) -> DataFrame:
    """Return the distinct incoming rows whose ``keys`` are not in ``existing``, keeping all columns.

    A ``digest`` of the non-key columns acts as an extra key, compared with the existing ``digest`` column. It
    distributes differing rows evenly, so one shuffle per side covers both the comparison and deduplication.
    It should be cheap to compute: it does not compress, so it is recomputed after the shuffle rather than shuffled.
    """
    if digest is None:
        return join_on(
            incoming, existing.select(*keys).distinct(), keys, "left_anti"
        ).distinct()
    known_keys = existing.select(F.struct(*keys, "digest").alias("_key")).withColumn(
        "_copy", _duplicate_row_number()
    )
    # The join key types must match exactly, or Spark casts one side and shuffles it again.
    join_key = F.struct(*keys, digest.alias("digest")).cast(
        known_keys.schema["_key"].dataType.simpleString()
    )
    flagged = _flag_duplicates(
        incoming,
        join_key,
        [column for column in incoming.columns if column not in keys],
    )
    # Avoid an anti join: Spark would push it below the duplicate flagging and add another shuffle.
    joined = flagged.filter("NOT is_repeat").join(
        known_keys.filter("_copy = 1"), "_key", "left"
    )
    return joined.filter("_copy IS NULL").select(*incoming.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _flag_duplicates(df: DataFrame, key: Column, alike: Sequence[str]) -> DataFrame:
    """Add ``_key`` and ``is_repeat``, leaving the rows partitioned and sorted for a join on ``_key``.

    The key is a struct, so its null fields compare equal in a regular join. A null-safe join would shuffle again.
    """
    return (
        df.repartition(key)
        .withColumn("_key", key)
        .withColumn("is_repeat", _duplicate_row_number(*alike) > 1)
    )


def _duplicate_row_number(*alike: str) -> Column:
    """Return a 1-based row number among rows with the same ``_key`` and ``alike`` columns."""
    return F.row_number().over(Window.partitionBy("_key", *alike).orderBy(F.lit(0)))
