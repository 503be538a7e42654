"""An exact nearest-neighbour join for strings within a Levenshtein distance of two."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payout_directory.operators.groups import first_per_key
from payout_directory.operators.sizing import get_shuffle_partitions

MAX_EDITS = 2
_NUM_SEGMENTS = 6


def nearest_texts(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the ``id`` and ``distance`` of the nearest target in the same scope for each probe ``(scope, text)``.

    ``targets`` has columns ``scope``, ``text`` and ``id``. Ties are broken by lowest id. Probes with no target
    within two edits are dropped.

    Each target is split into six segments. Two edits affect at most two of them, so a match contains the other
    four, shifted by any insertions or deletions. Joining on all four at once stays selective even when names share
    long suffixes such as "Co-operative Bank", and the number of join keys is independent of string length.
    """
    distinct_targets = targets.groupBy("scope", "text").agg(F.min("id").alias("id"))
    target_signatures = _with_signatures(distinct_targets, (0,)).withColumnRenamed(
        "text", "target"
    )
    probe_signatures = _with_signatures(probes.distinct(), (-1, 0, 1))
    # Prevent a broadcast join: Spark's size estimate ignores that each text explodes into many rows.
    candidates = probe_signatures.join(
        target_signatures.hint("shuffle_hash"), ["scope", "signature"]
    )
    scored = candidates.select(
        "scope",
        "text",
        "id",
        F.levenshtein("text", "target", MAX_EDITS).alias("distance"),
    )
    return first_per_key(
        scored.filter("distance >= 0"), ["scope", "text"], ["distance", "id"]
    )


def _with_signatures(texts: DataFrame, length_deltas: tuple[int, ...]) -> DataFrame:
    """Explode each text into one signature per combination of two edited segments and their length changes."""
    edit_patterns = {
        (i, j, first_delta if j > i + 1 else 0, first_delta + second_delta)
        for i, j in combinations(range(_NUM_SEGMENTS), 2)
        for first_delta, second_delta in product(length_deltas, repeat=2)
    }
    patterns_sql = ", ".join(f"struct{pattern}" for pattern in sorted(edit_patterns))

    def offset_expr(segment: str) -> str:
        return f"INT(({segment}) * (size - growth) DIV {_NUM_SEGMENTS})"

    prefix = f"substr(text, 1, {offset_expr('one')})"
    middle = f"substr(text, {offset_expr('one + 1')} + shift + 1, {offset_expr('two')} - {offset_expr('one + 1')})"
    suffix = f"substr(text, {offset_expr('two + 1')} + growth + 1)"
    return (
        texts.repartition(get_shuffle_partitions(texts), "text")
        .withColumn("size", F.length("text"))
        .selectExpr("*", f"inline(array({patterns_sql})) AS (one, two, shift, growth)")
        .selectExpr(
            *texts.columns,
            f"xxhash64(size - growth, one, two, {prefix}, {middle}, {suffix}) AS signature",
        )
    )
