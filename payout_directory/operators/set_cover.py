"""Greedy set cover, solved for many scopes at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payout_directory.operators.groups import first_per_key
from payout_directory.operators.joins import union_all
from payout_directory.operators.skew import salted_join
from payout_directory.storage import stage


def greedy_cover(demand: DataFrame) -> DataFrame:
    """For each scope, repeatedly pick the option that covers the most uncovered items.

    Each row of ``demand`` holds a count of ``items`` in a ``scope`` that any of its ``options`` can cover.
    Returns ``(scope, pick, option, added)``; ties are broken by lowest option. One aggregation makes the next pick
    for every scope, so there are at most as many iterations as options.
    """
    picks: list[DataFrame] = []
    remaining = stage(demand)
    while not picks or not remaining.isEmpty():
        best = stage(_best_options(remaining))
        picks.append(
            best.select("scope", F.lit(len(picks) + 1).alias("pick"), "option", "added")
        )
        uncovered = salted_join(remaining, best, ["scope"], by=["options"]).filter(
            "NOT array_contains(options, option)"
        )
        remaining = stage(uncovered.select(*demand.columns))
    return union_all(picks)


def _best_options(remaining: DataFrame) -> DataFrame:
    candidates = remaining.select(
        "scope", F.explode("options").alias("option"), "items"
    )
    gains = candidates.groupBy("scope", "option").agg(F.sum("items").alias("added"))
    return first_per_key(gains, ["scope"], [-F.col("added"), "option"])
