"""Connected components, for grouping records that share codes or phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payout_directory.operators.skew import salted_join
from payout_directory.storage import stage


def with_group_id(df: DataFrame, attrs: DataFrame, node: str) -> DataFrame:
    """Add ``group_id``: the minimum ``node`` among those transitively connected by shared attributes.

    Each row of ``attrs`` assigns a node one attribute, made up of the remaining columns. Nodes that share an
    attribute are linked to their minimum rather than pairwise, so an attribute with n nodes costs O(n) edges.
    """
    keys = [column for column in attrs.columns if column != node]
    shared = (
        attrs.groupBy(*keys)
        .agg(F.min(node).alias("low"), F.max(node).alias("_top"))
        .filter("low < _top")
    )
    edges = (
        salted_join(attrs, shared, keys, by=[node])
        .select(F.col(node).alias("high"), "low")
        .filter("high > low")
    )
    roots = connected_components(edges).toDF(node, "group_id")
    return df.join(roots, node, "left").withColumn(
        "group_id", F.coalesce("group_id", node)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite the edges ``(high, low)`` until every component is a star graph centred on its minimum node.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). Each iteration roughly halves path lengths, never adds edges, and never collects an adjacency list.
    """
    edges = stage(edges.distinct())
    while not _all_stars(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def _lowest_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = salted_join(
        edges, _lowest_neighbours(edges, "low"), ["low"], by=["high"], how="left"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _lowest_neighbours(edges, "high"), ["high"], by=["low"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(is_high) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
