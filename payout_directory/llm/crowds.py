"""Find a core of mutually similar members in each near-duplicate cluster, without pairwise comparisons.

Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of a centroid are
within the maximum distance of each other. Any set is a valid centroid; a better one only yields a larger core.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payout_directory.llm.lsh_forest import shingles
from payout_directory.llm.tasks import (
    Batches,
    map_batches,
    replace_column,
    slice_batches,
    utf8_bytes,
)
from payout_directory.operators.skew import salted_join
from payout_directory.storage import stage

# Members sampled per cluster. The centroid is the set of shingles that occur in a majority of them.
NUM_VOTERS = 9


def core_members(
    members_df: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return the ``key`` of each member (``leader``, ``key``, ``text``) in the core of its leader's cluster."""

    def compute_centroids(clusters: pa.Array) -> list[pa.Array]:
        def compute_centroid(texts: list[bytes]) -> bytes:
            all_shingles = np.concatenate(
                [shingles(text, shingle_words) for text in texts]
            )
            unique_shingles, counts = np.unique(all_shingles, return_counts=True)
            return unique_shingles[2 * counts > len(texts)].tobytes()

        return [
            pa.array(
                [compute_centroid(utf8_bytes(texts.values)) for texts in clusters],
                pa.binary(),
            )
        ]

    def is_near_centroid(text: bytes, centroid: bytes) -> bool:
        text_shingles = shingles(text, shingle_words)
        centroid_shingles = np.frombuffer(centroid, np.uint64)
        overlap = len(
            np.intersect1d(text_shingles, centroid_shingles, assume_unique=True)
        )
        return (
            overlap / (len(text_shingles) + len(centroid_shingles) - overlap)
            >= (1 + threshold) / 2
        )

    def filter_core_members(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            mask = map(
                is_near_centroid, utf8_bytes(batch["text"]), batch["centre"].to_pylist()
            )
            yield batch.select(["key"]).filter(list(mask))

    rank = F.row_number().over(Window.partitionBy("leader").orderBy("key.text_hash"))
    sampled_df = members_df.withColumn("place", rank).filter(
        F.col("place") <= NUM_VOTERS
    )
    cluster_samples_df = sampled_df.groupBy("leader").agg(
        F.collect_list("text").alias("voters")
    )
    centroids_df = stage(
        replace_column(cluster_samples_df, "voters", compute_centroids, "centre BINARY")
    )
    joined_df = salted_join(members_df, centroids_df, ["leader"], by=["key"])
    return map_batches(
        joined_df, filter_core_members, members_df.select("key").schema
    ).distinct()
