"""Atomic table writes, using one numbered batch folder per write so that no files are overwritten.

A batch is committed once Spark writes its ``_SUCCESS`` marker. A replace batch supersedes all earlier batches,
and a compacted batch supersedes the appends it merges; superseded batches stay on disk for active readers.
Names have a random suffix, so appends can run concurrently. Replacement and compaction need exclusive table access.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from payout_directory import storage

APPEND = "append"
REPLACE = "replace"
COMPACTION = "fold"
# Number of batches at one level (appends are level 0) required for compaction into the next level.
BATCHES_PER_FOLD = 16

_BATCH_NUMBER_DIGITS = 9
_BATCH_GLOB = "[0-9]" * _BATCH_NUMBER_DIGITS + "-*"


def last_number(spark: SparkSession, folder: str) -> int:
    """Return the highest batch number, committed or not, or 0 if there are no batches."""
    return max(
        map(_get_batch_number, storage.glob(spark, f"{folder}/{_BATCH_GLOB}")),
        default=0,
    )


def get_next_batch_path(spark: SparkSession, folder: str, kind: str) -> str:
    """Return the path for the next batch, numbered after all existing batches."""
    return f"{folder}/{last_number(spark, folder) + 1:0{_BATCH_NUMBER_DIGITS}}-{kind}-{uuid.uuid4().hex[:12]}"


def create_batch_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker even if the cluster configuration disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def list_active_batches(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of committed batches that have not been superseded."""
    active_batches: list[str] = []
    for marker_path in storage.glob(spark, f"{folder}/{_BATCH_GLOB}/_SUCCESS"):
        batch = marker_path.removesuffix("/_SUCCESS")
        _, kind, *suffix_parts = _split_batch_name(batch)
        if kind != APPEND:
            active_batches = [
                prior_batch
                for prior_batch in active_batches
                if kind == COMPACTION
                and _get_batch_number(prior_batch) < int(suffix_parts[1])
            ]
        active_batches.append(batch)
    return active_batches


def is_replacement(batch: str) -> bool:
    """Return whether the batch replaces the entire table."""
    return _split_batch_name(batch)[1] == REPLACE


def select_batches_to_compact(active_batches: list[str]) -> list[str]:
    """Return the latest batches of one level, or an empty list if there are too few to compact."""
    candidates = [batch for batch in active_batches if not is_replacement(batch)]
    start = max(
        (
            index + 1
            for index, batch in enumerate(candidates)
            if _get_compaction_level(batch) > _get_compaction_level(candidates[-1])
        ),
        default=0,
    )
    return candidates[start:] if len(candidates) - start >= BATCHES_PER_FOLD else []


def get_compaction_kind(source_batches: list[str]) -> str:
    """Return the compacted batch's kind, which encodes its level and the first batch number it supersedes."""
    return f"{COMPACTION}-{_get_compaction_level(source_batches[-1]) + 1}-{_get_batch_number(source_batches[0])}"


def _split_batch_name(batch: str) -> list[str]:
    return batch.rpartition("/")[2].split("-")


def _get_batch_number(batch: str) -> int:
    return int(_split_batch_name(batch)[0])


def _get_compaction_level(batch: str) -> int:
    _, kind, *suffix_parts = _split_batch_name(batch)
    return int(suffix_parts[0]) if kind == COMPACTION else 0
