"""Helpers that tune a query plan to its input size without affecting results."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.operators.joins import join_on
from payout_directory.storage import stage

# Compressed input size that justifies a separate task when every row has to be parsed or title-cased.
BYTES_PER_CPU_BOUND_TASK = 128 << 10
# With at least this much input per core, Spark's own file splits keep all cores busy.
MIN_BYTES_PER_PARTITION = 4 << 20

LARGE_TABLE_BYTES = 256 << 20
MAX_BROADCAST_KEYS = 1_000_000

Result = TypeVar("Result")


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``: the file size for a scan, or a very large value if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's auto-broadcast join threshold."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_large_table(table: DataFrame) -> bool:
    """Return whether ``table`` is large enough for pruning to justify a few extra Spark jobs."""
    return estimate_size_in_bytes(table) >= LARGE_TABLE_BYTES


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files evenly across the cores ahead of CPU-bound per-row work.

    Sheets and JSON compress so well that a single row group, which cannot be split, can take many seconds to process.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size = 0 if df.isStreaming else estimate_size_in_bytes(df)
    num_partitions = min(num_cores, size // BYTES_PER_CPU_BOUND_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size < num_cores * MIN_BYTES_PER_PARTITION
        else df
    )


def prune_by_incoming_keys(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Filter ``existing`` to rows whose ``key`` is in ``incoming`` if worthwhile; otherwise return it unchanged.

    A daily batch touches a small fraction of a large table. If its keys are few enough to broadcast, the other
    rows are dropped at the scan instead of being parsed and shuffled. The key range is also pushed down as a
    predicate, so a database or file source can skip out-of-range data entirely.
    """
    if not is_large_table(existing):
        return existing
    incoming_keys = stage(incoming.select(key).distinct())
    num_keys, min_key, max_key = incoming_keys.agg(
        F.count("*"), F.min(key), F.max(key)
    ).first()
    if num_keys > MAX_BROADCAST_KEYS:
        return existing
    in_range = existing.filter(F.col(key).between(min_key, max_key) | F.isnull(key))
    return join_on(in_range, F.broadcast(incoming_keys), [key], "left_semi")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run steps that write to different tables concurrently, so that straggler tasks do not leave cores idle.

    Waits for all steps to finish, then returns their results or raises the first error in step order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
