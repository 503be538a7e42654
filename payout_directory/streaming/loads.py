"""Streaming loads for incoming sheets.

Each micro-batch runs the regular batch load. That load is idempotent because it inserts only missing rows, so the
target tables are the stream's only state: replaying a batch, even after a failure between two writes, produces the
same rows. Small appends are compacted as they accumulate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from payout_directory.plans.loading.appending import LoadResult
from payout_directory.plans.loading.banks import run_bank_load
from payout_directory.plans.loading.branches import run_branch_load
from payout_directory.sources.directory import Directory, ParquetDirectory
from payout_directory.storage import scratch_scope
from payout_directory.streaming.runtime import start


def start_bank_load(
    sheets: DataFrame, target: Directory, checkpoint: str
) -> StreamingQuery:
    """Insert each micro-batch's new banks, then its metadata, including metadata for previously loaded banks."""
    return _start_load(
        sheets, target, lambda batch_df: run_bank_load(batch_df, target), checkpoint
    )


def start_branch_load(
    sheets: DataFrame, target: Directory, checkpoint: str, *, metadata: bool = True
) -> StreamingQuery:
    """Insert each micro-batch's new branches and, if ``metadata`` is set, their metadata documents."""
    return _start_load(
        sheets,
        target,
        lambda batch_df: run_branch_load(batch_df, target, metadata=metadata),
        checkpoint,
    )


def _start_load(
    sheets: DataFrame,
    target: Directory,
    load_fn: Callable[[DataFrame], LoadResult],
    checkpoint: str,
) -> StreamingQuery:
    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            tables = list(load_fn(batch_df).added)
        if isinstance(target, ParquetDirectory):
            for table in tables:
                target.fold_appends(table)

    return start(
        sheets.sparkSession, sheets.writeStream.foreachBatch(load_batch), checkpoint
    )
