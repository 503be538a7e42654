"""Global running totals, computed per partition so that no single task has to process the whole table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payout_directory.llm.corpus import collection_literal
from payout_directory.storage import stage


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], *value_cols: str
) -> tuple[DataFrame, dict[str, int]]:
    """Add ``<column>_before``, the sum over all preceding rows, and also return each value column's grand total."""
    partitioned = stage(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )
    offsets, totals = slice_offsets(partitioned, *value_cols)
    window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        f"{name}_before": offsets[name] + F.sum(name).over(window) - F.col(name)
        for name in value_cols
    }
    return partitioned.withColumns(prefix_sums).drop("slice"), totals


def slice_offsets(
    df: DataFrame, *value_cols: str
) -> tuple[dict[str, Column], dict[str, int]]:
    """Return each value column's sum over preceding partitions (lower ``slice``) and its grand total.

    Collects one row per partition to the driver.
    """
    sums = {
        row.slice: row
        for row in df.groupBy("slice")
        .agg(*(F.sum(c).alias(c) for c in value_cols))
        .collect()
    }
    offsets, totals = {}, {}
    for name in value_cols:
        partition_sums = (
            sums[index][name] if index in sums else 0
            for index in range(max(sums, default=0) + 1)
        )
        *starts, totals[name] = accumulate(partition_sums, initial=0)
        offsets[name] = collection_literal(starts, "array<bigint>")[F.col("slice")]
    return offsets, totals
