"""Scalable ``row_number`` and ``lag`` that avoid putting a whole table or group in one window partition."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payout_directory.storage import stage


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Add ``output_col``: consecutive row numbers starting at ``first``, ordered by ``order_by``.

    Rows are range-partitioned and sorted in parallel, and each partition is offset by the preceding row counts.
    Only one count per partition is collected. Spark evaluates ``df`` twice from its last shuffle onwards, so
    stage expensive inputs.
    """
    sorted_df = _sort_into_slices(df, order_by)
    sizes = sorted(_slice_sizes(sorted_df, []).collect())
    offsets = [0] * (sizes[-1][0] + 1 if sizes else 0)
    for partition_id, start, size in sizes:
        offsets[partition_id] = first - start
        first += size
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_slice")]
    return sorted_df.select((F.col("_place") + offset).alias(output_col), *df.columns)


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: the 1-based row number within each group. Keys must not be null.

    A large group spans several sorted partitions; the window only processes one count for each of them.
    """
    sorted_df = _sort_into_slices(df, [*keys, *order_by])
    running_total = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = _slice_sizes(sorted_df, keys).withColumn(
        "_shift", running_total - F.col("_size") - F.col("_start") + 1
    )
    return sorted_df.join(offsets, ["_slice", *keys]).select(
        *df.columns, F.expr("_place + _shift").alias(output_col)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    period: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the preceding row in the group, or null for the first row.

    ``period`` splits each group into buckets and must be non-decreasing in ``order_by``. The lag is computed within
    each bucket first, so only the first and last row of each bucket enter the group-wide window.
    """
    window = Window.partitionBy(*keys, "_period").orderBy(*order_by)
    lagged = df.withColumn("_period", period).withColumns(
        {
            "previous": F.lag(F.struct(*columns)).over(window),
            "_followed": F.lead(F.lit(True)).over(window),
        }
    )
    boundary_window = Window.partitionBy(
        *keys, F.expr("IF(previous IS NOT NULL AND _followed, _period, NULL)")
    )
    boundary_lag = F.lag(F.struct(*columns)).over(boundary_window.orderBy(*order_by))
    return lagged.select(
        *df.columns, F.coalesce("previous", boundary_lag).alias("previous")
    )


def _sort_into_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Stage the result, because Spark resamples the range partition boundaries on every action.
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return stage(df.orderBy(*order_by).withColumns(position_cols))


def _slice_sizes(sorted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sorted_df.groupBy("_slice", *keys).agg(
        F.min("_place").alias("_start"), F.count("*").alias("_size")
    )
