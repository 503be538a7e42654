"""Write shards in Hilbert curve order, so each file covers a narrow range of several metadata columns at once.

Columns are quantized by rank and the curve is split into runs using a narrow projection. The texts are then shuffled
only once, directly to the task that writes their run.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payout_directory.llm.corpus import collection_literal, unique_column_name
from payout_directory.llm.running_totals import with_running_totals
from payout_directory.operators.sizing import get_shuffle_partitions

AXIS_BITS = 8
RUN_BYTES = 256 << 20
MIN_RUN_BYTES = 64 << 10
MAX_RUNS = 1 << 19

# The Hilbert index uses at most this many of the sort key's 63 bits; the rest hold a hash that splits skewed cells.
_MAX_CURVE_BITS = 32


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null), plus one byte for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def write_shards(
    docs_df: DataFrame,
    path: str,
    dimensions: Sequence[str],
    n_shards: int,
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Write ``docs_df`` to a new directory as Parquet partitioned by ``shard=S/run=R``, and return the written rows.

    Rows are ordered along the curve over ``dimensions`` and split into ``n_shards`` shards whose row counts differ by
    at most one, and into runs of about ``run_bytes`` of text, or less if that would leave tasks idle. ``slot`` is a
    row's 0-based position in its shard. Nulls sort first in every dimension. Rows in the same cell are ordered by a
    hash of ``doc_id`` and ``text``, so a skewed cell can span runs; duplicate rows get adjacent slots. With fewer rows
    than shards, some shards are empty. Existing ``shard``, ``run`` and ``slot`` columns are replaced.
    """
    if n_shards < 1 or not 1 <= len(dimensions) <= _MAX_CURVE_BITS:
        raise ValueError(
            f"there must be at least one shard, and from 1 to {_MAX_CURVE_BITS} dimensions"
        )
    key = unique_column_name(docs_df, "key")
    keyed_df = docs_df.withColumn(key, _sort_key(docs_df, dimensions))
    min_keys, offsets, n_rows = _compute_run_boundaries(
        keyed_df.select(F.col(key).alias("key"), "text"), run_bytes
    )

    bucketed_df = keyed_df.withColumn(
        "run",
        _find_bucket(
            F.col(key), collection_literal(min_keys, "array<bigint>"), len(min_keys)
        ),
    )
    rank_in_run = (
        F.row_number().over(Window.partitionBy("run").orderBy(key, "doc_id")) - 1
    )
    ranked_df = bucketed_df.repartitionById(max(len(min_keys), 1), "run").withColumn(
        "slot", collection_literal(offsets, "array<bigint>")[F.col("run")] + rank_in_run
    )
    sharded_df = (
        ranked_df.withColumn(
            "shard", F.expr(f"INT(slot * {n_shards} DIV {max(n_rows, 1)})")
        )
        .withColumn(
            "slot",
            F.expr(f"slot - (shard * {n_rows}L + {n_shards - 1}) DIV {n_shards}"),
        )
        .drop(key)
    )
    sharded_df.sortWithinPartitions("shard", "run", "slot").write.partitionBy(
        "shard", "run"
    ).parquet(path)
    return docs_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def file_ranges(spark: SparkSession, path: str, dimensions: Sequence[str]) -> DataFrame:
    """Return data-skipping statistics per shard ``file``: ``n_rows`` and each dimension's ``min`` and ``max``."""
    ranges = (
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    by_file = spark.read.parquet(path).groupBy(
        F.col("_metadata.file_path").alias("file")
    )
    return by_file.agg(F.count("*").alias("n_rows"), *ranges)


def hilbert_index(cell: Column, n_axes: int, bits: int) -> Column:
    """Compute the Hilbert index of a cell, given as an array of ``n_axes`` integers of ``bits`` bits each.

    Uses the algorithm from Skilling, "Programming the Hilbert Curve" (2004): undo each level's rotations and
    reflections from the top down, interleave the bits, and decode the result as a Gray code.
    """

    def undo_rotation(point: Column, step: Column) -> Column:
        axis, lower_bits = step[0], step[1] - 1
        reflect = point[axis].bitwiseAND(step[1]) != 0
        swap = point[0].bitwiseXOR(point[axis]).bitwiseAND(lower_bits)
        first = point[0].bitwiseXOR(F.when(reflect, lower_bits).otherwise(swap))
        others = (
            point[i].bitwiseXOR(F.when((axis == i) & ~reflect, swap).otherwise(0))
            for i in range(1, n_axes)
        )
        return F.array(first, *others)

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return 2 * index + (point[step[0]].bitwiseAND(step[1]) != 0).cast(
                "long"
            ).bitwiseXOR(index % 2)

        return F.aggregate(steps, F.lit(0).cast("long"), append_bit)

    steps = collection_literal(
        [[axis, 1 << bit] for bit in reversed(range(bits)) for axis in range(n_axes)],
        "array<array<int>>",
    )
    return F.aggregate(steps, cell, undo_rotation, decode_gray_code)


def _sort_key(df: DataFrame, dimensions: Sequence[str]) -> Column:
    bits = min(AXIS_BITS, _MAX_CURVE_BITS // len(dimensions))
    curve_bits = bits * len(dimensions)
    index = hilbert_index(
        F.array(*_quantize_dimensions(df, dimensions, bits)), len(dimensions), bits
    )
    return F.shiftleft(index, 63 - curve_bits) + F.shiftrightunsigned(
        F.xxhash64("doc_id", "text"), curve_bits + 1
    )


def _quantize_dimensions(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Quantize each dimension to ``bits`` bits by the fraction of rows with a lower value.

    One row per level of each dimension is collected to the driver.
    """
    names = [f"value_{axis}" for axis in range(len(dimensions))]
    melted_df = (
        df.select(*dimensions)
        .toDF(*names)
        .withColumn("axis", F.explode(F.lit(list(range(len(names))))))
    )
    axis_values = (
        F.when(F.col("axis") == axis, F.col(name)).alias(name)
        for axis, name in enumerate(names)
    )
    ranked_df, totals = with_running_totals(
        melted_df.groupBy("axis", *axis_values).count(), ["axis", *names], "count"
    )
    n_rows = max(totals["count"] // len(names), 1)
    level = F.expr(f"count_before % {n_rows} * {1 << bits} DIV {n_rows} AS level")
    levels = sorted(
        ranked_df.groupBy("axis", level)
        .agg(*(F.min(name).alias(name) for name in names))
        .collect()
    )

    def quantize_axis(axis: int) -> Column:
        nonzero_levels = [row for row in levels if row.axis == axis and row.level]
        if not nonzero_levels:
            return F.lit(0)
        lower_bounds = F.lit([None, *(row[names[axis]] for row in nonzero_levels)])
        bucket = _find_bucket(
            F.col(dimensions[axis]), lower_bounds, len(nonzero_levels) + 1
        )
        return collection_literal(
            [0, *(row.level for row in nonzero_levels)], "array<int>"
        )[bucket]

    return [quantize_axis(axis) for axis in range(len(names))]


def _compute_run_boundaries(
    keyed_df: DataFrame, run_bytes: int
) -> tuple[list[int], list[int], int]:
    """Return the minimum sort key and row offset of each run (at most ``MAX_RUNS``), and the total row count."""
    sizes_df = keyed_df.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.sum(document_size()).alias("n_bytes")
    )
    ranked_df, totals = with_running_totals(sizes_df, ["key"], "n_rows", "n_bytes")
    bytes_per_task = max(
        math.ceil(totals["n_bytes"] / get_shuffle_partitions(keyed_df)), MIN_RUN_BYTES
    )
    run_bytes = max(
        min(run_bytes, bytes_per_task), math.ceil(totals["n_bytes"] / MAX_RUNS)
    )
    bounds_df = ranked_df.groupBy(F.expr(f"n_bytes_before DIV {run_bytes}")).agg(
        F.min("key"), F.min("n_rows_before")
    )
    runs = sorted(bounds_df.collect())
    return [run[1] for run in runs], [run[2] for run in runs], totals["n_rows"]


def _find_bucket(value: Column, lower_bounds: Column, n_buckets: int) -> Column:
    """Binary search for the last bucket with a lower bound at most ``value``. Return 0 for null or if none matches."""

    def search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(lower_bounds, index + stride) <= value, index + stride
        ).otherwise(index)

    strides = collection_literal(
        [1 << bit for bit in reversed(range(n_buckets.bit_length()))], "array<int>"
    )
    return F.aggregate(strides, F.lit(0), search_step)
