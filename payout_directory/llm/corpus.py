"""Shared utilities for corpus operators: table loading, word tokenization, row keys and expression helpers."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.binding import with_computed_once
from payout_directory.functions.text import fill_missing
from payout_directory.operators.sizing import repartition_small_scan

WORD = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_ENTRIES = 500_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` Parquet table."""
    return repartition_small_scan(spark.read.parquet(f"{data_dir}/{table}.parquet"))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return F.regexp_extract_all(fill_missing(text, ""), F.lit(WORD), 0)


def row_key() -> Column:
    """Build a non-null key from the document id and text hash, to distinguish texts with duplicate or null ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows.

    Rows are filtered by hash before the limit, so tasks emit about ``size`` rows in total rather than per task.
    """
    row_hash = F.xxhash64(*df.columns)
    sampled_df = df.filter(F.pmod(row_hash, F.lit(max(df.count() // size, 1))) == 0)
    return sampled_df.orderBy(row_hash).limit(size)


def broadcast_if_small(df: DataFrame, entries: Column | int = 1) -> DataFrame:
    """Add a broadcast hint to the staged side of a join if it has at most ``MAX_BROADCAST_ENTRIES`` entries.

    This avoids shuffling the texts on the other side. Above the threshold the join shuffles them, with the same result.
    """
    return (
        F.broadcast(df)
        if (df.agg(F.sum(F.lit(entries))).first()[0] or 0) <= MAX_BROADCAST_ENTRIES
        else df
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate an expensive struct once and add its fields as columns, replacing any with the same names."""
    name = unique_column_name(df, "fields")
    struct_df = with_computed_once(df, name, struct_col)
    return struct_df.withColumns(
        {key: F.col(name)[key] for key in struct_df.schema[name].dataType.names}
    ).drop(name)


def collection_literal(values: list | dict, data_type: str) -> Column:
    """Build an array or map literal. It is sent to the JVM in one call, whereas ``lit`` makes one per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(
        values, F.lit(0).cast(data_type), lambda total, value: total + value
    )
