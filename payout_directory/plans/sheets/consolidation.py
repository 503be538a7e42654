"""Consolidate each branch's sheet rows into its first row, current details or address history.

Branches are keyed by the sheet's country code and the title-cased bank and branch names, so branches that are
missing from the directory are included too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payout_directory.functions.text import title_case
from payout_directory.operators.groups import first_per_key, last_per_key
from payout_directory.operators.sizing import repartition_small_scan
from payout_directory.schemas import OPTIONAL_BRANCH_COLUMNS
from payout_directory.sources.directory import (
    ParquetDirectory,
    read_table,
    working_copy,
)

BRANCH_DETAIL_KEY = ["country_code", "bank_name", "name"]
SECOND_BATCH_FROM = "2025-07-01"

_IS_NAMED = "bank_name IS NOT NULL AND name IS NOT NULL"


def get_first_row_per_branch(sheets: DataFrame) -> DataFrame:
    """Return each branch's first row by ``row_id`` and its total row count. Null names are valid key values."""
    normalized = _title_case_names(sheets).select(
        *BRANCH_DETAIL_KEY, "row_id", "branch_code", "address", "city"
    )
    return first_per_key(
        normalized, BRANCH_DETAIL_KEY, ["row_id"], F.count("*").alias("copies")
    )


def first_row_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the branch sheets, keeping the first row per branch."""
    return get_first_row_per_branch(read_table(spark, data_dir, "branch_sheet"))


def compute_merged_details(details: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return ``branch_detail`` with the sheet rows merged in and the merge ``action`` for each branch.

    Each column keeps its latest non-null value, so missing values never overwrite existing ones. ``origins``
    tracks the source row of each value, which makes the merge idempotent and safe for late-arriving batches.
    """
    incoming = _get_latest_values(_title_case_names(sheets.filter(_IS_NAMED)))
    stored_cells = (
        F.struct(F.col("origins")[index].alias("origin"), F.col(column).alias("value"))
        for index, column in enumerate(OPTIONAL_BRANCH_COLUMNS)
    )
    latest_cells = (
        F.greatest(cell, F.col("incoming")[index])
        for index, cell in enumerate(stored_cells)
    )
    merged = details.join(incoming, BRANCH_DETAIL_KEY, "full").withColumn(
        "cells", F.array(*latest_cells)
    )
    action = (
        F.when(F.isnull("last_issued_at"), "inserted")
        .when(F.col("cells.value") == F.array(*OPTIONAL_BRANCH_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return merged.select(
        *BRANCH_DETAIL_KEY,
        *(
            F.col("cells.value")[index].alias(column)
            for index, column in enumerate(OPTIONAL_BRANCH_COLUMNS)
        ),
        F.greatest("last_issued_at", "issued_at").alias("last_issued_at"),
        action.alias("action"),
        F.col("cells.origin").alias("origins"),
    )


def merge_branch_details(target: ParquetDirectory, sheets: DataFrame) -> DataFrame:
    """Upsert sheet rows into the ``branch_detail`` table of ``target`` and return that table."""
    return target.replace(
        "branch_detail", compute_merged_details(target.read("branch_detail"), sheets)
    ).drop("origins")


def upsert_branch_details(
    spark: SparkSession, data_dir: str, second_batch_from: str = SECOND_BATCH_FROM
) -> DataFrame:
    """Build branch details from the sheets issued before ``second_batch_from``, then upsert the later ones."""
    target = working_copy(spark, data_dir)
    sheets = target.read("branch_sheet")
    is_first_batch = F.col("issued_at") < F.lit(second_batch_from).cast("timestamp_ntz")
    merge_branch_details(target, sheets.filter(is_first_batch))
    return merge_branch_details(target, sheets.filter(~is_first_batch))


def build_address_history(sheets: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of branch addresses, with validity periods based on ``issued_at``.

    Rows are first deduplicated per branch and issue time, so window partition size depends on the number of
    distinct issue times rather than the number of duplicates.
    """
    with_address = _title_case_names(
        sheets.filter(f"{_IS_NAMED} AND address IS NOT NULL")
    )
    addresses = with_address.select(
        *BRANCH_DETAIL_KEY, "issued_at", "row_id", "address"
    )
    deduplicated = last_per_key(
        addresses, [*BRANCH_DETAIL_KEY, "issued_at"], ["row_id"]
    )
    window = Window.partitionBy(*BRANCH_DETAIL_KEY).orderBy("issued_at")
    changes = deduplicated.withColumn("before", F.lag("address").over(window)).filter(
        "NOT address <=> before"
    )
    return changes.select(
        *BRANCH_DETAIL_KEY,
        F.row_number().over(window).alias("version"),
        "address",
        F.col("issued_at").alias("valid_from"),
        F.lead("issued_at").over(window).alias("valid_to"),
    )


def branch_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every branch's address history to a working copy and return it."""
    target = working_copy(spark, data_dir)
    return target.replace(
        "branch_address_history", build_address_history(target.read("branch_sheet"))
    )


def _get_latest_values(df: DataFrame) -> DataFrame:
    """Return each branch's max ``issued_at`` and, in ``incoming``, its latest non-null values and their origins."""
    origin = F.struct("issued_at", "row_id").alias("origin")
    latest_cells = (
        F.max(
            F.when(F.isnotnull(column), F.struct(origin, F.col(column).alias("value")))
        )
        for column in OPTIONAL_BRANCH_COLUMNS
    )
    return df.groupBy(*BRANCH_DETAIL_KEY).agg(
        F.max("issued_at").alias("issued_at"), F.array(*latest_cells).alias("incoming")
    )


def _title_case_names(sheets: DataFrame) -> DataFrame:
    title_cased_columns = {
        column: title_case(column) for column in ("bank_name", "name")
    }
    return repartition_small_scan(sheets).withColumns(title_cased_columns)
