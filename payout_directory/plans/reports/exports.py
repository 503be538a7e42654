"""Export the directory for downstream systems.

Each export is written as a new version inside its folder and supersedes earlier versions once it is
complete. Readers resolve the path with ``get_latest_export_path``, so they never see a partial export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.documents import string_schema, with_parsed_document
from payout_directory.functions.metadata import BRANCH_KEYS
from payout_directory.functions.text import NOT_AVAILABLE
from payout_directory.operators.ordering import with_group_row_number
from payout_directory.operators.sizing import repartition_small_scan
from payout_directory.operators.skew import left_join_skewed_children, salted_join
from payout_directory.sources import batches
from payout_directory.sources.directory import read_tables
from payout_directory.storage import new_folder_path, stage

BRANCHES_PER_PAGE = 500


def get_latest_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete export in ``folder``."""
    export_paths = batches.list_active_batches(spark, folder)
    if not export_paths:
        raise FileNotFoundError(f"nothing has been exported to {folder}")
    return export_paths[-1]


def denormalize_branches(
    countries: DataFrame, banks: DataFrame, branches: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Join each branch to its bank and country, returning one row per distinct set of its metadata values."""
    placeholder = F.lit(NOT_AVAILABLE)
    detail_columns = (
        F.nullif(f"document.{key}", placeholder).alias(name)
        for name, key in BRANCH_KEYS.items()
    )
    documents = with_parsed_document(
        repartition_small_scan(metadata), "data", string_schema(BRANCH_KEYS.values())
    )
    details = stage(documents.select("branch_id", *detail_columns).distinct())
    renamed_branches = branches.withColumnsRenamed(
        {"id": "branch_id", "name": "branch_name"}
    )
    renamed_banks = banks.withColumnsRenamed({"id": "bank_id", "name": "bank_name"})
    enriched = salted_join(
        renamed_branches, renamed_banks, ["bank_id"], by=["branch_id"]
    ).join(
        countries.selectExpr("id AS country_id", "three_char_code AS country_code"),
        "country_id",
    )
    return left_join_skewed_children(
        stage(enriched), details, "branch_id", by=list(BRANCH_KEYS)
    ).select(
        "branch_id",
        "country_code",
        "bank_id",
        "bank_name",
        "branch_name",
        "payment_type_code",
        *BRANCH_KEYS,
    )


def publish_by_country(df: DataFrame, folder: str) -> DataFrame:
    """Replace the export in ``folder`` with ``df``, partitioned as ``country=CODE``, and read it back.

    Not every code is a valid folder name, so the partition value is escaped and ``country_code`` keeps the original.
    """
    spark = df.sparkSession
    export_path = batches.get_next_batch_path(spark, folder, batches.REPLACE)
    output = df.withColumn(
        "country", F.expr("IF(country_code != '', url_encode(country_code), '(none)')")
    )
    # Rebalancing writes one file for a small country and splits a large country across tasks.
    batches.create_batch_writer(output.hint("rebalance", "country")).partitionBy(
        "country"
    ).parquet(export_path)
    return spark.read.schema(output.schema).parquet(export_path).select(*df.columns)


def export_branch_directory(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export denormalized branches, partitioned by country, to ``folder`` (default: a new shared folder)."""
    df = denormalize_branches(
        *read_tables(
            spark, data_dir, "country", "bank", "bank_branch", "branch_metadata"
        )
    )
    return publish_by_country(df, folder or new_folder_path(spark, "branch-directory"))


def bank_pages(
    banks: DataFrame, branches: DataFrame, page_size: int = BRANCHES_PER_PAGE
) -> DataFrame:
    """Build JSON pages of up to ``page_size`` branches per bank, in id order. Every bank gets at least one page."""
    bank_branches = branches.filter("bank_id IS NOT NULL").select(
        "bank_id", "id", "name"
    )
    numbered = with_group_row_number(bank_branches, ["bank_id"], ["id"], "place")
    pages = numbered.groupBy(
        "bank_id", F.expr(f"INT((place - 1) DIV {page_size}) + 1 AS page")
    ).agg(F.sort_array(F.collect_list(F.struct("id", "name"))).alias("entries"))
    joined = left_join_skewed_children(
        banks.selectExpr("id AS bank_id", "name"), pages, "bank_id", by=["page"]
    ).withColumns(
        {
            "page": F.expr("coalesce(page, 1)"),
            "entries": F.expr("coalesce(entries, array())"),
        }
    )
    payload = F.expr("struct(bank_id AS id, name, entries AS branches)")
    document = F.to_json(payload, {"ignoreNullFields": "false"}).alias("document")
    return joined.select(
        "bank_id", "page", F.array_size("entries").alias("branches"), document
    )


def export_bank_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the bank pages as JSON Lines to ``folder`` (default: a new shared folder)."""
    pages = stage(bank_pages(*read_tables(spark, data_dir, "bank", "bank_branch")))
    export_path = batches.get_next_batch_path(
        spark, folder or new_folder_path(spark, "bank-pages"), batches.REPLACE
    )
    batches.create_batch_writer(pages.select("document")).text(export_path)
    return pages
