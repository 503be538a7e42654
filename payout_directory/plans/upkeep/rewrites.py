"""Idempotent maintenance jobs that clean and overwrite stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.documents import canonical_json
from payout_directory.operators.groups import first_per_key, last_per_key
from payout_directory.operators.joins import join_on, union_all
from payout_directory.operators.sizing import repartition_small_scan
from payout_directory.operators.skew import salted_join
from payout_directory.sources.directory import ParquetDirectory, working_copy
from payout_directory.sources.links import LINK_TABLES, read_links
from payout_directory.sources.responses import list_entries
from payout_directory.storage import stage

# Maps each table that references a bank to the merge report column that counts its reassigned rows.
_BANK_CHILD_TABLES = {
    "bank_branch": "moved_branches",
    "bank_metadata": "moved_metadata",
    "mto_bank": "moved_links",
}


def remove_repeated_links(target: ParquetDirectory) -> DataFrame:
    """Keep only each client's earliest link to a bank or payer; return those links with a ``removed`` count."""
    dedup_keys = ["kind", "company_id", "entity_id"]
    deduplicated_df = stage(
        first_per_key(
            read_links(target),
            dedup_keys,
            ["created_at", "id"],
            F.expr("count(*) - 1 AS removed"),
        )
    )
    for link_table in LINK_TABLES:
        target.replace(
            link_table.table,
            link_table.from_common(
                deduplicated_df.filter(F.col("kind") == link_table.kind)
            ),
        )
    return deduplicated_df


def dedupe_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate links in a working copy. Duplicates come from enabling a bank or payer more than once."""
    return remove_repeated_links(working_copy(spark, data_dir))


def compact_documents(target: ParquetDirectory) -> DataFrame:
    """Canonicalize the JSON in ``branch_metadata`` and deduplicate it; return the rows with a ``copies`` count.

    Invalid JSON is left unchanged.
    """
    canonical_df = repartition_small_scan(target.read("branch_metadata")).withColumn(
        "canonical", canonical_json("data")
    )
    metadata_df = canonical_df.selectExpr(
        "branch_id",
        "company_id",
        "coalesce(canonical, data) AS data",
        "canonical IS NOT NULL AS is_valid",
    )
    compacted_df = stage(
        metadata_df.groupBy(*metadata_df.columns).agg(F.count("*").alias("copies"))
    )
    target.replace("branch_metadata", compacted_df)
    return compacted_df


def compact_branch_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate branch documents in a working copy, ignoring differences in JSON formatting."""
    return compact_documents(working_copy(spark, data_dir))


def update_payer_details(
    target: ParquetDirectory, responses_df: DataFrame
) -> DataFrame:
    """Update the address and phone in ``payer_metadata`` from each code's latest list entry.

    The payer load compares only contact documents, so it never detects these changes. A field missing from the
    entry keeps its stored value. Returns the payer details with a ``changed`` flag.
    """
    join_keys = ["company_id", "code"]
    order_columns = ["fetched_at", "response_id", "position"]
    entries_df = (
        list_entries(responses_df)
        .filter("payee_code IS NOT NULL")
        .selectExpr(
            "msb_id AS company_id",
            "payee_code AS code",
            *order_columns,
            "address AS new_address",
            "phone_number AS new_phone",
        )
    )
    latest_df = stage(
        last_per_key(entries_df, join_keys, order_columns).drop(*order_columns)
    )
    address = F.coalesce("new_address", "address")
    phone = F.coalesce("new_phone", "phone_number")
    is_unchanged = address.eqNullSafe(F.col("address")) & phone.eqNullSafe(
        F.col("phone_number")
    )
    updated_df = salted_join(
        target.read("payer_metadata"),
        latest_df,
        join_keys,
        ["payer_id", "data"],
        "left",
    ).withColumns({"address": address, "phone_number": phone, "changed": ~is_unchanged})
    target.replace("payer_metadata", updated_df)
    return updated_df.select(
        "company_id", "payer_id", "code", "address", "phone_number", "changed"
    )


def refresh_payer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update payer addresses and phone numbers in a working copy from the latest payer lists."""
    target = working_copy(spark, data_dir)
    return update_payer_details(target, target.read("partner_response"))


def find_duplicate_banks(banks_df: DataFrame) -> DataFrame:
    """Map each duplicate ``bank_id`` to ``survivor_id``, the lowest id with its country and trimmed, lowercase name."""
    dedup_keys = ["country_id", "name"]
    normalized_df = banks_df.dropna(subset=dedup_keys).withColumn(
        "name", F.lower(F.trim("name"))
    )
    duplicate_groups_df = (
        normalized_df.groupBy(*dedup_keys)
        .agg(F.min("id").alias("survivor_id"), F.count("*").alias("banks"))
        .filter("banks > 1")
    )
    return (
        join_on(normalized_df, duplicate_groups_df, dedup_keys)
        .filter("id != survivor_id")
        .selectExpr("id AS bank_id", "survivor_id")
    )


def merge_banks(target: ParquetDirectory) -> DataFrame:
    """Reassign child rows of duplicate banks to the surviving bank, drop the duplicates and return a merge report.

    The bank table is written last, so a rerun after a failure finds the same duplicates and completes the merge.
    """
    bank_mapping_df = stage(find_duplicate_banks(target.read("bank")))
    reference_dfs = []
    for table, count_column in _BANK_CHILD_TABLES.items():
        child_df = target.read(table)
        joined_df = salted_join(
            child_df, bank_mapping_df, ["bank_id"], by=child_df.columns, how="left"
        )
        target.replace(
            table, joined_df.withColumn("bank_id", F.coalesce("survivor_id", "bank_id"))
        )
        reference_dfs.append(
            child_df.select("bank_id", F.lit(count_column).alias("counter"))
        )
    target.replace(
        "bank",
        target.read("bank").join(
            bank_mapping_df.selectExpr("bank_id AS id"), "id", "left_anti"
        ),
    )
    counts_df = (
        union_all(reference_dfs)
        .groupBy("bank_id")
        .agg(
            *(
                F.count_if(F.col("counter") == count_column).alias(count_column)
                for count_column in _BANK_CHILD_TABLES.values()
            )
        )
    )
    return bank_mapping_df.join(counts_df, "bank_id", "left").fillna(0)


def merge_duplicate_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate banks in a working copy, ignoring case and surrounding spaces in their names."""
    return merge_banks(working_copy(spark, data_dir))
