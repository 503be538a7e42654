"""Read-only data quality checks on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.documents import (
    is_object,
    json_type,
    object_entries,
    blank_string_values,
)
from payout_directory.functions.text import NOT_AVAILABLE, fill_missing, title_case
from payout_directory.operators.joins import join_on, union_all
from payout_directory.operators.skew import salted_join
from payout_directory.plans.loading.branches import (
    DEPOSIT_PAYMENT_TYPE,
    get_valid_branch_rows,
    build_candidate_branches,
)
from payout_directory.schemas import PARENT_COLUMN, FOREIGN_KEYS
from payout_directory.sources.directory import (
    Directory,
    ParquetDirectory,
    read_table,
    read_tables,
)
from payout_directory.storage import stage


def count_orphans(directory: Directory) -> DataFrame:
    """Count the total rows and the rows with a null or dangling foreign key in each child table."""

    def check_foreign_key(table: str, foreign_key: str, parent: str) -> DataFrame:
        key_counts = (
            directory.read(table).groupBy(F.col(foreign_key).alias("id")).count()
        )
        joined = key_counts.join(
            directory.read(parent).selectExpr("id", "true AS found"), "id", "left"
        )
        return joined.withColumn(
            "dangles", F.expr("id IS NOT NULL AND found IS NULL")
        ).selectExpr(
            f"'{table}' AS table_name",
            "coalesce(sum(count), 0) AS total_rows",
            "coalesce(sum(IF(id IS NULL, count, 0)), 0) AS null_rows",
            "coalesce(sum(IF(dangles, count, 0)), 0) AS dangling_rows",
            "count_if(dangles) AS dangling_ids",
        )

    return union_all(
        check_foreign_key(table, *reference)
        for table, reference in FOREIGN_KEYS.items()
    )


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of the stored directory."""
    return count_orphans(ParquetDirectory(spark, data_dir))


def find_miscased_names(df: DataFrame, parent_column: str) -> DataFrame:
    """Find names that are not in title case, flagging corrections that would collide under the same parent."""
    name_keys = [parent_column, "new_name"]
    normalized = df.filter("name IS NOT NULL").withColumn(
        "new_name", title_case("name")
    )
    duplicates = normalized.groupBy(*name_keys).count().filter("count > 1")
    miscased = join_on(
        normalized.filter("name != new_name"), duplicates, name_keys, "left"
    )
    return miscased.selectExpr(
        "id", "name", "new_name", "count IS NOT NULL AS collides"
    )


def normalise_stored_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bank, branch and payer names that do not match the title casing applied on load."""
    return union_all(
        find_miscased_names(
            read_table(spark, data_dir, table), parent_column
        ).selectExpr(f"'{table}' AS table_name", "*")
        for table, parent_column in PARENT_COLUMN.items()
    )


def find_conflicting_fields(metadata: DataFrame) -> DataFrame:
    """Find string fields with multiple distinct values across a branch's documents, with their min and max."""
    # Most branches have a single document, which need not be parsed.
    multi_document_branches = (
        metadata.groupBy("branch_id")
        .count()
        .filter("count > 1 AND branch_id IS NOT NULL")
    )
    candidates = salted_join(
        metadata, multi_document_branches, ["branch_id"], by=["data"], how="left_semi"
    )
    typed_entries = F.zip_with(
        object_entries("data"),
        object_entries(blank_string_values("data")),
        lambda entry, blanked: entry.withField("type", json_type(blanked["value"])),
    )
    fields = candidates.select(
        "branch_id",
        F.inline(F.when(is_object("data"), typed_entries)).alias(
            "field", "value", "type"
        ),
    )
    string_fields = fields.filter(
        (F.col("type") == "string") & (F.col("value") != NOT_AVAILABLE)
    )
    field_stats = (
        string_fields.distinct()
        .groupBy("branch_id", "field")
        .agg(
            F.count("*").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return field_stats.filter("distinct_values > 1")


def conflicting_branch_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with conflicting values across each branch's stored metadata documents."""
    return find_conflicting_fields(read_table(spark, data_dir, "branch_metadata"))


def find_unlisted_branches(sheet_rows: DataFrame, branches: DataFrame) -> DataFrame:
    """Find stored deposit branches missing from ``sheet_rows``, considering only banks that appear in it."""
    listed_keys = stage(
        build_candidate_branches(sheet_rows)
        .selectExpr("bank_id", "name AS titled_name")
        .distinct()
    )
    deposit_branches = branches.filter(
        F.col("payment_type_code") == DEPOSIT_PAYMENT_TYPE
    )
    listed_bank_branches = salted_join(
        deposit_branches,
        listed_keys.select("bank_id").distinct(),
        ["bank_id"],
        by=["id"],
        how="left_semi",
    )
    normalized = listed_bank_branches.withColumn(
        "titled_name", fill_missing(title_case("name"))
    )
    unmatched = join_on(
        normalized, listed_keys, ["bank_id", "titled_name"], "left_anti"
    )
    return unmatched.selectExpr("id AS branch_id", "bank_id", "name")


def unlisted_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branches missing from the sheets, which have probably closed or been renamed."""
    sheets, countries, banks, branches = read_tables(
        spark, data_dir, "branch_sheet", "country", "bank", "bank_branch"
    )
    return find_unlisted_branches(
        get_valid_branch_rows(sheets, countries, banks), branches
    )
