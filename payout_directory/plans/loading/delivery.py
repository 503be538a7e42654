"""Daily incremental load of one day's bank and branch sheets into the full existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.operators.joins import union_all
from payout_directory.operators.sizing import prune_by_incoming_keys
from payout_directory.plans.loading.appending import LoadResult, with_parent_columns
from payout_directory.plans.loading.banks import run_bank_load
from payout_directory.plans.loading.branches import run_branch_load
from payout_directory.sources.directory import Directory, working_copy
from payout_directory.sources.sheets import Sheets
from payout_directory.storage import stage


def filter_latest_day(sheets: DataFrame) -> DataFrame:
    """Return the rows from the latest ``issued_at`` date, staged so that later steps don't rescan the history."""
    latest_date = sheets.agg(F.max("issued_at").cast("date")).first()[0]
    return stage(
        sheets.filter(F.col("issued_at") >= F.lit(latest_date).cast("timestamp_ntz"))
    )


def run_delivery(
    bank_sheets: Sheets, branch_sheets: Sheets, target: Directory
) -> LoadResult:
    """Load the banks and then the branches of one delivery, each with their metadata.

    Large tables are pruned to the delivery's countries, banks and branches before being parsed or shuffled.
    """
    bank_result = run_bank_load(bank_sheets, target)
    branch_result = run_branch_load(branch_sheets, target)
    return LoadResult(
        bank_result.added | branch_result.added,
        bank_result.rejected.union(branch_result.rejected),
    )


def build_delivery_report(
    added: dict[str, DataFrame], existing_banks: DataFrame, existing_branches: DataFrame
) -> DataFrame:
    """Report every added row with its bank and branch details. Ids are null for new banks and branches."""
    pruned_branches = prune_by_incoming_keys(
        existing_branches, added["branch_metadata"].selectExpr("branch_id AS id"), "id"
    )
    branch_documents = with_parent_columns(
        added["branch_metadata"], "branch_id", pruned_branches, added["bank_branch"]
    )
    projections = {
        "bank": (added["bank"], "id", "NULL", "NULL", "NULL", "NULL"),
        "bank_metadata": (
            added["bank_metadata"],
            "bank_id",
            "NULL",
            "NULL",
            "company_id",
            "data",
        ),
        "bank_branch": (
            added["bank_branch"],
            "bank_id",
            "name",
            "NULL",
            "NULL",
            "NULL",
        ),
        "branch_metadata": (
            branch_documents,
            "bank_id",
            "name",
            "stored_id",
            "company_id",
            "data",
        ),
    }
    detail_columns = ("branch_name", "stored_branch_id", "company_id", "data")
    report_rows = union_all(
        df.selectExpr(f"'{table}'", *exprs).toDF(
            "table_name", "bank_id", *detail_columns
        )
        for table, (df, *exprs) in projections.items()
    )
    return with_parent_columns(
        report_rows, "bank_id", existing_banks, added["bank"]
    ).selectExpr(
        "table_name",
        "country_id",
        "name AS bank_name",
        "stored_id AS stored_bank_id",
        *detail_columns,
    )


def load_one_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the latest day of each sheet table into a working copy and return all added rows."""
    target = working_copy(spark, data_dir)
    existing_banks = target.read("bank")
    existing_branches = target.read("bank_branch")
    result = run_delivery(
        filter_latest_day(target.read("bank_sheet")),
        filter_latest_day(target.read("branch_sheet")),
        target,
    )
    return build_delivery_report(result.added, existing_banks, existing_branches)
