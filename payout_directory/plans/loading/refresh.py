"""Jobs that orchestrate multiple loads: directory refresh and client onboarding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.arguments import parse_id
from payout_directory.operators.sizing import run_concurrently
from payout_directory.plans.loading.banks import run_bank_load
from payout_directory.plans.loading.branches import run_branch_load
from payout_directory.plans.loading.enablement import enable
from payout_directory.plans.loading.payers import run_payer_load
from payout_directory.sources.directory import Directory, count_table_rows, working_copy
from payout_directory.storage import stage

LOADED_TABLES = (
    "bank",
    "bank_metadata",
    "bank_branch",
    "branch_metadata",
    "payer",
    "payer_metadata",
)
DEFAULT_NEW_CLIENT_ID = 200


def refresh(target: Directory) -> DataFrame:
    """Load all input sheets and partner responses, and return each table's row counts before and after.

    Banks load before branches so that a new bank's branches load in the same run. Payers are independent and
    load concurrently. Rejected rows and failed runs are quarantined in ``sheet_reject`` and ``response_reject``.
    """

    def load_sheets() -> None:
        run_bank_load(target.read("bank_sheet"), target)
        run_branch_load(target.read("branch_sheet"), target)

    counts_before = stage(count_table_rows(target, LOADED_TABLES, "rows_before"))
    run_concurrently(
        target.spark,
        load_sheets,
        lambda: run_payer_load(target.read("partner_response"), target),
    )
    return counts_before.join(
        count_table_rows(target, LOADED_TABLES, "rows_after"), "table_name"
    ).selectExpr(
        "table_name",
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
    )


def load_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a working copy of the directory and return the row count changes per table."""
    return refresh(working_copy(spark, data_dir))


def onboard(target: Directory, company_id: int | str) -> DataFrame:
    """Load the latest banks and payers, enable all of them for a client, and count its links per country."""
    company_id = parse_id(company_id, "company id")
    run_concurrently(
        target.spark,
        lambda: run_bank_load(target.read("bank_sheet"), target, metadata=False),
        lambda: run_payer_load(target.read("partner_response"), target),
    )
    report = target.read("country").selectExpr("id AS country_id")
    for kind in ("bank", "payer"):
        links_per_entity = (
            enable(target, kind, None, company_id)
            .groupBy(F.col(f"{kind}_id").alias("id"))
            .count()
        )
        links_per_country = (
            links_per_entity.join(target.read(kind), "id")
            .groupBy("country_id")
            .agg(
                F.sum("count").alias(f"{kind}_links"),
                F.count("*").alias(f"linked_{kind}s"),
            )
        )
        report = report.join(links_per_country, "country_id", "left")
    return report.select(
        "country_id", "bank_links", "payer_links", "linked_payers"
    ).fillna(0)


def onboard_company(
    spark: SparkSession, data_dir: str, company_id: int | str = DEFAULT_NEW_CLIENT_ID
) -> DataFrame:
    """Onboard a client in a working copy and return its link counts per country."""
    return onboard(working_copy(spark, data_dir), company_id)
