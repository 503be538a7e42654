"""Load new banks from the per-country sheets, then a metadata document for every bank in the sheets."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.metadata import bank_document
from payout_directory.functions.text import title_case
from payout_directory.operators.joins import except_distinct
from payout_directory.operators.sizing import prune_by_incoming_keys
from payout_directory.operators.skew import salted_join
from payout_directory.plans.loading.appending import (
    LoadResult,
    write_and_quarantine,
    append_metadata,
    with_parent_columns,
)
from payout_directory.plans.loading.countries import with_country_id
from payout_directory.sources.database import DatabaseDirectory
from payout_directory.sources.directory import Directory, working_copy
from payout_directory.sources.jdbc import DatabaseSettings, embedded_database
from payout_directory.sources.sheets import Sheets, combine_sheets
from payout_directory.storage import stage


def get_valid_bank_rows(sheets: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the sheet rows with a known country, adding ``country_id`` and title-casing ``name``."""
    return with_country_id(sheets, countries).withColumn("name", title_case("name"))


def get_rejected_bank_rows(sheets: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the sheet rows with an unknown country, in the ``sheet_reject`` schema."""
    unmatched = with_country_id(sheets, countries, "left").filter("country_id IS NULL")
    return unmatched.selectExpr(
        "'bank_sheet' AS source",
        "row_id",
        "country_code",
        "name AS bank_name",
        "'unknown_country' AS reason",
    )


def find_new_banks(listed: DataFrame, banks: DataFrame) -> DataFrame:
    """Return the incoming ``(name, country_id)`` pairs missing from ``banks``. Existing names are not normalised."""
    return except_distinct(listed.select("name", "country_id"), banks)


def build_bank_lookup(banks: DataFrame, name_column: str) -> DataFrame:
    """Build a ``bank_id`` lookup keyed by ``country_id`` and exact stored name, excluding banks without a country."""
    return banks.selectExpr(
        "id AS bank_id", f"name AS {name_column}", "country_id"
    ).filter("country_id IS NOT NULL")


def with_bank_id(
    listed: DataFrame, banks: DataFrame, by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Join each incoming row to every bank with the same country and name. ``by`` lists the columns to salt on."""
    return salted_join(
        listed, build_bank_lookup(banks, "name"), ["country_id", "name"], by
    )


def proposed_bank_metadata(listed: DataFrame, banks: DataFrame) -> DataFrame:
    """Build the candidate ``bank_metadata`` rows for the incoming banks."""
    # Stage the documents because the salted join reads them twice, the first time to detect skewed keys.
    documents = stage(
        listed.select(
            "name", "country_id", "company_id", "bank_code", "country_code"
        ).distinct()
    )
    matched = with_bank_id(documents, banks, by=["company_id", "bank_code"])
    return matched.select(bank_document().alias("data"), "bank_id", "company_id")


def run_bank_load(
    sheets: Sheets, target: Directory, *, metadata: bool = True
) -> LoadResult:
    """Append new banks to ``target``, then their metadata. Rows with an unknown country are quarantined."""
    sheet_rows = combine_sheets(target.spark, sheets, "bank_sheet")
    countries = target.read("country")
    valid_rows = get_valid_bank_rows(sheet_rows, countries)

    def read_existing_banks() -> DataFrame:
        return prune_by_incoming_keys(target.read("bank"), valid_rows, "country_id")

    def append_new_rows() -> dict[str, DataFrame]:
        added = {
            "bank": target.append_with_ids(
                "bank", find_new_banks(valid_rows, read_existing_banks())
            )
        }
        if metadata:
            candidates = proposed_bank_metadata(valid_rows, read_existing_banks())
            added["bank_metadata"] = append_metadata(
                target, "bank_metadata", candidates, "bank_id"
            )
        return added

    return write_and_quarantine(
        target,
        append_new_rows,
        "sheet_reject",
        get_rejected_bank_rows(sheet_rows, countries),
    )


def load_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered bank sheets into a working copy and return the new banks."""
    target = working_copy(spark, data_dir)
    return run_bank_load(target.read("bank_sheet"), target, metadata=False).added[
        "bank"
    ]


def load_bank_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full bank load on a working copy and return the new metadata joined to its banks."""
    target = working_copy(spark, data_dir)
    existing_banks = target.read("bank")
    added = run_bank_load(target.read("bank_sheet"), target).added
    return enrich_bank_metadata(added["bank_metadata"], existing_banks, added["bank"])


def enrich_bank_metadata(
    metadata: DataFrame, existing_banks: DataFrame, new_banks: DataFrame
) -> DataFrame:
    """Add the bank's name and country to each metadata row. ``stored_bank_id`` is null for new banks."""
    return with_parent_columns(
        metadata, "bank_id", existing_banks, new_banks
    ).selectExpr(
        "stored_id AS stored_bank_id",
        "name AS bank_name",
        "country_id",
        "company_id",
        "data",
    )


def load_banks_to_database(
    spark: SparkSession, data_dir: str, settings: DatabaseSettings | None = None
) -> DataFrame:
    """Load the bank sheets into a database and return the full bank table with new banks flagged.

    The country and bank tables are imported first if missing. Without ``settings``, an embedded database is
    created for the duration of the call.
    """
    with nullcontext(settings) if settings else embedded_database(spark) as connection:
        target = DatabaseDirectory(connection, working_copy(spark, data_dir))
        for table in ("country", "bank"):
            if not target.has(table):
                target.import_table(table)
        new_banks = run_bank_load(
            target.read("bank_sheet"), target, metadata=False
        ).added["bank"]
        banks = target.read("bank").join(
            new_banks.selectExpr("id", "true AS is_new"), "id", "left"
        )
        flagged = banks.fillna({"is_new": False}).withColumn(
            "stored_id", F.expr("IF(is_new, NULL, id)")
        )
        return stage(flagged.select("id", "stored_id", "name", "country_id", "is_new"))
