"""Bank and branch metadata documents, built as structs of strings and serialised to JSON on write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payout_directory.functions.text import fill_missing

# Constant fields in every bank document, and the placeholder for empty bank sheet cells.
BANK_CONSTANTS = {"PayeeCode": "TRG", "SubPayeeAgencyName": "Agency Name", "pocID": ""}
MISSING_BANK_VALUE = "nan"

# Maps each optional sheet column to its key in the branch document.
BRANCH_KEYS = {
    "branch_code": "BranchCode",
    "address": "Address",
    "city": "City",
    "state": "State",
    "district": "District",
    "routing_no": "RoutingNumber",
}


def bank_document() -> Column:
    """Build the metadata struct for a bank sheet row from its ``name``, ``bank_code`` and ``country_code``."""
    return F.struct(
        fill_missing("name", MISSING_BANK_VALUE).alias("BankName"),
        fill_missing("bank_code", MISSING_BANK_VALUE).alias("BankCode"),
        *(F.lit(value).alias(key) for key, value in BANK_CONSTANTS.items()),
        F.col("country_code").alias("DestinationCountryISOCode"),
    )


def branch_cell(column: str) -> Column:
    """An optional cell of a branch sheet: ``Not Available`` if it is empty, null if the sheet lacks the column."""
    return F.when(F.array_contains("present_columns", column), fill_missing(column))


def branch_document() -> Column:
    """Build the metadata struct for a branch sheet row. Absent columns are null and are omitted from the JSON."""
    optional_fields = (
        branch_cell(column).alias(key) for column, key in BRANCH_KEYS.items()
    )
    return F.struct(fill_missing("name").alias("BranchName"), *optional_fields)
