"""Flatten payer lists and detect changes between successive lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.operators.groups import first_per_key
from payout_directory.operators.ordering import with_previous
from payout_directory.sources.directory import read_table
from payout_directory.sources.responses import ENTRY_FIELDS, list_entries

TRACKED_FIELDS = ("PayeeName", "AddressLine1", "Phone1")


def flatten_payer_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry in each parseable payer list."""
    return list_entries(read_table(spark, data_dir, "partner_response")).select(
        "response_id",
        "position",
        "msb_id",
        "country_code",
        "payee_name",
        "payee_code",
        "address",
        "phone_number",
    )


def detect_entry_changes(responses: DataFrame) -> DataFrame:
    """Return one row per payee, list and tracked field whose value changed since the payee was last listed.

    Only a payee's first entry in each list is used. Absence from a list is not treated as a change.
    """
    payee_key = ["msb_id", "country_code", "payee_code"]
    list_order = ["fetched_at", "response_id"]
    columns = [ENTRY_FIELDS[field] for field in TRACKED_FIELDS]
    entries = (
        list_entries(responses)
        .filter("payee_code IS NOT NULL")
        .select(*payee_key, *list_order, "position", *columns)
    )
    deduplicated = first_per_key(entries, [*list_order, *payee_key], ["position"])
    hour_bucket = F.expr("unix_date(DATE(fetched_at)) * 24 + hour(fetched_at)")
    lagged = with_previous(
        deduplicated, payee_key, list_order, hour_bucket, columns
    ).filter("previous IS NOT NULL")
    stack_args = ", ".join(
        f"'{field}', previous.{column}, {column}"
        for field, column in zip(TRACKED_FIELDS, columns)
    )
    return (
        lagged.selectExpr(
            "*", f"stack({len(columns)}, {stack_args}) AS (field, old_value, new_value)"
        )
        .filter("NOT old_value <=> new_value")
        .withColumnRenamed("fetched_at", "changed_at")
        .select(
            "response_id",
            "payee_code",
            "field",
            "msb_id",
            "country_code",
            "changed_at",
            "old_value",
            "new_value",
        )
    )


def payer_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of payer names, addresses and phone numbers."""
    return detect_entry_changes(read_table(spark, data_dir, "partner_response"))
