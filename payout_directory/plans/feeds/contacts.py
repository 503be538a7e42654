"""Extract and profile contacts from partner lookup responses. Contact fields vary by partner and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.documents import (
    elements,
    to_json_string,
    json_type,
    object_entries,
    blank_string_values,
    plainly_spelt,
)
from payout_directory.functions.text import fill_missing
from payout_directory.operators.sizing import repartition_small_scan
from payout_directory.sources.directory import read_table
from payout_directory.sources.responses import CONTACTS_KEY, successful_lookups


def extract_contacts(responses: DataFrame) -> DataFrame:
    """Return one row per contact in each successful lookup, including the full contact as compact JSON.

    Bodies are parsed before deduplication, so duplicate responses are removed at the contact level.
    """
    contact_texts = elements("body", CONTACTS_KEY, "STRING").alias("text")
    # JSON types are only needed for non-object elements, to restore the quotes around strings.
    blanked_elements = elements(blank_string_values("body"), CONTACTS_KEY, "STRING")
    values = F.when(F.exists("contacts", F.isnull), blanked_elements).otherwise(
        F.array()
    )
    zipped = F.posexplode(
        F.arrays_zip("contacts", contact_texts, values.alias("value"))
    ).alias("position", "element")
    contact_json = F.when(
        json_type(F.col("element.value")) == "string", to_json_string("element.text")
    ).otherwise(fill_missing(plainly_spelt("element.text"), "null"))
    exploded = successful_lookups(repartition_small_scan(responses)).select(
        "response_id", "payee_code", "cash_position", zipped
    )
    return exploded.select(
        "response_id",
        "position",
        "payee_code",
        "element.contacts.*",
        contact_json.alias("contact"),
        F.expr("position <=> cash_position AS is_first_cash_pickup"),
    ).distinct()


def flatten_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the contacts of all delivery methods, preserving currently unused fields as JSON."""
    return extract_contacts(read_table(spark, data_dir, "partner_response"))


def profile_contact_fields(responses: DataFrame) -> DataFrame:
    """Return the contact count and first and last seen timestamps per partner, field name and JSON type."""

    def extract_field_types(contact: Column) -> Column:
        return F.transform(
            object_entries(contact),
            lambda entry: F.struct(entry["key"], json_type(entry["value"])),
        )

    contacts = F.filter(
        elements(blank_string_values("body"), CONTACTS_KEY, "STRING"),
        lambda element: element.startswith("{"),
    )
    fields = F.flatten(F.transform(contacts, extract_field_types)).alias("fields")
    response_fields = (
        successful_lookups(repartition_small_scan(responses))
        .select("response_id", "msb_id", "fetched_at", fields)
        .distinct()
    )
    exploded = response_fields.select(
        "msb_id", "fetched_at", F.inline("fields").alias("field", "json_type")
    )
    return exploded.groupBy("msb_id", "field", "json_type").agg(
        F.count("*").alias("contacts"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def contact_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types in each partner's contacts, including when they first appeared."""
    return profile_contact_fields(read_table(spark, data_dir, "partner_response"))
