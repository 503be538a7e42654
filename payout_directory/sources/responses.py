"""Parse landed responses from the partner API.

A run requests one country's payer list and then looks up the contacts for each entry. A response
with a null ``payee_code`` is a payer list; all others are contact lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payout_directory.functions.binding import with_computed_once
from payout_directory.functions.documents import (
    elements,
    has_key,
    is_integer_zero,
    is_object,
    parse_object_array,
    plainly_spelt,
    string_schema,
)
from payout_directory.operators.groups import last_per_key
from payout_directory.operators.joins import join_on

# Response body keys and values, spelled exactly as the API returns them.
STATUS_KEY = "StatusCode"
ENTRIES_KEY = "PayerList"
CONTACTS_KEY = "PointOfContactList"
ENTRY_FIELDS = {
    "PayeeName": "payee_name",
    "PayeeCode": "payee_code",
    "AddressLine1": "address",
    "City": "city",
    "Phone1": "phone_number",
}
CONTACT_FIELDS = {
    "DeliveryMethod": "delivery_method",
    "ReceipientCurrencyISOCode": "currency",
}
CASH_PICKUP = "CASH PICKUP"

IS_LIST = "payee_code IS NULL"
IS_LOOKUP = "payee_code IS NOT NULL"
IS_FAILED = "verdict IN ('http_error', 'not_json', 'missing_key')"


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``, since a response can be landed more than once."""
    return responses_df.dropDuplicates(["response_id"])


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response body into the columns below. Spark prunes any that a job does not use.

    * ``verdict``: ``http_error``, ``not_json`` or ``missing_key``, which fail the run; ``declined`` for a lookup
      that the partner rejected; otherwise ``ok``.
    * ``entries`` for a list and ``contacts`` for a lookup, if the verdict is ``ok``.
    * ``cash_position`` (zero-based), ``cash_currency`` and ``cash_contact``: the first cash-pickup contact, if any.
    """
    classified_df = with_computed_once(responses_df, "verdict", _classify_response())
    parsed_df = classified_df.withColumns(
        {
            "entries": F.when(
                F.expr(f"{IS_LIST} AND verdict = 'ok'"),
                _extract_records(ENTRIES_KEY, ENTRY_FIELDS),
            ),
            "contacts": F.when(
                F.expr(f"{IS_LOOKUP} AND verdict = 'ok'"),
                _extract_records(CONTACTS_KEY, CONTACT_FIELDS),
            ),
        }
    )
    cash_position_expr = (
        f"INT(nullif(array_position(contacts.delivery_method, '{CASH_PICKUP}'), 0)) - 1"
    )
    cash_contact_json = F.when(
        F.isnotnull("cash_position"),
        F.get(elements("body", CONTACTS_KEY, "STRING"), "cash_position"),
    )
    return (
        parsed_df.withColumn("cash_position", F.expr(cash_position_expr))
        .withColumns(
            {
                "cash_currency": F.expr("get(contacts, cash_position).currency"),
                "cash_contact": cash_contact_json,
            }
        )
        .withColumn("cash_contact", plainly_spelt("cash_contact"))
    )


def explode_entries(
    payer_lists_df: DataFrame, *columns: str, outer: bool = False
) -> DataFrame:
    """Explode parsed lists into one row per entry, with ``columns``, a zero-based ``position`` and the entry's fields.

    With ``outer``, a list without entries still produces one row.
    """
    explode_fn = F.posexplode_outer if outer else F.posexplode
    exploded_df = payer_lists_df.select(
        *columns, explode_fn("entries").alias("position", "entry")
    )
    return exploded_df.select(*columns, "position", "entry.*")


def list_entries(responses_df: DataFrame) -> DataFrame:
    """Return the entries of all valid payer lists, including those from failed runs."""
    payer_lists_df = parse_responses(
        deduplicate_responses(responses_df.filter(f"{IS_LIST} AND http_status = 200"))
    )
    return explode_entries(
        payer_lists_df, "response_id", "run_id", "msb_id", "country_code", "fetched_at"
    )


def successful_lookups(responses_df: DataFrame) -> DataFrame:
    """Return the parsed responses of successful contact lookups."""
    return parse_responses(
        responses_df.filter(f"{IS_LOOKUP} AND http_status = 200")
    ).filter("verdict = 'ok'")


def with_run_failed(df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Add a ``run_failed`` flag that is true if any parsed response with the same ``run_id`` failed."""
    failed_runs_df = (
        parsed_df.filter(IS_FAILED)
        .select("run_id")
        .distinct()
        .withColumn("run_failed", F.lit(True))
    )
    return join_on(df, failed_runs_df, ["run_id"], "left").fillna({"run_failed": False})


def with_latest_lookup(
    entries_df: DataFrame, parsed_df: DataFrame, *columns: str
) -> DataFrame:
    """Add ``columns`` from the latest lookup for each entry's run and payee code, or nulls if there is none."""
    join_keys = ["run_id", "payee_code"]
    lookups_df = parsed_df.filter(IS_LOOKUP).select(*join_keys, "response_id", *columns)
    latest_df = last_per_key(lookups_df, join_keys, ["response_id"]).drop("response_id")
    # Use a sort-merge join: both sides grow with the feed, and Spark estimates the entries at their pre-explode size.
    return join_on(entries_df, latest_df.hint("merge"), join_keys, "left")


def _classify_response() -> Column:
    """Build the verdict. Null-valued keys count as present. Only integer 0 is success, not ``"0"`` or ``0.0``."""
    return (
        F.when(F.expr("NOT http_status <=> 200"), "http_error")
        .when(~is_object("body"), "not_json")
        .when(
            F.expr(IS_LIST),
            F.when(has_key("body", ENTRIES_KEY), "ok").otherwise("missing_key"),
        )
        .when(is_integer_zero("body", STATUS_KEY), "ok")
        .when(has_key("body", STATUS_KEY), "declined")
        .otherwise("missing_key")
    )


def _extract_records(key: str, field_mapping: dict[str, str]) -> Column:
    """Parse the body's JSON array under ``key`` into structs of string fields, renamed by ``field_mapping``."""
    return parse_object_array("body", key, string_schema(field_mapping)).cast(
        f"ARRAY<{string_schema(field_mapping.values())}>"
    )
