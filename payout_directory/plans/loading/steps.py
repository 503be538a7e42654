"""Individual load steps, for debugging where a row is dropped or modified.

Each function is a dry run of one step over all input, against the existing tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.documents import struct_to_json
from payout_directory.functions.metadata import branch_cell
from payout_directory.functions.text import fill_missing, title_case
from payout_directory.operators.joins import join_on, new_rows, union_all
from payout_directory.operators.sizing import repartition_small_scan
from payout_directory.plans.loading import banks, branches, payers
from payout_directory.plans.loading.countries import filter_by_country, with_country_id
from payout_directory.plans.loading.enablement import repeat_payers_per_metadata_row
from payout_directory.schemas import INPUT_TABLES, OPTIONAL_BRANCH_COLUMNS
from payout_directory.sources.directory import read_table, read_tables
from payout_directory.sources.responses import (
    IS_LOOKUP,
    list_entries,
    successful_lookups,
    with_latest_lookup,
)
from payout_directory.storage import stage

DEFAULT_ENABLED_COUNTRIES = ("1", "2", "3", "8")


def get_input_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input table's country codes with their row counts and resolved country ids."""
    codes = union_all(
        read_table(spark, data_dir, table).select(
            F.lit(table).alias("source"), "country_code"
        )
        for table in INPUT_TABLES
    )
    code_counts = codes.groupBy("source", "country_code").agg(
        F.count("*").alias("input_rows")
    )
    return with_country_id(code_counts, read_table(spark, data_dir, "country"), "left")


def get_unknown_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unknown country codes, with the number of sheet rows and payer lists that the loads reject for each."""
    sheet_counts = get_input_country_codes(spark, data_dir).filter(
        "country_id IS NULL AND source != 'partner_response'"
    )
    responses, countries = read_tables(spark, data_dir, "partner_response", "country")
    unmatched = (
        with_country_id(responses, countries, "left")
        .filter("country_id IS NULL")
        .drop("country_id")
    )
    rejected = payers.get_rejected_responses(
        payers.parse_feed(unmatched, countries, contacts=False)
    )
    list_counts = (
        rejected.filter("reason = 'unknown_country'")
        .groupBy("country_code", F.lit("partner_response"))
        .count()
    )
    return sheet_counts.drop("country_id").union(list_counts)


def title_case_sheet_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title-cased branch and bank names of each branch sheet row."""
    name_columns = (
        title_case(column).alias(column) for column in ("name", "bank_name")
    )
    return read_table(spark, data_dir, "branch_sheet").select("row_id", *name_columns)


def fill_empty_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every branch sheet row with ``Not Available`` in its empty cells. Columns that its sheet lacks stay null."""
    filled_columns = (
        branch_cell(column).alias(column) for column in OPTIONAL_BRANCH_COLUMNS
    )
    return read_table(spark, data_dir, "branch_sheet").select(
        "row_id", fill_missing("name").alias("name"), *filled_columns
    )


def deduplicate_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate branch sheet rows that were resent unchanged."""
    sheets = read_table(spark, data_dir, "branch_sheet")
    return sheets.select(
        "country_code", "name", "bank_name", *OPTIONAL_BRANCH_COLUMNS
    ).distinct()


def get_new_bank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the banks the load would insert, with all of their codes and partners from the sheets."""
    valid_rows = _read_valid_bank_rows(spark, data_dir).select(
        "name", "country_id", "bank_code", "company_id"
    )
    return new_rows(
        valid_rows, read_table(spark, data_dir, "bank"), ["name", "country_id"]
    )


def matched_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each bank sheet row to existing banks."""
    matched = banks.with_bank_id(
        _read_valid_bank_rows(spark, data_dir), read_table(spark, data_dir, "bank")
    )
    return matched.select("row_id", "name", "country_id", "bank_id")


def get_metadata_for_existing_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheets' candidate metadata for existing banks, including rows already stored."""
    candidates = banks.proposed_bank_metadata(
        _read_valid_bank_rows(spark, data_dir), read_table(spark, data_dir, "bank")
    )
    return candidates.distinct().withColumn("data", struct_to_json("data"))


def match_branch_rows_to_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each branch sheet row to existing banks."""
    valid_rows = _read_valid_branch_rows(spark, data_dir)
    return valid_rows.selectExpr(
        "row_id", "titled_bank_name AS bank_name", "country_id", "bank_id"
    )


def get_candidate_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate deposit branch for each valid sheet row."""
    return branches.build_candidate_branches(
        _read_valid_branch_rows(spark, data_dir), "row_id"
    )


def matched_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each branch sheet row to existing branches."""
    valid_rows = stage(
        _read_valid_branch_rows(spark, data_dir).select("row_id", "name", "bank_id")
    )
    return branches.with_branch_id(
        valid_rows, read_table(spark, data_dir, "bank_branch")
    )


def get_metadata_for_existing_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheets' candidate metadata for existing branches, including rows already stored."""
    documents = branches.deduplicate_branch_rows(
        _read_valid_branch_rows(spark, data_dir), documents=True
    )
    candidates = branches.proposed_branch_metadata(
        documents, read_table(spark, data_dir, "bank_branch")
    )
    return candidates.withColumn("data", struct_to_json("data"))


def get_usable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses the payer load uses: valid payer lists and the successful lookups from their runs."""
    feed = _read_feed(spark, data_dir, contacts=False)
    valid_runs = (
        payers.validate_payer_lists(feed)
        .filter("outcome = 'loaded'")
        .select("run_id")
        .distinct()
    )
    valid_responses = feed.filter(
        f"verdict = 'ok' AND ({IS_LOOKUP} OR country_id IS NOT NULL)"
    )
    return join_on(valid_responses, valid_runs, ["run_id"], "left_semi").select(
        "response_id", "run_id", "payee_code"
    )


def match_entries_to_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each list entry to its latest lookup, dropping entries that have none."""
    responses = read_table(spark, data_dir, "partner_response")
    lookups = responses.withColumn("lookup_id", F.col("response_id"))
    matched = with_latest_lookup(
        list_entries(responses), lookups, "lookup_id", "http_status"
    ).filter("lookup_id IS NOT NULL")
    return matched.selectExpr(
        "response_id AS list_id", "position", "payee_code", "lookup_id", "http_status"
    )


def first_cash_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first cash-pickup contact from each successful lookup that has one."""
    lookups = successful_lookups(
        repartition_small_scan(read_table(spark, data_dir, "partner_response"))
    )
    return (
        lookups.filter("cash_position IS NOT NULL")
        .selectExpr(
            "response_id",
            "cash_position AS position",
            "cash_currency AS currency",
            "cash_contact AS contact",
        )
        .distinct()
    )


def get_payers_to_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payers the load would insert."""
    entries = payers.get_valid_payer_entries(
        payers.validate_payer_lists(_read_feed(spark, data_dir, contacts=False))
    )
    return payers.find_new_payers(entries, read_table(spark, data_dir, "payer"))


def matched_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each valid list entry to existing payers."""
    entries = payers.get_valid_payer_entries(
        payers.validate_payer_lists(_read_feed(spark, data_dir, contacts=False))
    )
    entry_keys = stage(entries.select("response_id", "position", "name", "country_id"))
    return payers.with_payer_id(entry_keys, read_table(spark, data_dir, "payer"))


def get_metadata_for_existing_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner responses' candidate metadata for existing payers, including rows already stored."""
    feed = _read_feed(spark, data_dir, contacts=True)
    enriched_entries = payers.with_cash_contacts(
        payers.get_valid_payer_entries(payers.validate_payer_lists(feed)), feed
    )
    return payers.proposed_payer_metadata(
        enriched_entries, read_table(spark, data_dir, "payer")
    ).distinct()


def linkable_banks(
    spark: SparkSession,
    data_dir: str,
    country_ids: Iterable[int | str] | None = DEFAULT_ENABLED_COUNTRIES,
) -> DataFrame:
    """Return the banks that enabling ``country_ids`` would link. ``None`` selects all countries."""
    eligible_banks = filter_by_country(
        *read_tables(spark, data_dir, "bank", "country"), country_ids
    )
    return eligible_banks.selectExpr("country_id", "id AS bank_id")


def linkable_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payers that enablement would link, with their countries, as one row per link."""
    eligible_payers = filter_by_country(
        *read_tables(spark, data_dir, "payer", "country")
    )
    links = repeat_payers_per_metadata_row(
        eligible_payers.drop("name"), read_table(spark, data_dir, "payer_metadata")
    )
    return links.selectExpr("country_id", "id AS payer_id")


def _read_valid_bank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return banks.get_valid_bank_rows(
        *read_tables(spark, data_dir, "bank_sheet", "country")
    )


def _read_valid_branch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return branches.get_valid_branch_rows(
        *read_tables(spark, data_dir, "branch_sheet", "country", "bank")
    )


def _read_feed(spark: SparkSession, data_dir: str, *, contacts: bool) -> DataFrame:
    return payers.parse_feed(
        *read_tables(spark, data_dir, "partner_response", "country"), contacts=contacts
    )
