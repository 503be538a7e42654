"""Dry-run audits that report load counts and reject or skip reasons without modifying stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.operators.joins import join_on
from payout_directory.plans.loading.appending import quarantine_rejects
from payout_directory.plans.loading.banks import (
    get_valid_bank_rows,
    get_rejected_bank_rows,
)
from payout_directory.plans.loading.branches import (
    get_valid_branch_rows,
    resolve_branch_rows,
    resolve_bank_names,
    build_candidate_branches,
    get_rejected_branch_rows,
)
from payout_directory.plans.loading.countries import with_country_id
from payout_directory.plans.loading.payers import validate_payer_lists, parse_feed
from payout_directory.sources.directory import read_tables, working_copy
from payout_directory.sources.responses import explode_entries, with_latest_lookup

_SKIP_REASON_EXPR = """CASE
    WHEN outcome = 'unknown_country' THEN outcome
    WHEN outcome = 'failed' THEN 'run_failed'
    WHEN verdict IS NULL THEN 'no_lookup'
    WHEN verdict = 'declined' THEN verdict
    WHEN cash_position IS NULL THEN 'no_cash_pickup' END"""


def audit_bank_sheets(
    sheets: DataFrame, countries: DataFrame, banks: DataFrame
) -> DataFrame:
    """Count the bank load's incoming, matched, candidate, existing and new rows per country code."""
    incoming = with_country_id(
        sheets.groupBy("country_code").count(), countries, "left"
    )
    candidates = get_valid_bank_rows(sheets, countries).select(
        "country_code", "name", "country_id"
    )
    return _aggregate_audit_counts(
        "bank_sheet",
        incoming.withColumn("matched", F.isnotnull("country_id")),
        candidates,
        banks,
    )


def audit_branch_sheets(
    sheets: DataFrame, countries: DataFrame, banks: DataFrame, branches: DataFrame
) -> DataFrame:
    """Count the branch load's incoming, matched, candidate, existing and new rows per country code."""
    deduplicated_banks = banks.groupBy("name", "country_id").agg(
        F.min("id").alias("id")
    )
    incoming = resolve_bank_names(sheets, countries, deduplicated_banks)
    candidates = build_candidate_branches(
        get_valid_branch_rows(sheets, countries, banks), "country_code"
    )
    return _aggregate_audit_counts(
        "branch_sheet",
        incoming.withColumn("matched", F.isnotnull("bank_id")),
        candidates,
        branches,
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run both sheet loads, append the counts to the ``load_audit`` table of a working copy, and return them."""
    target = working_copy(spark, data_dir)
    countries = target.read("country")
    banks = target.read("bank")
    counts = audit_bank_sheets(target.read("bank_sheet"), countries, banks).unionByName(
        audit_branch_sheets(
            target.read("branch_sheet"), countries, banks, target.read("bank_branch")
        )
    )
    return target.append(
        "load_audit", counts.withColumn("audited_at", F.localtimestamp())
    ).drop("audited_at")


def sheet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected bank and branch sheet rows in a working copy, each with its reject reason."""
    target = working_copy(spark, data_dir)
    countries = target.read("country")
    rejects = get_rejected_bank_rows(target.read("bank_sheet"), countries).unionByName(
        get_rejected_branch_rows(
            resolve_branch_rows(
                target.read("branch_sheet"), countries, target.read("bank")
            )
        )
    )
    return quarantine_rejects(target, "sheet_reject", rejects)


def find_skipped_entries(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the list entries that produce no payer metadata, each with the first applicable skip reason."""
    feed = parse_feed(responses, countries)
    entries = explode_entries(
        validate_payer_lists(feed), "response_id", "run_id", "outcome"
    )
    return (
        with_latest_lookup(entries, feed, "verdict", "cash_position")
        .selectExpr(
            "response_id", "position", "payee_code", f"{_SKIP_REASON_EXPR} AS reason"
        )
        .filter("reason IS NOT NULL")
    )


def payer_skip_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each list entry that the payer load skips, with the reason."""
    return find_skipped_entries(
        *read_tables(spark, data_dir, "partner_response", "country")
    )


def _aggregate_audit_counts(
    source: str, incoming: DataFrame, candidates: DataFrame, existing: DataFrame
) -> DataFrame:
    """Aggregate ``incoming`` row counts and candidate target rows by ``country_code``, which both must contain."""
    incoming_counts = incoming.groupBy("country_code").agg(
        F.sum("count").alias("incoming_rows"),
        F.expr("sum(IF(matched, count, 0))").alias("matched_rows"),
    )
    join_keys = [column for column in candidates.columns if column != "country_code"]
    existing_keys = (
        existing.select(*join_keys).distinct().withColumn("is_stored", F.lit(True))
    )
    candidate_counts = (
        join_on(candidates.distinct(), existing_keys, join_keys, "left")
        .groupBy("country_code")
        .agg(
            F.count("*").alias("proposed_rows"),
            F.count("is_stored").alias("stored_rows"),
        )
    )
    counts = incoming_counts.join(candidate_counts, "country_code", "left").fillna(0)
    return counts.selectExpr(
        f"'{source}' AS source", "*", "proposed_rows - stored_rows AS new_rows"
    )
