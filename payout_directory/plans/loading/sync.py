"""Fetch data from a payout partner and load the responses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.arguments import parse_id
from payout_directory.operators.joins import join_on
from payout_directory.plans.loading.countries import find_country
from payout_directory.plans.loading.payers import (
    PAYER_KEY,
    validate_payer_lists,
    get_valid_payer_entries,
    load_payer_entries,
    parse_feed,
    with_cash_contacts,
)
from payout_directory.sources.directory import Directory, read_tables, working_copy
from payout_directory.sources.partner import Partner, RecordedPartner, contact_requests
from payout_directory.sources.responses import explode_entries, parse_responses
from payout_directory.storage import stage


def sync_country(
    target: Directory,
    partners: Mapping[str, Partner],
    partner_name: str,
    msb_id: int | str,
    country_id: int | str,
) -> DataFrame:
    """Fetch one country's payers from the named partner, load them for company ``msb_id``, and return a report.

    ``load_country_id`` in the report is the id the payers are stored under: the lowest, if countries share a code.
    """
    if partner_name not in partners:
        raise ValueError(
            f"unsupported partner {partner_name!r}; choose from {', '.join(partners) or 'none'}"
        )
    company_id = parse_id(msb_id, "partner company id")
    country = find_country(target, country_id)
    if country.three_char_code is None:
        raise ValueError(f"country {country_id} has no code to ask the partner for")
    report = sync_runs(
        partners[partner_name].runs(target, company_id, country.three_char_code), target
    )
    return report.withColumn(
        "load_country_id", F.lit(country.load_country_id).cast("long")
    )


def sync_runs(responses: DataFrame, target: Directory) -> DataFrame:
    """Load the runs in ``responses`` and return one row per payer list with its outcome and load metrics.

    Each new payer is attributed to the first loaded list that contains it.
    """
    feed = parse_feed(responses, target.read("country"))
    payer_lists = validate_payer_lists(feed)
    entries = with_cash_contacts(get_valid_payer_entries(payer_lists), feed)
    added_payers = load_payer_entries(entries, feed, target).added["payer"]
    first_occurrences = entries.groupBy(*PAYER_KEY).agg(
        F.min("response_id").alias("response_id")
    )
    rows_by_metric = {
        "cash_entries": entries.filter("cash_contact IS NOT NULL"),
        "new_payers": join_on(first_occurrences, added_payers, PAYER_KEY, "left_semi"),
    }
    entry_count_expr = (
        "BIGINT(IF(outcome = 'loaded', array_size(entries), 0)) AS entries"
    )
    report = payer_lists.selectExpr(
        "response_id", "run_id", "msb_id", "country_code", "outcome", entry_count_expr
    )
    for metric, df in rows_by_metric.items():
        report = report.join(
            df.groupBy("response_id").agg(F.count("*").alias(metric)),
            "response_id",
            "left",
        )
    return report.fillna(0, ["entries", *rows_by_metric])


def sync_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded partner run into a working copy and report on each payer list."""
    target = working_copy(spark, data_dir)
    return sync_runs(
        RecordedPartner(target.read("partner_response")).runs(target), target
    )


def request_payer_lists(countries: DataFrame, partner: Partner) -> DataFrame:
    """Request each country's payer list from ``partner`` and return the entries with the response status and verdict.

    A failed or empty list produces one row with null entry columns.
    """
    codes = countries.selectExpr("three_char_code AS country_code").dropna().distinct()
    responses = stage(
        partner.answer(codes.selectExpr("country_code", "STRING(NULL) AS payee_code"))
    )
    return explode_entries(
        parse_responses(responses), "country_code", "http_status", "verdict", outer=True
    )


def fetch_payer_lists(
    spark: SparkSession, data_dir: str, partner: Partner | None = None
) -> DataFrame:
    """Fetch the payers currently available in each country, using the latest recorded responses by default."""
    countries, responses = read_tables(spark, data_dir, "country", "partner_response")
    return request_payer_lists(countries, partner or RecordedPartner(responses))


def ingest_contacts(
    responses: DataFrame, partner: Partner, target: Directory
) -> DataFrame:
    """Send ``partner`` one request per listed payee and append the responses to ``contact_answer``.

    Errors and timeouts are stored like any other response.
    """
    return target.append("contact_answer", partner.answer(contact_requests(responses)))


def fetch_contacts(
    spark: SparkSession, data_dir: str, partner: Partner | None = None
) -> DataFrame:
    """Fetch each listed payee's contacts, using recorded responses by default, and return the ingested rows."""
    target = working_copy(spark, data_dir)
    responses = target.read("partner_response")
    return ingest_contacts(responses, partner or RecordedPartner(responses), target)
