"""Load new payers from the partner's payer lists, then each payer's first cash-pickup contact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.text import title_case
from payout_directory.operators.joins import except_distinct
from payout_directory.operators.sizing import (
    prune_by_incoming_keys,
    repartition_small_scan,
)
from payout_directory.operators.skew import salted_join
from payout_directory.plans.loading.appending import (
    LoadResult,
    write_and_quarantine,
    append_metadata,
    with_parent_columns,
)
from payout_directory.plans.loading.countries import with_country_id
from payout_directory.sources.directory import Directory, working_copy
from payout_directory.sources.responses import (
    IS_FAILED,
    IS_LIST,
    explode_entries,
    parse_responses,
    with_latest_lookup,
    with_run_failed,
)
from payout_directory.storage import stage

PAYER_KEY = ("name", "country_id")

_RESPONSE_COLUMNS = ("response_id", "run_id", "msb_id", "country_code")


def parse_feed(
    responses: DataFrame,
    countries: DataFrame,
    *,
    contacts: bool = True,
    keep_copies: bool = False,
) -> DataFrame:
    """Parse and validate each response once, selecting only the columns the load needs.

    These are the country, the verdict, the list entries and, with ``contacts``, each lookup's first cash pickup.
    Deduplicating responses shuffles the whole feed; jobs that compute no counts can skip it with ``keep_copies``.
    """
    cash_columns = (
        ("cash_position", "cash_currency", "cash_contact") if contacts else ()
    )
    parsed = parse_responses(repartition_small_scan(responses))
    projected = parsed.select(
        *_RESPONSE_COLUMNS, "payee_code", "verdict", "entries", *cash_columns
    )
    return stage(
        with_country_id(
            projected if keep_copies else projected.distinct(), countries, "left"
        )
    )


def validate_payer_lists(feed: DataFrame) -> DataFrame:
    """Return the payer lists with an ``outcome`` column. One failed response fails its entire run."""
    outcome = "CASE WHEN country_id IS NULL THEN 'unknown_country' WHEN run_failed THEN 'failed' ELSE 'loaded' END"
    payer_lists = feed.filter(IS_LIST).select(
        *_RESPONSE_COLUMNS, "country_id", "entries"
    )
    # Without staging, Spark would estimate the few failed responses at the full feed size and shuffle all lists.
    failed_responses = stage(feed.filter(IS_FAILED).select("run_id", "verdict"))
    return with_run_failed(payer_lists, failed_responses).withColumn(
        "outcome", F.expr(outcome)
    )


def get_valid_payer_entries(payer_lists: DataFrame) -> DataFrame:
    """Explode the payer lists that passed validation into entries with a title-cased ``name``."""
    entries = explode_entries(
        payer_lists.filter("outcome = 'loaded'"),
        "response_id",
        "run_id",
        "msb_id",
        "country_id",
    )
    return entries.withColumn("name", title_case("payee_name"))


def get_rejected_responses(feed: DataFrame) -> DataFrame:
    """Return failed responses and payer lists for unknown countries as ``response_reject`` rows."""
    return feed.filter(f"{IS_FAILED} OR ({IS_LIST} AND country_id IS NULL)").selectExpr(
        *_RESPONSE_COLUMNS, f"IF({IS_FAILED}, verdict, 'unknown_country') AS reason"
    )


def find_new_payers(listed: DataFrame, payers: DataFrame) -> DataFrame:
    """Return the listed ``(name, country_id)`` keys not yet stored. Unlike banks, payers match case-insensitively."""
    return except_distinct(listed.select(*PAYER_KEY), _title_case_payer_names(payers))


def with_payer_id(
    listed: DataFrame,
    payers: DataFrame,
    by: Sequence[str] = ("response_id", "position"),
) -> DataFrame:
    """Join each entry to all payers with the same country and title-cased name, salting on the ``by`` columns."""
    return salted_join(listed, _title_case_payer_names(payers), PAYER_KEY, by)


def with_cash_contacts(listed: DataFrame, feed: DataFrame) -> DataFrame:
    """Add ``cash_contact`` and ``cash_currency`` from each entry's lookup, if any. Staged for reuse by all writes."""
    return stage(
        with_latest_lookup(
            listed.drop("payee_name", "city"), feed, "cash_contact", "cash_currency"
        )
    )


def proposed_payer_metadata(
    enriched_entries: DataFrame, payers: DataFrame
) -> DataFrame:
    """Build candidate ``payer_metadata`` rows from the entries that have a cash contact."""
    records = enriched_entries.filter("cash_contact IS NOT NULL").selectExpr(
        *PAYER_KEY,
        "msb_id AS company_id",
        "payee_code AS code",
        "address",
        "phone_number",
        "cash_currency AS receiving_currency",
        "cash_contact AS data",
    )
    # Stage the records because the salted join reads them twice, first to detect skewed payer keys.
    return with_payer_id(
        stage(records.distinct()), payers, by=["code", "address", "data"]
    ).drop(*PAYER_KEY)


def run_payer_load(
    responses: DataFrame, target: Directory, *, metadata: bool = True
) -> LoadResult:
    """Append new payers from the ingested responses to ``target``, followed by their metadata.

    All responses are validated before any write, so a failed run is quarantined and loads nothing.
    Every write is deduplicated, so a response that was ingested twice is loaded once.
    """
    feed = parse_feed(
        responses, target.read("country"), contacts=metadata, keep_copies=True
    )
    listed = get_valid_payer_entries(validate_payer_lists(feed))
    return load_payer_entries(
        with_cash_contacts(listed, feed) if metadata else listed,
        feed,
        target,
        metadata=metadata,
    )


def load_payer_entries(
    listed: DataFrame, feed: DataFrame, target: Directory, *, metadata: bool = True
) -> LoadResult:
    """Load a feed's payer entries. If ``metadata`` is set, ``listed`` must come from ``with_cash_contacts``."""

    def read_existing_payers() -> DataFrame:
        return prune_by_incoming_keys(target.read("payer"), feed, "country_id")

    def append_new_rows() -> dict[str, DataFrame]:
        added = {
            "payer": target.append_with_ids(
                "payer", find_new_payers(listed, read_existing_payers())
            )
        }
        if metadata:
            candidate_metadata = proposed_payer_metadata(listed, read_existing_payers())
            added["payer_metadata"] = append_metadata(
                target, "payer_metadata", candidate_metadata, "payer_id"
            )
        return added

    return write_and_quarantine(
        target, append_new_rows, "response_reject", get_rejected_responses(feed)
    )


def load_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ingested payer lists into a working copy and return the inserted payers."""
    target = working_copy(spark, data_dir)
    return run_payer_load(
        target.read("partner_response"), target, metadata=False
    ).added["payer"]


def load_payer_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full payer load on a working copy and return the inserted metadata joined to its payers."""
    target = working_copy(spark, data_dir)
    existing_payers = target.read("payer")
    added = run_payer_load(target.read("partner_response"), target).added
    return with_parent_columns(
        added["payer_metadata"], "payer_id", existing_payers, added["payer"]
    ).select(
        F.col("stored_id").alias("stored_payer_id"),
        title_case("name").alias("payer_name"),
        "country_id",
        "company_id",
        "code",
        "address",
        "phone_number",
        "receiving_currency",
        "data",
    )


def _title_case_payer_names(payers: DataFrame) -> DataFrame:
    """Return the existing payers with title-cased names.

    Title-casing is not idempotent outside ASCII: lowercasing the Turkish dotted I (U+0130) leaves a combining dot,
    which ends a word. Non-ASCII names are therefore also returned as stored, or every run would reinsert them.
    """
    name_variants = F.array_distinct(F.array(title_case("name"), "name"))
    match_names = F.slice(
        name_variants, 1, F.expr("IF(octet_length(name) > length(name), 2, 1)")
    )
    return payers.select(
        F.col("id").alias("payer_id"),
        F.explode(match_names).alias("name"),
        "country_id",
    )
