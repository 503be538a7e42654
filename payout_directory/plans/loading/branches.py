"""Load new deposit branches of known banks, then a metadata document for every sheet row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.metadata import BRANCH_KEYS, branch_document
from payout_directory.functions.text import fill_missing, title_case
from payout_directory.operators.bloom import (
    build_bloom_filter,
    filter_definitely_absent,
)
from payout_directory.operators.joins import except_distinct, join_on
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
from payout_directory.plans.loading.banks import build_bank_lookup
from payout_directory.plans.loading.countries import with_country_id
from payout_directory.sources.directory import (
    Directory,
    ParquetDirectory,
    assign_sequential_ids,
    read_tables,
    working_copy,
)
from payout_directory.sources.sheets import Sheets, combine_sheets
from payout_directory.storage import stage

# Sheets list deposit branches, and their metadata is stored under a fixed company id.
DEPOSIT_PAYMENT_TYPE = "D"
BRANCH_METADATA_COMPANY_ID = 7

BRANCH_KEY = ("name", "bank_id", "payment_type_code")

_BANK_LOOKUP_KEY = ("country_code", "bank_name")
_DOCUMENT_COLUMNS = ("name", *BRANCH_KEYS, "present_columns")


def resolve_bank_names(
    sheets: DataFrame, countries: DataFrame, banks: DataFrame
) -> DataFrame:
    """Return each distinct ``(country_code, bank_name)`` with its row ``count``, once per matching bank.

    Unmatched names are kept with a null ``bank_id``. ``country_id`` is also null if the country code is unknown.
    """
    name_counts = with_country_id(
        sheets.groupBy(*_BANK_LOOKUP_KEY).count(), countries, "left"
    )
    title_cased = name_counts.withColumn("titled_bank_name", title_case("bank_name"))
    return join_on(
        title_cased,
        build_bank_lookup(banks, "titled_bank_name"),
        ["country_id", "titled_bank_name"],
        "left",
    )


def resolve_branch_rows(
    sheets: DataFrame, countries: DataFrame, banks: DataFrame, alike: Sequence[str] = ()
) -> DataFrame:
    """Join each sheet row to the result of ``resolve_bank_names`` and title-case its ``name``.

    Loads pass their deduplication columns as ``alike``. This drops ``titled_bank_name`` and, if the join needs a
    shuffle, adds the ``is_repeat`` flag used by ``deduplicate_branch_rows``.
    """
    bank_lookup = stage(resolve_bank_names(sheets, countries, banks).drop("count"))
    if alike:
        # Loads don't use this column, and it could push the lookup's size estimate over the broadcast threshold.
        bank_lookup = bank_lookup.drop("titled_bank_name")
    resolved = salted_join(
        repartition_small_scan(sheets),
        bank_lookup,
        _BANK_LOOKUP_KEY,
        by=["row_id", "name"],
        alike=alike,
    )
    return resolved.withColumn("name", title_case("name"))


def get_valid_branch_rows(
    sheets: DataFrame, countries: DataFrame, banks: DataFrame
) -> DataFrame:
    """Return the resolved sheet rows that match a known bank."""
    return resolve_branch_rows(sheets, countries, banks).filter("bank_id IS NOT NULL")


def get_rejected_branch_rows(resolved: DataFrame) -> DataFrame:
    """Return the resolved rows with an unknown country or bank, in the ``sheet_reject`` schema."""
    reason = "IF(country_id IS NULL, 'unknown_country', 'unknown_bank') AS reason"
    return resolved.filter("bank_id IS NULL").selectExpr(
        "'branch_sheet' AS source", "row_id", "country_code", "bank_name", reason
    )


def build_candidate_branches(listed: DataFrame, *extra_columns: str) -> DataFrame:
    """The branch that each listed row asks for, repeats included. A missing name becomes ``Not Available``."""
    payment_type = F.lit(DEPOSIT_PAYMENT_TYPE).alias("payment_type_code")
    return listed.select(
        fill_missing("name").alias("name"), "bank_id", payment_type, *extra_columns
    )


def find_new_branches(listed: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the candidate branches missing from ``branches``. Existing names are not normalised."""
    return except_distinct(
        build_candidate_branches(listed),
        branches.filter(F.col("payment_type_code") == DEPOSIT_PAYMENT_TYPE),
    )


def with_branch_id(
    listed: DataFrame, branches: DataFrame, by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Join each incoming row to every branch with the same bank and name, regardless of payment type.

    A row with a null name matches only branches with a null name, not its own ``Not Available`` candidate.
    ``by`` lists the columns to salt on.
    """
    return salted_join(
        listed,
        branches.selectExpr("id AS branch_id", "name", "bank_id"),
        ["bank_id", "name"],
        by,
    )


def deduplicate_branch_rows(resolved: DataFrame, *, documents: bool) -> DataFrame:
    """Select the columns a load needs and deduplicate the resolved rows, most of which are delivered many times.

    Valid rows are reduced to distinct ``bank_id`` and ``name``, plus ``data`` if ``documents`` is set. Rejected
    rows keep the columns needed for the reject report instead.

    Input with an ``is_repeat`` flag is filtered to avoid another shuffle. That leaves one row per bank name variant
    and salt; the load's writes append only distinct rows, so they drop the remaining duplicates.
    """
    valid_row_columns = {
        "name": F.col("name"),
        **({"data": branch_document()} if documents else {}),
    }
    rejected_row_columns = ("row_id", "country_code", "country_id", "bank_name")
    projection = (
        "bank_id",
        *(
            F.when(F.isnotnull("bank_id"), value).alias(name)
            for name, value in valid_row_columns.items()
        ),
        *(
            F.expr(f"IF(bank_id IS NULL, {name}, NULL) AS {name}")
            for name in rejected_row_columns
        ),
    )
    if "is_repeat" in resolved.columns:
        return resolved.filter("bank_id IS NULL OR NOT is_repeat").select(*projection)
    return resolved.select(*projection).distinct()


def proposed_branch_metadata(
    documents: DataFrame,
    branches: DataFrame,
    company_id: int = BRANCH_METADATA_COMPANY_ID,
) -> DataFrame:
    """Build the candidate ``branch_metadata`` rows for the given documents."""
    company_id_col = F.lit(company_id).cast("long").alias("company_id")
    return with_branch_id(documents, branches, by=["data"]).select(
        "data", "branch_id", company_id_col
    )


def run_branch_load(
    sheets: Sheets,
    target: Directory,
    *,
    metadata: bool = True,
    company_id: int = BRANCH_METADATA_COMPANY_ID,
) -> LoadResult:
    """Append new branches to ``target``, then their metadata. Rows with no matching bank are quarantined."""
    sheet_rows = combine_sheets(target.spark, sheets, "branch_sheet")
    dedup_columns = _DOCUMENT_COLUMNS if metadata else ("name",)
    resolved = resolve_branch_rows(
        sheet_rows, target.read("country"), target.read("bank"), alike=dedup_columns
    )
    deduplicated = stage(deduplicate_branch_rows(resolved, documents=metadata))
    valid_rows = deduplicated.filter("bank_id IS NOT NULL")

    def read_existing_branches() -> DataFrame:
        return prune_by_incoming_keys(target.read("bank_branch"), valid_rows, "bank_id")

    def append_new_rows() -> dict[str, DataFrame]:
        added = {
            "bank_branch": target.append_with_ids(
                "bank_branch", find_new_branches(valid_rows, read_existing_branches())
            )
        }
        if metadata:
            candidates = proposed_branch_metadata(
                valid_rows, read_existing_branches(), company_id
            )
            added["branch_metadata"] = append_metadata(
                target, "branch_metadata", candidates, "branch_id", company_id
            )
        return added

    return write_and_quarantine(
        target, append_new_rows, "sheet_reject", get_rejected_branch_rows(deduplicated)
    )


def load_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered branch sheets into a working copy and return the new branches."""
    target = working_copy(spark, data_dir)
    return run_branch_load(target.read("branch_sheet"), target, metadata=False).added[
        "bank_branch"
    ]


def load_branch_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full branch load on a working copy and return the new metadata joined to its branches."""
    target = working_copy(spark, data_dir)
    existing_branches = target.read("bank_branch")
    added = run_branch_load(target.read("branch_sheet"), target).added
    return with_parent_columns(
        added["branch_metadata"], "branch_id", existing_branches, added["bank_branch"]
    ).selectExpr(
        "stored_id AS stored_branch_id",
        "name AS branch_name",
        "bank_id",
        "company_id",
        "data",
    )


def resume_branch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted between its two writes, rerun it, and count branches and metadata per bank.

    The two runs share no state other than the tables written by the first.
    """
    interrupted = working_copy(spark, data_dir)
    run_branch_load(interrupted.read("branch_sheet"), interrupted, metadata=False)
    reopened = ParquetDirectory(
        spark, interrupted.folder, base=ParquetDirectory(spark, data_dir)
    )
    run_branch_load(reopened.read("branch_sheet"), reopened)
    return compute_branch_totals(
        reopened.read("bank_branch"), reopened.read("branch_metadata")
    )


def compute_branch_totals(branches: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count branches and branch metadata rows per ``bank_id``."""
    metadata_counts = metadata.groupBy(F.col("branch_id").alias("id")).count()
    return (
        branches.join(metadata_counts, "id", "left")
        .groupBy("bank_id")
        .agg(
            F.count("*").alias("branches"),
            F.expr("sum(coalesce(count, 0))").alias("metadata_rows"),
        )
    )


def assign_branch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new branches with the sequential ids a load would assign, in order of bank and name."""
    sheets, countries, banks, branches = read_tables(
        spark, data_dir, "branch_sheet", "country", "bank", "bank_branch"
    )
    new_branches = find_new_branches(
        get_valid_branch_rows(sheets, countries, banks), branches
    )
    return assign_sequential_ids(
        new_branches.select("bank_id", "name"), branches, "bank_id"
    )


def save_branch_summary(directory: ParquetDirectory) -> DataFrame:
    """Write a Bloom filter of the existing branches (under four bytes each) to the ``branch_summary`` table."""
    return directory.replace(
        "branch_summary",
        build_bloom_filter(directory.read("bank_branch").select(*BRANCH_KEY)),
    )


def find_definitely_new_branches(
    listed: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Return the candidates absent from the Bloom filter. False positives exclude about 0.1% of new branches."""
    return filter_definitely_absent(
        build_candidate_branches(listed).distinct(), BRANCH_KEY, bloom_filter
    ).select("bank_id", "name")


def screen_new_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the existing branches and use only that to find new branches in the sheets."""
    target = working_copy(spark, data_dir)
    valid_rows = get_valid_branch_rows(
        target.read("branch_sheet"), target.read("country"), target.read("bank")
    )
    return find_definitely_new_branches(valid_rows, save_branch_summary(target))
