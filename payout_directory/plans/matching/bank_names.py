"""Match the banks in sheets by name similarity, bank code or routing number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.codes import is_routing_number
from payout_directory.functions.documents import with_parsed_document
from payout_directory.functions.metadata import MISSING_BANK_VALUE
from payout_directory.functions.text import title_case
from payout_directory.operators.components import with_group_id
from payout_directory.operators.edit_distance import nearest_texts
from payout_directory.operators.groups import last_per_key
from payout_directory.operators.joins import join_on, new_rows
from payout_directory.operators.sizing import repartition_small_scan
from payout_directory.operators.skew import salted_join
from payout_directory.plans.loading.banks import get_valid_bank_rows
from payout_directory.plans.loading.branches import (
    resolve_branch_rows,
    resolve_bank_names,
)
from payout_directory.sources.directory import read_table, read_tables
from payout_directory.storage import stage

_HAS_UNKNOWN_BANK = "country_id IS NOT NULL AND bank_id IS NULL"


def fuzzy_match_banks(
    sheets: DataFrame, countries: DataFrame, banks: DataFrame
) -> DataFrame:
    """Return each unmatched branch sheet bank name with the closest existing bank within edit distance 2, if any."""
    unmatched = stage(
        resolve_bank_names(sheets.filter("bank_name IS NOT NULL"), countries, banks)
        .filter(_HAS_UNKNOWN_BANK)
        .groupBy(F.col("country_id").alias("scope"), "titled_bank_name")
        .agg(F.sum("count").alias("sheet_rows"))
        .withColumn("text", F.lower("titled_bank_name"))
    )
    candidates = banks.dropna().selectExpr(
        "country_id AS scope", "lower(name) AS text", "id"
    )
    return unmatched.join(
        nearest_texts(unmatched.select("scope", "text"), candidates),
        ["scope", "text"],
        "left",
    ).selectExpr(
        "scope AS country_id",
        "titled_bank_name AS bank_name",
        "sheet_rows",
        "id AS bank_id",
        "distance",
    )


def suggest_bank_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a match for each unknown bank name whose branches the load would reject."""
    return fuzzy_match_banks(
        *read_tables(spark, data_dir, "branch_sheet", "country", "bank")
    )


def find_renamed_banks(
    sheets: DataFrame, countries: DataFrame, banks: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Find existing banks whose code appears in a sheet under a name not yet stored for that country."""
    has_code = ~F.col("bank_code").isin("", MISSING_BANK_VALUE)
    rows_with_code = get_valid_bank_rows(
        sheets.filter(has_code & F.isnotnull("name")), countries
    )
    new_banks = new_rows(
        rows_with_code.select("name", "country_id", "bank_code"),
        banks,
        ["name", "country_id"],
    )
    codes = with_parsed_document(metadata, "data", "BankCode STRING").selectExpr(
        "bank_id", "document.BankCode AS bank_code"
    )
    existing_banks = codes.distinct().join(
        banks.selectExpr("id AS bank_id", "name AS stored_name", "country_id"),
        "bank_id",
    )
    return new_banks.join(existing_banks, ["country_id", "bank_code"]).selectExpr(
        "bank_id", "name AS new_name", "bank_code", "country_id", "stored_name"
    )


def renamed_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely renames that the bank load would insert as new banks."""
    return find_renamed_banks(
        *read_tables(spark, data_dir, "bank_sheet", "country", "bank", "bank_metadata")
    )


def match_banks_by_routing_number(
    sheets: DataFrame,
    countries: DataFrame,
    banks: DataFrame,
    branches: DataFrame,
    metadata: DataFrame,
) -> DataFrame:
    """For each row with an unknown bank, count the banks with its routing number and set ``bank_id`` if unique."""
    join_keys = ["country_id", "routing_no"]
    resolved_rows = resolve_branch_rows(
        sheets.filter(is_routing_number("routing_no")), countries, banks
    )
    documents = with_parsed_document(
        repartition_small_scan(metadata), "data", "RoutingNumber STRING"
    )
    routing_numbers = documents.selectExpr(
        "branch_id", "document.RoutingNumber AS routing_no"
    )
    branches_with_country = salted_join(
        branches,
        banks.selectExpr("id AS bank_id", "country_id"),
        ["bank_id"],
        by=["id"],
    )
    candidates = (
        routing_numbers.filter(is_routing_number("routing_no"))
        .distinct()
        .join(branches_with_country.withColumnRenamed("id", "branch_id"), "branch_id")
        .groupBy(*join_keys)
        .agg(
            F.count_distinct("bank_id").alias("banks"),
            F.min("bank_id").alias("bank_id"),
        )
    )
    unmatched = resolved_rows.filter(_HAS_UNKNOWN_BANK).select("row_id", *join_keys)
    return salted_join(
        unmatched, stage(candidates), join_keys, by=["row_id"], how="left"
    ).selectExpr(
        "row_id",
        "routing_no",
        "coalesce(banks, 0) AS candidates",
        "IF(banks = 1, bank_id, NULL) AS bank_id",
    )


def place_by_routing_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rejected branch rows to banks by routing number."""
    tables = read_tables(
        spark,
        data_dir,
        "branch_sheet",
        "country",
        "bank",
        "bank_branch",
        "branch_metadata",
    )
    return match_banks_by_routing_number(*tables)


def resolve_current_bank_names(sheets: DataFrame) -> DataFrame:
    """Map each bank name to the latest name in its connected component, linking names by bank code per country."""
    bank_key = ["country_code", "name"]
    order_by = ["issued_at", "row_id"]
    rows = (
        sheets.filter("name IS NOT NULL")
        .withColumn("name", title_case("name"))
        .select(*bank_key, "bank_code", *order_by)
    )
    latest_per_name_code = stage(last_per_key(rows, [*bank_key, "bank_code"], order_by))
    # Use each name's latest row_id as its vertex id in the graph.
    latest_per_name = stage(
        last_per_key(latest_per_name_code.drop("bank_code"), bank_key, order_by)
    )
    names_with_code = latest_per_name_code.filter("bank_code != ''").drop(*order_by)
    vertex_codes = join_on(names_with_code, latest_per_name, bank_key).select(
        "row_id", "country_code", "bank_code"
    )
    components = with_group_id(latest_per_name, vertex_codes, "row_id")
    members = components.selectExpr("group_id", *order_by, "name AS current_name")
    current_names = last_per_key(
        members, ["group_id"], order_by, F.count("*").alias("group_size")
    ).drop(*order_by)
    return join_on(components, current_names, ["group_id"]).select(
        *bank_key, "current_name", "group_size"
    )


def bank_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every bank name to its current name, using bank codes to track renames and mergers."""
    return resolve_current_bank_names(read_table(spark, data_dir, "bank_sheet"))
