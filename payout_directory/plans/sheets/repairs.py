"""Propose corrections for malformed or missing values without modifying the source sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.codes import (
    BANK_CODE_DIGITS,
    ROUTING_NUMBER_DIGITS,
    is_float_formatted,
    restore_leading_zeros,
)
from payout_directory.functions.text import drop_invalid_utf8
from payout_directory.operators.groups import first_per_key
from payout_directory.operators.skew import salted_join
from payout_directory.sources.directory import read_table, read_tables

# Placeholders that senders use for missing values.
PLACEHOLDER_VALUES = ("", "N/A")


def repair_address_encoding(sheets: DataFrame) -> DataFrame:
    """Return the malformed addresses with invalid UTF-8 bytes removed, and the number of bytes dropped."""
    repaired = sheets.filter("address_bytes IS NOT NULL").withColumn(
        "address", drop_invalid_utf8(F.col("address_bytes"))
    )
    return repaired.selectExpr(
        "row_id",
        "address",
        "length(address_bytes) - octet_length(address) AS dropped_bytes",
    )


def clean_address_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the branch addresses that have invalid encoding."""
    return repair_address_encoding(read_table(spark, data_dir, "branch_sheet"))


def restore_zero_padded_codes(sheets: DataFrame, column: str, width: int) -> DataFrame:
    """Return float-formatted values of ``column`` (e.g. ``101.0``) with the code zero-padded to ``width`` digits."""
    return sheets.filter(is_float_formatted(column)).select(
        F.lit(column).alias("column_name"),
        "row_id",
        F.col(column).alias("raw_code"),
        restore_leading_zeros(column, width).alias("code"),
    )


def repair_numeric_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the leading zeros of bank codes and routing numbers that were coerced to floats."""
    bank_sheets, branch_sheets = read_tables(
        spark, data_dir, "bank_sheet", "branch_sheet"
    )
    return restore_zero_padded_codes(bank_sheets, "bank_code", BANK_CODE_DIGITS).union(
        restore_zero_padded_codes(branch_sheets, "routing_no", ROUTING_NUMBER_DIGITS)
    )


def impute_states_by_city(sheets: DataFrame) -> DataFrame:
    """For each row with a city but no state, return the city's most frequent state and its occurrence count."""
    city_keys = ["country_code", "city"]
    with_city = sheets.filter(_is_filled("city")).withColumn("city", F.lower("city"))
    state_counts = (
        with_city.filter(_is_filled("state"))
        .groupBy(*city_keys, "state")
        .agg(F.count("*").alias("votes"))
    )
    top_states = first_per_key(state_counts, city_keys, [-F.col("votes"), "state"])
    missing_state = with_city.filter(~_is_filled("state")).select("row_id", *city_keys)
    imputed = salted_join(
        missing_state, top_states, city_keys, by=["row_id"], how="left"
    )
    return imputed.selectExpr("row_id", "state", "coalesce(votes, 0) AS votes")


def fill_missing_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing states in the branch sheets from other rows with the same city."""
    return impute_states_by_city(read_table(spark, data_dir, "branch_sheet"))


def _is_filled(column: str) -> Column:
    return F.col(column).isNotNull() & ~F.col(column).isin(*PLACEHOLDER_VALUES)
