"""Predict a sheet's country from its contents, so that a mislabelled sheet can be reassigned instead of rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.operators.groups import first_per_key
from payout_directory.operators.joins import join_on
from payout_directory.plans.loading.countries import with_country_id
from payout_directory.sources.directory import read_tables
from payout_directory.storage import stage

TRAIN_BEFORE = "2025-10-01"
CONTENT_COLUMNS = ("name", "bank_name", "address", "city", "state", "district")

_SHEET_KEY = ["sheet_id", "country_code"]


def extract_sheet_terms(sheets: DataFrame) -> DataFrame:
    """Return each sheet's distinct terms: hashes of the column position and the trimmed, lowercased cell value."""
    cells = sheets.selectExpr(
        *_SHEET_KEY, f"posexplode(array({', '.join(CONTENT_COLUMNS)})) AS (place, cell)"
    )
    return (
        cells.filter("cell != ''")
        .selectExpr(*_SHEET_KEY, "xxhash64(place, lower(trim(cell))) AS term")
        .distinct()
    )


def compute_term_votes(training_terms: DataFrame) -> DataFrame:
    """Compute each term's ``vote`` weight for every ``predicted_code`` whose sheets contain it.

    A term found in k countries has weight 1/k^2 for each. This downweights common names such as "Main Branch"
    and keeps them from biasing predictions towards the countries with the most sheets.
    """
    term_countries = stage(
        training_terms.selectExpr("term", "country_code AS predicted_code").distinct()
    )
    return term_countries.join(
        term_countries.groupBy("term").agg(F.expr("1 / pow(count(*), 2) AS vote")),
        "term",
    )


def classify_sheets_by_country(
    sheets: DataFrame, countries: DataFrame, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Train on known-country sheets issued before ``train_before`` and predict a country code for all the others.

    A sheet that shares no terms with the training set falls back to the most frequent training country code.
    """
    sheet_info = with_country_id(
        sheets.groupBy(*_SHEET_KEY).agg(F.min("issued_at").alias("issued_at")),
        countries,
        "left",
    )
    is_known = F.isnotnull("country_id")
    is_before_cutoff = F.col("issued_at") < F.lit(train_before).cast("timestamp_ntz")
    splits = stage(
        sheet_info.select(
            *_SHEET_KEY,
            is_known.alias("is_known"),
            (is_known & is_before_cutoff).alias("is_training"),
        )
    )
    terms = stage(join_on(extract_sheet_terms(sheets), splits, _SHEET_KEY))
    term_votes = join_on(
        terms.filter("NOT is_training"),
        compute_term_votes(terms.filter("is_training")),
        ["term"],
    )
    vote_totals = term_votes.groupBy(*_SHEET_KEY, "predicted_code").agg(
        F.round(F.sum("vote"), 6).alias("votes")
    )
    predictions = first_per_key(
        vote_totals, _SHEET_KEY, [-F.col("votes"), "predicted_code"]
    )
    fallback_code = (
        splits.filter("is_training")
        .agg(F.mode("country_code", deterministic=True))
        .scalar()
    )
    return (
        splits.filter("NOT is_training")
        .join(predictions, _SHEET_KEY, "left")
        .select(
            *_SHEET_KEY,
            "is_known",
            F.coalesce("predicted_code", fallback_code).alias("predicted_code"),
        )
    )


def predict_sheet_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country of every branch sheet that is recent or has an unknown country code."""
    return classify_sheets_by_country(
        *read_tables(spark, data_dir, "branch_sheet", "country")
    )
