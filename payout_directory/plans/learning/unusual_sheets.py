"""Detect anomalous branch sheets against per-country baselines, so that they can be held back before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.codes import is_float_formatted, is_routing_number
from payout_directory.operators.joins import join_on
from payout_directory.schemas import OPTIONAL_BRANCH_COLUMNS
from payout_directory.sources.directory import read_table
from payout_directory.storage import stage

# A sheet is anomalous if any metric is at least this many standard deviations from its baseline.
ANOMALY_THRESHOLD = 4.0
# Weight of the global prior in a country's baseline, as an equivalent number of that country's sheets.
PRIOR_SHEET_COUNT = 5

_SHEET_KEY = ["sheet_id", "country_code"]
# Distances between quantiles of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_P90_Z_SCORE = 1.282
# Lower bounds on the standard deviation of rate metrics and of the log row count.
_MIN_SHARE_SPREAD = 0.02
_MIN_SIZE_SPREAD = 0.5
# Minimum expected defect rate, applied even when a country's baseline is zero.
_RARE_SHARE = 0.03


def build_row_defect_scores() -> dict[str, Column]:
    """Map each defect type to an expression that scores a sheet row from 0 to 1."""
    empty_count_expr = " + ".join(
        f"INT(array_contains(present_columns, '{column}') IS TRUE AND coalesce(trim({column}), '') IN ('', 'N/A'))"
        for column in OPTIONAL_BRANCH_COLUMNS
    )
    has_float_code = is_float_formatted("routing_no") | is_float_formatted(
        "branch_code"
    )
    return {
        "missing_names": F.expr(
            "coalesce(trim(name), '') = '' OR coalesce(trim(bank_name), '') = ''"
        ),
        "empty_cells": F.expr(
            f"({empty_count_expr}) / greatest(size(present_columns), 1)"
        ),
        "numeric_codes": has_float_code,
        "bad_routing_numbers": ~is_routing_number("routing_no")
        & ~is_float_formatted("routing_no"),
        "broken_encoding": F.isnotnull("address_bytes"),
    }


def compute_sheet_metrics(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet and metric (``measure``), with its ``value`` and the sheet's ``sheet_rows``.

    ``size`` is the log row count. The other metrics are rates: of each defect type, of duplicate rows, and of
    rows whose bank appears in no other sheet with the same country code.
    """
    defect_scores = build_row_defect_scores()
    scored_rows = sheets.select(
        *_SHEET_KEY,
        F.lower(F.trim("bank_name")).alias("bank"),
        F.xxhash64("name", *OPTIONAL_BRANCH_COLUMNS).alias("content"),
        *(score.cast("double").alias(name) for name, score in defect_scores.items()),
    )
    bank_stats = stage(
        scored_rows.groupBy(*_SHEET_KEY, "bank").agg(
            F.count("*").alias("bank_rows"),
            F.expr("count(*) - count(DISTINCT content) AS repeated_rows"),
            *(F.sum(name).alias(name) for name in defect_scores),
        )
    )
    sheets_per_bank = bank_stats.groupBy("country_code", "bank").agg(
        F.count("*").alias("senders")
    )
    unfamiliar_banks_expr = "IF(senders = 1, bank_rows, 0) AS unfamiliar_banks"
    enriched = join_on(
        bank_stats, sheets_per_bank, ["country_code", "bank"]
    ).selectExpr("*", unfamiliar_banks_expr)
    rate_columns = [*defect_scores, "repeated_rows", "unfamiliar_banks"]
    metrics = enriched.groupBy(*_SHEET_KEY).agg(
        F.sum("bank_rows").alias("sheet_rows"),
        F.expr("pow(sum(bank_rows), 2) / sum(pow(bank_rows, 2)) AS effective_banks"),
        F.expr("ln(sum(bank_rows)) AS size"),
        *(
            F.expr(f"coalesce(sum({name}), 0) / sum(bank_rows) AS {name}")
            for name in rate_columns
        ),
    )
    return metrics.unpivot(
        [*_SHEET_KEY, "sheet_rows", "effective_banks"],
        ["size", *rate_columns],
        "measure",
        "value",
    )


def compute_baselines(metrics: DataFrame) -> DataFrame:
    """Estimate the median (``usual``) and standard deviation (``spread``) per country code and metric.

    Both use quantiles for robustness to outliers and shrink towards the global values for countries with few
    sheets. The spread has a lower bound, so the global 90th percentile counts as normal variation everywhere.
    """
    quantiles = F.percentile_approx("value", [0.25, 0.5, 0.75, 0.9])
    country_quantiles = metrics.groupBy("country_code", "measure").agg(
        quantiles.alias("own"), F.count("*").alias("sheets")
    )
    global_quantiles = metrics.groupBy("measure").agg(quantiles.alias("overall"))
    shrinkage_expr = f"zip_with(own, overall, (a, b) -> (a * sheets + b * {PRIOR_SHEET_COUNT}) / (sheets + {PRIOR_SHEET_COUNT})) AS blend"
    spread_expr = f"""greatest(
        (blend[2] - blend[0]) / {_NORMAL_IQR},
        (overall[3] - overall[1]) / {_P90_Z_SCORE}) AS spread"""
    smoothed = country_quantiles.join(global_quantiles, "measure").selectExpr(
        "*", shrinkage_expr
    )
    return smoothed.selectExpr(
        "country_code", "measure", "blend[1] AS usual", spread_expr
    )


def score_sheets(sheets: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return each sheet's highest z-score (``score``), ``is_unusual`` flag and anomalous metrics (``reasons``).

    The size check is two-sided, while defect rates are only anomalous when high. Rate scores account for
    sampling variance, so small sheets are not flagged for random variation.
    """
    metrics = stage(compute_sheet_metrics(sheets))
    # A bank's rows are perfectly correlated for unfamiliar_banks, so its sample size is the effective bank count.
    sample_size = "IF(measure = 'unfamiliar_banks', effective_banks, sheet_rows)"
    expected_rate = f"least(greatest(usual, {_RARE_SHARE}), 1 - {_RARE_SHARE})"
    sampling_variance = f"{expected_rate} * (1 - {expected_rate}) / {sample_size}"
    z_score_expr = f"""round(IF(measure = 'size',
        abs(value - usual) / greatest(spread, {_MIN_SIZE_SPREAD}),
        (value - usual) / sqrt(pow(greatest(spread, {_MIN_SHARE_SPREAD}), 2) + {sampling_variance})), 3) AS deviation"""
    scored = join_on(
        metrics, compute_baselines(metrics), ["country_code", "measure"]
    ).selectExpr("*", z_score_expr)
    anomalous_metric = F.when(F.col("deviation") >= threshold, F.col("measure"))
    return scored.groupBy(*_SHEET_KEY, "sheet_rows").agg(
        F.max("deviation").alias("score"),
        (F.max("deviation") >= threshold).alias("is_unusual"),
        F.array_join(F.sort_array(F.collect_list(anomalous_metric)), ",").alias(
            "reasons"
        ),
    )


def flag_unusual_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every branch sheet against its country's baseline."""
    return score_sheets(read_table(spark, data_dir, "branch_sheet"))
