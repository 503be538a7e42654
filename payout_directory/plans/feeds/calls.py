"""Response validation and latency metrics for partner API calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.operators.sizing import repartition_small_scan
from payout_directory.sources.directory import read_table
from payout_directory.sources.responses import IS_LIST, parse_responses, with_run_failed
from payout_directory.storage import stage

PERCENTILES = (50, 95, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

_CALL_KIND_EXPR = f"IF({IS_LIST}, 'list', 'lookup') AS kind"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response's kind and verdict, and whether an invalid response blocks its run from loading."""
    parsed = parse_responses(repartition_small_scan(responses))
    classified = stage(
        parsed.selectExpr(
            "response_id", "run_id", _CALL_KIND_EXPR, "verdict"
        ).distinct()
    )
    return with_run_failed(classified, classified)


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed response and flag the runs that must not be loaded."""
    return classify_responses(read_table(spark, data_dir, "partner_response"))


def compute_response_time_percentiles(responses: DataFrame) -> DataFrame:
    """Return the number of timed calls and approximate latency percentiles per partner and call kind."""
    timed = responses.filter("elapsed_ms IS NOT NULL")
    calls = timed.selectExpr(
        "response_id", "msb_id", _CALL_KIND_EXPR, "elapsed_ms"
    ).distinct()
    estimates = F.percentile_approx(
        "elapsed_ms", [percent / 100 for percent in PERCENTILES], PERCENTILE_ACCURACY
    )
    summary = calls.groupBy("msb_id", "kind").agg(
        F.count("*").alias("calls"), estimates.alias("estimates")
    )
    percentile_cols = (
        f"estimates[{index}] AS p{percent}_ms"
        for index, percent in enumerate(PERCENTILES)
    )
    return summary.selectExpr("msb_id", "kind", "calls", *percentile_cols)


def approx_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail response times for tuning timeouts."""
    return compute_response_time_percentiles(
        read_table(spark, data_dir, "partner_response")
    )
