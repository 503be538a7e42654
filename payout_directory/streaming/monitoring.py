"""Daily health metrics and outage detection for the partner service, computed from its response stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payout_directory.operators.joins import join_on
from payout_directory.sources.directory import ParquetDirectory
from payout_directory.sources.responses import deduplicate_responses
from payout_directory.streaming.runtime import KeyedTable

# Maximum gap between a partner's consecutive failures for them to count as the same outage.
BURST_GAP_MINUTES = 5


def response_health(target: ParquetDirectory) -> KeyedTable:
    """Return the table of calls, timeouts, errors and mean response time per partner and day."""
    return KeyedTable(target, "response_health", ["msb_id", "day"])


def start_response_health(
    responses: DataFrame, target: ParquetDirectory, checkpoint: str
) -> StreamingQuery:
    """Maintain the daily metrics. Responses are deduplicated and grouped by event date, however late they arrive."""
    calls = responses.selectExpr(
        "response_id", "msb_id", "DATE(fetched_at) AS day", "http_status", "elapsed_ms"
    )
    daily_metrics = (
        deduplicate_responses(calls)
        .groupBy("msb_id", "day")
        .agg(
            F.count("*").alias("calls"),
            F.expr("count_if(http_status IS NULL) AS timeouts"),
            F.expr("count_if(http_status != 200) AS http_errors"),
            F.avg("elapsed_ms").alias("mean_elapsed_ms"),
        )
    )
    return response_health(target).follow(daily_metrics, checkpoint)


def start_failure_tracking(
    responses: DataFrame, target: ParquetDirectory, checkpoint: str
) -> StreamingQuery:
    """Aggregate failed calls by partner, run and time slot; ``failure_bursts`` derives outages from the result.

    A slot is as long as the outage gap threshold, so it never spans two outages. A late-arriving failure updates
    only its own slot, even if it merges two outages, so previously written rows never need to be retracted.
    """
    failures = responses.filter("NOT http_status <=> 200").select(
        "response_id", "msb_id", "run_id", "fetched_at"
    )
    epoch_minute = "unix_date(DATE(fetched_at)) * 1440L + hour(fetched_at) * 60 + minute(fetched_at)"
    slot = F.expr(f"floor(({epoch_minute}) / {BURST_GAP_MINUTES}) AS slot")
    slots = (
        deduplicate_responses(failures)
        .groupBy("msb_id", slot, "run_id")
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("failures"),
        )
    )
    return _failure_slot_table(target).follow(slots, checkpoint)


def failure_bursts(target: ParquetDirectory) -> DataFrame:
    """Sessionize failures into outages, each with its failure count and the number of runs to retry.

    The window function processes one row per slot, regardless of how many calls failed in it.
    """
    slots = _failure_slot_table(target).read()
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    partner_window = Window.partitionBy("msb_id").orderBy("slot")
    is_burst_start = f"INT((started_at <= last_end + INTERVAL {BURST_GAP_MINUTES} MINUTES) IS NOT TRUE)"
    bursts = (
        slots.groupBy("msb_id", "slot")
        .agg(*time_bounds)
        .withColumn("last_end", F.lag("ended_at").over(partner_window))
        .select(
            "msb_id",
            "slot",
            F.sum(F.expr(is_burst_start)).over(partner_window).alias("burst"),
        )
    )
    return (
        join_on(slots, bursts, ["msb_id", "slot"])
        .groupBy("msb_id", "burst")
        .agg(
            *time_bounds,
            F.sum("failures").alias("failures"),
            F.count_distinct("run_id").alias("runs"),
        )
        .drop("burst")
    )


def _failure_slot_table(target: ParquetDirectory) -> KeyedTable:
    return KeyedTable(target, "failure_slot", ["msb_id", "slot", "run_id"])
