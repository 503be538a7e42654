"""Streaming queries over incoming payer lists and contact lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payout_directory.operators.groups import last_per_key
from payout_directory.sources.directory import ParquetDirectory
from payout_directory.sources.responses import (
    IS_LOOKUP,
    deduplicate_responses,
    list_entries,
    successful_lookups,
)
from payout_directory.streaming.runtime import KeyedTable, start

# A lookup matches a payer list from the same run if it is made within this interval after the list.
LOOKUP_WINDOW = "1 HOUR"
# Salt buckets that spread the lookups of one run and payee across state partitions. The entry is replicated to each.
LOOKUP_SALT_BUCKETS = 4

_PAIR_TABLE = "payer_contact_pair"
_PAIR_SCHEMA = "list_id BIGINT, position INT, lookup_id BIGINT, payee_code STRING, payee_name STRING, http_status INT"


def cash_pickup_status(target: ParquetDirectory) -> KeyedTable:
    """Return the table of current cash pickup availability per partner, country and payee."""
    return KeyedTable(
        target, "cash_pickup_status", ["msb_id", "country_code", "payee_code"]
    )


def start_cash_pickup_status(
    responses: DataFrame, target: ParquetDirectory, checkpoint: str
) -> StreamingQuery:
    """Upsert each payee's status from its latest successful lookup, regardless of arrival order."""
    table = cash_pickup_status(target)
    statuses = successful_lookups(responses).selectExpr(
        *table.keys,
        "response_id",
        "fetched_at",
        "cash_position IS NOT NULL AS has_cash_pickup",
        "cash_currency AS currency",
    )
    return table.follow(
        last_per_key(statuses, table.keys, ["fetched_at", "response_id"]), checkpoint
    )


def join_entries_to_lookups(responses: DataFrame) -> DataFrame:
    """Join list entries to lookups of the same run and payee within ``LOOKUP_WINDOW``. Either may arrive first."""
    entries = list_entries(responses).selectExpr(
        "run_id",
        "payee_code",
        "response_id AS list_id",
        "position",
        "payee_name",
        "fetched_at AS listed_at",
    )
    lookups = deduplicate_responses(
        responses.filter(IS_LOOKUP).drop("body")
    ).selectExpr(
        "run_id", "payee_code", "response_id AS lookup_id", "fetched_at", "http_status"
    )
    salted_lookups = lookups.withColumn(
        "salt", F.pmod(F.hash("lookup_id"), F.lit(LOOKUP_SALT_BUCKETS))
    )
    return (
        entries.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SALT_BUCKETS - 1)))
        )
        .join(salted_lookups, ["run_id", "payee_code", "salt"])
        .filter(
            f"fetched_at BETWEEN listed_at AND listed_at + INTERVAL {LOOKUP_WINDOW}"
        )
        .select(
            "list_id",
            "position",
            "lookup_id",
            "payee_code",
            "payee_name",
            "http_status",
        )
    )


def start_contact_pairing(
    responses: DataFrame, target: ParquetDirectory, checkpoint: str
) -> StreamingQuery:
    """Append each matching entry and lookup to the pair table as soon as both have arrived."""
    pairs = join_entries_to_lookups(responses)
    writer = pairs.writeStream.format("parquet").option(
        "path", f"{target.folder}/{_PAIR_TABLE}"
    )
    return start(responses.sparkSession, writer, checkpoint)


def contact_pairs(target: ParquetDirectory) -> DataFrame:
    """Read the pairs that ``start_contact_pairing`` has written so far."""
    return target.spark.read.schema(_PAIR_SCHEMA).parquet(
        f"{target.folder}/{_PAIR_TABLE}"
    )
