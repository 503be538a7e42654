"""Idempotent append helpers shared by all loads.

Each write inserts only rows missing from its target table, and parents are written before their metadata.
Rerunning a completed load is therefore a no-op, and rerunning an interrupted load completes it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payout_directory import schemas
from payout_directory.functions.documents import (
    document_digest,
    struct_digest,
    struct_to_json,
)
from payout_directory.operators.joins import except_distinct, new_rows
from payout_directory.operators.sizing import (
    is_large_table,
    prune_by_incoming_keys,
    run_concurrently,
    repartition_small_scan,
)
from payout_directory.operators.skew import salted_join
from payout_directory.sources.directory import Directory
from payout_directory.storage import stage

# Maps each quarantine table to the column that identifies the rejected input.
_REJECT_ID_COLUMNS = {"sheet_reject": "row_id", "response_reject": "response_id"}


@dataclass(frozen=True)
class LoadResult:
    """The output of a load: inserted rows by table, and newly quarantined rejects."""

    added: dict[str, DataFrame]
    rejected: DataFrame


def quarantine_rejects(
    directory: Directory, table: str, rejects: DataFrame
) -> DataFrame:
    """Append rejects to a quarantine table, skipping those already written by an earlier run."""
    existing = prune_by_incoming_keys(
        directory.read(table), rejects, _REJECT_ID_COLUMNS[table]
    )
    return directory.append(
        table, except_distinct(schemas.conform_to_schema(rejects, table), existing)
    )


def write_and_quarantine(
    directory: Directory,
    write_tables: Callable[[], dict[str, DataFrame]],
    quarantine_table: str,
    rejects: DataFrame,
) -> LoadResult:
    """Run a load's writes and quarantine its rejects concurrently."""
    return LoadResult(
        *run_concurrently(
            directory.spark,
            write_tables,
            lambda: quarantine_rejects(directory, quarantine_table, rejects),
        )
    )


def find_new_metadata(
    candidates: DataFrame, existing: DataFrame, parent_key: str
) -> DataFrame:
    """Return the distinct candidates whose document does not yet exist for their ``parent_key`` value and company.

    Documents are compared by value, ignoring whitespace, escaping and key order. An existing document that is
    not valid JSON never matches. The candidate ``data`` column is either JSON text or a struct of strings, which
    is serialized only for new rows.
    """
    keys = [parent_key, "company_id"]
    hashed_existing = existing.withColumn("digest", document_digest("data"))
    data_type = candidates.schema["data"].dataType
    if not isinstance(data_type, StructType):
        hashed_candidates = candidates.withColumn("digest", document_digest("data"))
        return new_rows(hashed_candidates, hashed_existing, [*keys, "digest"]).drop(
            "digest"
        )
    new_metadata = new_rows(
        candidates, hashed_existing, keys, digest=struct_digest("data", data_type.names)
    )
    return new_metadata.withColumn("data", struct_to_json("data"))


def append_metadata(
    directory: Directory,
    table: str,
    candidates: DataFrame,
    parent_key: str,
    company_id: int | None = None,
) -> DataFrame:
    """Append the candidate rows missing from a metadata table and return them as written.

    If all candidates belong to one company, pass ``company_id`` to avoid parsing other companies' documents.
    """
    existing = repartition_small_scan(directory.read(table))
    if company_id is not None:
        existing = existing.filter(F.col("company_id") == company_id)
    if is_large_table(existing):
        # Key pruning also reads the candidates, so materialize them to avoid recomputing their joins.
        candidates = stage(candidates)
    return directory.append(
        table,
        find_new_metadata(
            candidates,
            prune_by_incoming_keys(existing, candidates, parent_key),
            parent_key,
        ),
    )


def with_parent_columns(
    metadata: DataFrame, parent_key: str, existing: DataFrame, added: DataFrame
) -> DataFrame:
    """Join each metadata row to its parent bank, branch or payer, adding ``stored_id`` (null for a new parent)."""
    parents = existing.withColumn("stored_id", F.col("id")).unionByName(
        added, allowMissingColumns=True
    )
    return salted_join(
        metadata,
        parents.withColumnRenamed("id", parent_key),
        [parent_key],
        by=metadata.columns,
    )
