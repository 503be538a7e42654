"""Quarantine orphan rows whose foreign key chain does not resolve to a country."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.operators.joins import union_all
from payout_directory.operators.sizing import run_concurrently
from payout_directory.operators.skew import salted_join
from payout_directory.schemas import FOREIGN_KEYS
from payout_directory.sources.directory import ParquetDirectory, working_copy
from payout_directory.storage import stage

# Tables grouped by their foreign key depth below ``country``.
_TABLES_BY_DEPENDENCY_LEVEL = (
    ("bank", "payer"),
    ("bank_metadata", "bank_branch", "mto_bank", "payer_metadata", "mto_payer"),
    ("branch_metadata",),
)
_ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_ORPHAN_REASON_EXPR = """CASE WHEN parent_id IS NULL THEN 'null_parent' WHEN is_removed IS NULL THEN 'unknown_parent'
    WHEN is_removed THEN 'removed_parent' END"""


def remove_orphans(target: ParquetDirectory) -> DataFrame:
    """Move orphans to ``orphan_row`` as full JSON records and return counts per table, parent id and reason.

    The quarantine table is written first and parent tables last, so a rerun after a failure finds the remaining
    orphans with the same reasons and appends only those that are not already quarantined.
    """
    table_dfs = {table: target.read(table) for table in ("country", *FOREIGN_KEYS)}
    invalid_parents_by_table: dict[str, DataFrame] = {}

    def with_orphan_reason(table: str) -> DataFrame:
        if table not in FOREIGN_KEYS:
            return table_dfs[table].withColumn("reason", F.lit(None))
        child_df = table_dfs[table].withColumn(
            "parent_id", F.col(FOREIGN_KEYS[table][0])
        )
        return salted_join(
            child_df,
            invalid_parents_by_table[table].drop("removed_rows"),
            ["parent_id"],
            by=table_dfs[table].columns,
            how="left",
        )

    def find_invalid_parents(table: str) -> None:
        foreign_key, parent_table = FOREIGN_KEYS[table]
        child_counts_df = (
            table_dfs[table].groupBy(F.col(foreign_key).alias("parent_id")).count()
        )
        parent_status_df = with_orphan_reason(parent_table).selectExpr(
            "id AS parent_id", "reason IS NOT NULL AS is_removed"
        )
        reasons_df = child_counts_df.join(
            parent_status_df, "parent_id", "left"
        ).selectExpr(
            f"'{table}' AS table_name",
            "parent_id",
            f"{_ORPHAN_REASON_EXPR} AS reason",
            "count AS removed_rows",
        )
        invalid_parents_by_table[table] = stage(reasons_df.filter("reason IS NOT NULL"))

    def get_orphan_rows(table: str) -> DataFrame:
        row_json = F.to_json(
            F.struct(*table_dfs[table].columns), _ROW_JSON_OPTIONS
        ).alias("content")
        return (
            with_orphan_reason(table)
            .filter("reason IS NOT NULL")
            .select("table_name", "parent_id", "reason", row_json)
        )

    def rewrite_without_orphans(table: str) -> None:
        target.replace(table, with_orphan_reason(table).filter("reason IS NULL"))

    for level_tables in _TABLES_BY_DEPENDENCY_LEVEL:
        run_concurrently(
            target.spark,
            *(partial(find_invalid_parents, table) for table in level_tables),
        )
    target.append(
        "orphan_row",
        union_all(map(get_orphan_rows, FOREIGN_KEYS)).exceptAll(
            target.read("orphan_row")
        ),
    )
    for level_tables in reversed(_TABLES_BY_DEPENDENCY_LEVEL):
        run_concurrently(
            target.spark,
            *(partial(rewrite_without_orphans, table) for table in level_tables),
        )
    return union_all(invalid_parents_by_table.values())


def purge_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with a null, unknown or removed parent in a working copy and return the orphan counts."""
    return remove_orphans(working_copy(spark, data_dir))
