"""The storage interface for payout directory tables and its Parquet implementation."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory import schemas, storage
from payout_directory.operators.joins import union_all
from payout_directory.operators.ordering import with_row_number
from payout_directory.operators.sizing import run_concurrently
from payout_directory.sources import batches


class Directory(Protocol):
    """Interface for a load target. Loads are append-only."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""

    def browse(self, table: str) -> DataFrame:
        """Read a table with all of its columns, including any outside the declared schema."""

    def has(self, table: str) -> bool:
        """Return whether the table exists."""

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows atomically and return them as written."""

    def append_with_ids(self, table: str, df: DataFrame) -> DataFrame:
        """Append banks, branches or payers with new ids above the current maximum and return them as written."""


class ParquetDirectory:
    """Directory tables stored as Parquet under one folder.

    ``NAME.parquet`` holds a table's original rows and is never modified; every write adds a batch folder under
    ``NAME/``. If ``base`` is given, the original rows come from that directory instead, making this a zero-copy
    working copy. Each DataFrame is a snapshot of the table at the time it was read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, base: ParquetDirectory | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.base = base

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table. A missing derived table reads as empty; any other missing table is an error."""
        schema = schemas.get_schema_ddl(table)
        paths = self._paths(table)
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        if table in schemas.DERIVED_TABLES:
            return schemas.create_empty_table(self.spark, table)
        raise FileNotFoundError(
            f"there is no table {table} in {(self.base or self).folder}"
        )

    def browse(self, table: str) -> DataFrame:
        """Read a table with all of its columns, which for Parquet are those in the declared schema."""
        return self.read(table)

    def has(self, table: str) -> bool:
        """Return whether the table has original data or a committed batch."""
        return bool(self._paths(table))

    def writes(self, table: str) -> int:
        """Return a version number that increases with every write to the table."""
        return batches.last_number(self.spark, f"{self.folder}/{table}") + (
            self.base.writes(table) if self.base else 0
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows atomically and return them as written."""
        return self._write(table, df, batches.APPEND)

    def append_with_ids(self, table: str, df: DataFrame) -> DataFrame:
        """Append banks, branches or payers with ids that continue the existing sequence."""
        # Stage the input so that row numbering does not evaluate the upstream comparison twice.
        return self.append(
            table,
            assign_sequential_ids(
                storage.stage(df), self.read(table), schemas.PARENT_COLUMN[table]
            ),
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        return self._write(table, df, batches.REPLACE)

    def fold_appends(self, table: str) -> None:
        """Compact recent appends so that the number of folders to read grows logarithmically with the write count."""
        while source_batches := batches.select_batches_to_compact(
            batches.list_active_batches(self.spark, f"{self.folder}/{table}")
        ):
            self._write(
                table,
                self.spark.read.schema(schemas.get_schema_ddl(table)).parquet(
                    *source_batches
                ),
                batches.get_compaction_kind(source_batches),
            )

    def _write(self, table: str, df: DataFrame, kind: str) -> DataFrame:
        path = batches.get_next_batch_path(self.spark, f"{self.folder}/{table}", kind)
        batches.create_batch_writer(schemas.conform_to_schema(df, table)).parquet(path)
        return self.spark.read.schema(schemas.get_schema_ddl(table)).parquet(path)

    def _paths(self, table: str) -> list[str]:
        batch_paths = batches.list_active_batches(self.spark, f"{self.folder}/{table}")
        if batch_paths and batches.is_replacement(batch_paths[0]):
            return batch_paths
        if self.base:
            return self.base._paths(table) + batch_paths
        original_path = f"{self.folder}/{table}.parquet"
        return (
            [original_path, *batch_paths]
            if storage.exists(self.spark, original_path)
            else batch_paths
        )


def assign_sequential_ids(
    new_df: DataFrame, existing_df: DataFrame, parent_column: str
) -> DataFrame:
    """Add consecutive ``id`` values, ordered by parent and name, starting after the highest existing id."""
    max_id_row, numbered_df = run_concurrently(
        new_df.sparkSession,
        existing_df.agg(F.max("id")).first,
        lambda: with_row_number(new_df, [parent_column, "name"], "id"),
    )
    return numbered_df.withColumn("id", F.col("id") + (max_id_row[0] or 0))


def count_table_rows(
    directory: Directory, tables: Iterable[str], count_column: str = "total_rows"
) -> DataFrame:
    """Return one row per ``table_name`` with its row count."""
    return union_all(
        directory.read(table).selectExpr(
            f"'{table}' AS table_name", f"count(*) AS {count_column}"
        )
        for table in tables
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read the given tables from the Parquet directory in ``data_dir``."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table from the Parquet directory in ``data_dir``."""
    return ParquetDirectory(spark, data_dir).read(table)


def working_copy(spark: SparkSession, data_dir: str) -> ParquetDirectory:
    """Create a working copy of ``data_dir`` that writes its changes to a new shared folder."""
    return ParquetDirectory(
        spark,
        storage.new_folder_path(spark, "working-copy"),
        ParquetDirectory(spark, data_dir),
    )
