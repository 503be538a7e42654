"""Shared streaming utilities: the file source, query startup, and tables that support upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from payout_directory import schemas
from payout_directory.operators.groups import last_per_key
from payout_directory.sources.directory import ParquetDirectory

COMPACT_EVERY_BATCHES = 50

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_input_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders, using the schema of the given input table."""
    reader = spark.readStream.schema(schemas.get_schema_ddl(table)).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # By default Spark ignores files over a week older than the newest one, but sheets can arrive later than that.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    These streams never drop late data, so they have no watermark and their state is unbounded. State is stored
    on disk in RocksDB rather than on the heap, unless the session already configures a state store provider.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if spark.conf.get(_STATE_STORE_SETTING, None):
        return writer.start()
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, used as the sink of a streaming aggregation.

    Each micro-batch appends only its changed rows and reads return the latest row per key, so it is safe to replay
    a batch or restart the stream from scratch. Periodic compaction removes superseded rows.
    """

    directory: ParquetDirectory
    name: str
    keys: Sequence[str]
    compact_every: int = COMPACT_EVERY_BATCHES

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert ``changes`` by key, compacting the table every ``compact_every`` batches."""
        # Batch IDs restart at 0 with a new checkpoint, so version rows by the table's write count instead.
        self.directory.append(
            self.name,
            changes.withColumn("batch_id", F.lit(self.directory.writes(self.name))),
        )
        if (batch_id + 1) % self.compact_every == 0:
            self.directory.replace(self.name, self._latest())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest().drop("batch_id")

    def follow(self, aggregated_df: DataFrame, checkpoint: str) -> StreamingQuery:
        """Start a query that upserts the results of a streaming aggregation into this table."""
        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            self.upsert
        )
        return start(aggregated_df.sparkSession, writer, checkpoint)

    def _latest(self) -> DataFrame:
        return last_per_key(self.directory.read(self.name), self.keys, ["batch_id"])
