"""Helpers for running Python functions over size-bounded Arrow batches on the executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payout_directory import storage

SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]

_ARCHIVE = "payout-directory-tasks.zip"


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors, unless it was already added or submitted as an archive."""
    package = Path(storage.__file__).parent
    if not package.is_dir() or any(
        path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    archive_uri = storage.qualify_path(
        spark, f"{storage.create_temp_folder(spark, 'library')}/{_ARCHIVE}"
    )
    storage.write_bytes(spark, archive_uri, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_uri)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library importable on the executors first."""

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks and should not hold unused Arrow buffers while idle.
        pa.default_memory_pool().release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def replace_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], list[pa.Array]],
    added_ddl: str,
) -> DataFrame:
    """Replace ``column`` with the columns in ``added_ddl``, computed by applying ``func`` to each slice of it.

    Other columns pass through unless an added column has the same name.
    """
    added_schema = StructType.fromDDL(added_ddl)
    input_df = df.drop(*(name for name in added_schema.names if name != column))
    schema = StructType([*input_df.drop(column).schema, *added_schema])

    def transform_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, column):
            yield pa.record_batch(
                [*batch.drop_columns(column).columns, *func(batch[column])],
                names=schema.names,
            )

    return map_batches(input_df, transform_batches, schema)


def slice_batches(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Split batches at row boundaries into slices that hold about ``SLICE_BYTES`` of ``column``."""
    for batch in batches:
        values = batch[column]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for start, end in equal_runs(
            np.cumsum(sizes.fill_null(0).to_numpy()) // SLICE_BYTES
        ):
            yield batch.slice(start, end - start)


def equal_runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the ``(start, end)`` bounds of each run of consecutive rows that are equal in every column."""
    length = len(columns[0])
    boundaries = (
        np.flatnonzero(
            np.any([column[1:] != column[:-1] for column in columns], axis=0)
        )
        + 1
    )
    return pairwise([0, *boundaries.tolist(), length] if length else [])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the indices of each ``[start, end)`` range into one array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw bytes of each text, which may not be valid UTF-8. Nulls become empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
