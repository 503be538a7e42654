"""Utilities for listing paths and staging intermediate results on the cluster's shared file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="payout-directory-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/payout-directory/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder under the shared folder. It is deleted when the Spark application exits."""
    folder = new_folder_path(spark, prefix)
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete temporary folders created inside the block when it exits. Intended for long-running applications."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for fs, path in (
            _get_filesystem_and_path(spark, folder) for folder in created_folders
        ):
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and return a DataFrame that reads it back.

    Unlike a cache, the staged copy survives executor loss, so non-deterministic values are never recomputed.
    Downstream steps also benefit from column pruning and accurate size statistics for query planning.
    """
    spark = df.sparkSession
    folder = create_temp_folder(spark, "stage")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, for readers that do not know Spark's default file system."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file. Fails if the file already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.create(path, False)) as file:
        file.write(content)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.open(path)) as file:
        return bytes(file.readAllBytes())


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
