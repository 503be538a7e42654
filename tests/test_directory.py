"""Tests for Parquet- and database-backed directories, and the shared staging folder used by jobs."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from payout_directory import storage
from payout_directory.operators.sizing import run_concurrently
from payout_directory.plans.loading import banks, expected_sql, refresh
from payout_directory.sources import batches
from payout_directory.sources.directory import ParquetDirectory, working_copy
from tests.support import assert_matches_sql, assert_rows, to_multiset, create_dataframe

ABC = (1, "Abc Bank", 1)


def test_working_copy_does_not_modify_base(spark, directory_with):
    base = directory_with(bank=[ABC])
    original_files = sorted(Path(base.folder).rglob("*"))
    copy = working_copy(spark, base.folder)
    snapshot_df = copy.read("bank")
    copy.append(
        "bank", create_dataframe(spark, "country_id name id", [(2, "Def Bank", 5)])
    )
    assert_rows(copy.read("bank"), [ABC, (5, "Def Bank", 2)])
    assert_rows(snapshot_df, [ABC])
    assert sorted(Path(base.folder).rglob("*")) == original_files


def test_replace_supersedes_all_existing_rows(spark, directory_with):
    directory = directory_with(bank=[ABC])
    directory.append_with_ids(
        "bank", create_dataframe(spark, "name country_id", [("Def Bank", 2)])
    )
    directory.replace("bank", directory.read("bank").filter("id > 1"))
    directory.append_with_ids(
        "bank", create_dataframe(spark, "name country_id", [("Ghi Bank", 2)])
    )
    assert_rows(
        ParquetDirectory(spark, directory.folder).read("bank"),
        [(2, "Def Bank", 2), (3, "Ghi Bank", 2)],
    )


def test_failed_append_commits_no_rows(spark, directory_with):
    directory = directory_with(bank=[ABC])
    df = spark.range(2, 10, numPartitions=4).selectExpr(
        "id", "'Bank' AS name", "1 DIV (9 - id) AS country_id"
    )
    with pytest.raises(PySparkException):
        directory.append("bank", df)
    assert_rows(directory.read("bank"), [ABC])
    directory.append("bank", df.filter("id = 8"))
    assert_rows(directory.read("bank"), [ABC, (8, "Bank", 1)])


def test_concurrent_appends_are_both_committed(spark, directory_with, monkeypatch):
    directory = directory_with()
    monkeypatch.setattr(batches, "last_number", lambda spark, folder: 0)
    dfs = [
        create_dataframe(spark, "id name country_id", [(bank_id, "Bank", 1)])
        for bank_id in (1, 2)
    ]
    run_concurrently(
        spark,
        lambda: directory.append("bank", dfs[0]),
        lambda: directory.append("bank", dfs[1]),
    )
    assert_rows(directory.read("bank"), [(1,), (2,)], "id")


def test_compacts_appends_without_rewriting_base_file(
    spark, directory_with, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_FOLD", 2)
    directory = directory_with(bank=[ABC])
    for bank_id in range(2, 7):
        directory.append(
            "bank",
            create_dataframe(spark, "id name country_id", [(bank_id, "Bank", 1)]),
        )
        directory.fold_appends("bank")
    assert_rows(directory.read("bank"), zip(range(1, 7)), "id")
    assert len(batches.list_active_batches(spark, f"{directory.folder}/bank")) == 2
    assert any(
        file.endswith("/bank.parquet") for file in directory.read("bank").inputFiles()
    )


def test_only_derived_tables_may_be_missing(spark, tmp_path):
    directory = ParquetDirectory(spark, tmp_path)
    assert directory.read("sheet_reject").isEmpty()
    with pytest.raises(FileNotFoundError, match="no table bank"):
        directory.read("bank")


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.new_folder_path(configured_spark, "stage").startswith(
        "hdfs:///shared/payout-directory/stage-"
    )


def test_scratch_scope_deletes_only_files_staged_within_it(spark):
    def create_staged_file():
        return Path(storage.stage(spark.range(3)).inputFiles()[0].removeprefix("file:"))

    unscoped_file = create_staged_file()
    with storage.scratch_scope(spark):
        scoped_files = [
            create_staged_file(),
            *run_concurrently(spark, create_staged_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists()
    assert not any(file.exists() for file in scoped_files)


def test_database_load_preserves_existing_banks_and_assigns_new_ids(spark, data_dir):
    result_df = banks.load_banks_to_database(spark, data_dir)
    assert_matches_sql(result_df.drop("id"), expected_sql.BANKS_AFTER_LOAD, data_dir)
    existing_ids, new_ids = (
        to_multiset(result_df.filter(f"is_new = {is_new}"), "id")
        for is_new in (False, True)
    )
    assert max(existing_ids) < min(new_ids)
    assert set(new_ids.values()) == {1}
