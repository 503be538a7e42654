"""Tests for the on-disk output and idempotency of table rewrite and export jobs."""

import json
from collections import Counter
from pathlib import Path

import pytest

from payout_directory.plans.reports import exports
from payout_directory.plans.sheets.consolidation import merge_branch_details
from payout_directory.plans.upkeep import orphans, rewrites
from payout_directory.sources.directory import working_copy
from payout_directory.sources.links import read_links
from tests.support import assert_rows, at, to_multiset, branch_row


@pytest.fixture
def target(spark, awkward_dir):
    return working_copy(spark, awkward_dir)


def test_link_deduplication_is_persisted_and_idempotent(target):
    deduplicated = rewrites.remove_repeated_links(target)
    assert_rows(read_links(target), to_multiset(deduplicated.drop("removed")))
    assert set(to_multiset(rewrites.remove_repeated_links(target), "removed")) == {(0,)}


def test_document_compaction_is_idempotent(target):
    columns = ("data", "branch_id", "company_id")
    compacted = to_multiset(rewrites.compact_documents(target), *columns)
    assert_rows(target.read("branch_metadata"), compacted)
    assert_rows(
        rewrites.compact_documents(target),
        [(*row, 1) for row in compacted],
        *columns,
        "copies"
    )


def test_update_payer_details_preserves_other_columns(target):
    responses = target.read("partner_response")
    updated = rewrites.update_payer_details(target, responses)
    report_columns = ("company_id", "payer_id", "code", "address", "phone_number")
    unchanged_columns = ("company_id", "payer_id", "code", "receiving_currency", "data")
    assert_rows(
        target.read("payer_metadata"),
        to_multiset(updated, *report_columns),
        *report_columns
    )
    assert_rows(
        target.read("payer_metadata"),
        to_multiset(target.base.read("payer_metadata"), *unchanged_columns),
        *unchanged_columns
    )
    assert (True,) in to_multiset(updated, "changed")
    assert (True,) not in to_multiset(
        rewrites.update_payer_details(target, responses), "changed"
    )


def test_merge_banks_remaps_foreign_keys_to_surviving_bank(target):
    survivor_by_bank_id = dict(
        to_multiset(rewrites.merge_banks(target), "bank_id", "survivor_id").keys()
    )
    assert survivor_by_bank_id
    assert_rows(
        target.read("bank"),
        [
            bank
            for bank in to_multiset(target.base.read("bank"))
            if bank[0] not in survivor_by_bank_id
        ],
    )
    for table in ("bank_branch", "bank_metadata", "mto_bank"):
        remapped_rows = (
            row.asDict()
            | {"bank_id": survivor_by_bank_id.get(row.bank_id, row.bank_id)}
            for row in target.base.read(table).collect()
        )
        assert_rows(target.read(table), [tuple(row.values()) for row in remapped_rows])
    assert rewrites.merge_banks(target).isEmpty()


def test_rerun_of_interrupted_purge_quarantines_each_orphan_once(
    directory_with, monkeypatch
):
    directory = directory_with(
        bank=[(1, "Kept", 1), (2, "Abroad", 99)],
        bank_branch=[(1, "Main", 1, "D"), (2, "Quay", 2, "D"), (3, "Lost", None, None)],
        branch_metadata=[
            ("{}", 1, 7),
            ("{}", 1, 7),
            ("{}", 2, 7),
            ("{}", 2, 7),
            (None, 9, 7),
        ],
        mto_payer=[("a", at(microseconds=1), 5, 101)],
    )
    expected = [
        ("bank", 99, "unknown_parent", 1),
        ("bank_branch", 2, "removed_parent", 1),
        ("bank_branch", None, "null_parent", 1),
        ("branch_metadata", 2, "removed_parent", 2),
        ("branch_metadata", 9, "unknown_parent", 1),
        ("mto_payer", 5, "unknown_parent", 1),
    ]
    original_replace = directory.replace
    with monkeypatch.context() as patch:
        patch.setattr(
            directory,
            "replace",
            lambda table, df: table == "bank" or original_replace(table, df),
        )
        assert_rows(orphans.remove_orphans(directory), expected)
    assert_rows(orphans.remove_orphans(directory), expected[:1])

    quarantine = directory.read("orphan_row")
    assert_rows(
        quarantine.groupBy("table_name", "parent_id", "reason").count(), expected
    )
    link = json.loads(quarantine.filter("table_name = 'mto_payer'").first().content)
    assert link == {
        "id": "a",
        "created_at": "2025-03-01T00:00:00.000001",
        "payer_id": 5,
        "mto_id": 101,
    }
    assert_rows(directory.read("bank"), [(1, "Kept", 1)])
    assert_rows(directory.read("branch_metadata"), [("{}", 1, 7)] * 2)


def test_late_and_duplicate_sheets_do_not_overwrite_newer_details(directory_with):
    batches = [
        (
            branch_row("Main", issued_at=at(days=5), address="New Road", city=None),
            ("New Road", None, "inserted"),
        ),
        (
            branch_row("MAIN", issued_at=at(days=1), address="Old Road", city="Port"),
            ("New Road", "Port", "updated"),
        ),
        (
            branch_row("main", issued_at=at(days=2), city=""),
            ("New Road", "", "updated"),
        ),
    ]
    batches.append((batches[1][0], ("New Road", "", "unchanged")))
    directory = directory_with()
    for row, expected in batches:
        merged = merge_branch_details(
            directory, directory_with(branch_sheet=[row]).read("branch_sheet")
        )
        assert_rows(
            merged,
            [(*expected, at(days=5))],
            "address",
            "city",
            "action",
            "last_issued_at",
        )


def test_second_export_replaces_first(spark, directory_with, tmp_path):
    banks = [(1, "Abc", 1), (2, "Def", 2)]
    first_source = directory_with(
        bank=banks, bank_branch=[(1, "Main", 1, "D"), (2, "Quay", 2, "D")]
    )
    second_source = directory_with(bank=banks, bank_branch=[(3, "Hill", 2, "D")])

    def read_latest_export():
        export_path = exports.get_latest_export_path(spark, str(tmp_path))
        partition_dirs = sorted(
            path.name
            for path in Path(export_path.removeprefix("file:")).glob("country=*")
        )
        return partition_dirs, sorted(
            to_multiset(spark.read.parquet(export_path), "branch_id")
        )

    with pytest.raises(FileNotFoundError):
        read_latest_export()
    exports.export_branch_directory(spark, first_source.folder, str(tmp_path))
    assert read_latest_export() == (["country=AAA", "country=BBB"], [(1,), (2,)])
    exports.export_branch_directory(spark, second_source.folder, str(tmp_path))
    assert read_latest_export() == (["country=BBB"], [(3,)])


def test_export_preserves_country_codes(spark, directory_with):
    codes = list(
        enumerate(["", None, "007", "A/B ", "Лист", "__HIVE_DEFAULT_PARTITION__"])
    )
    directory = directory_with(
        country=[(key, None, code) for key, code in codes],
        bank=[(key, "Abc", key) for key, _ in codes],
        bank_branch=[(key, "Main", key, "D") for key, _ in codes],
    )
    assert_rows(
        exports.export_branch_directory(spark, directory.folder),
        codes,
        "branch_id",
        "country_code",
    )


def test_bank_pages_are_json_lines_of_at_most_500_branches(
    spark, directory_with, tmp_path, many_partitions
):
    branches = [(key, None, 1, "D") for key in range(1201, 0, -1)] + [
        (key, "é", 2, None) for key in range(2001, 2501)
    ]
    directory = directory_with(
        bank=[(1, "Large", 1), (2, "Full", 1), (3, None, None)], bank_branch=branches
    )
    pages = exports.export_bank_pages(spark, directory.folder, str(tmp_path))
    assert_rows(
        pages,
        [(1, 1, 500), (1, 2, 500), (1, 3, 201), (2, 1, 500), (3, 1, 0)],
        "bank_id",
        "page",
        "branches",
    )
    lines = [
        line
        for path in tmp_path.glob("*/part-*")
        for line in path.read_text(encoding="utf-8").splitlines()
    ]
    assert Counter(zip(lines)) == to_multiset(pages, "document")
    assert '{"id":3,"name":null,"branches":[]}' in lines
    second_page = json.loads(pages.filter("page = 2").first().document)
    assert second_page["branches"] == [
        {"id": key, "name": None} for key in range(501, 1001)
    ]
