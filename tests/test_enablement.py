"""Tests for linking banks and payers to client companies."""

import uuid
from datetime import datetime

import pytest

from payout_directory.plans.loading import enablement, expected_sql
from payout_directory.sources.directory import working_copy
from payout_directory.sources.links import read_links
from tests.support import START, assert_matches_sql, assert_rows, to_multiset, sql_rows


def assert_single_new_batch(links, started_at):
    ids = [link_id for (link_id,) in to_multiset(links, "id").elements()]
    assert len(set(ids)) == len(ids)
    assert all(str(uuid.UUID(link_id, version=4)) == link_id for link_id in ids)
    [(created_at,)] = to_multiset(links, "created_at")
    assert started_at <= created_at <= datetime.now()


@pytest.mark.parametrize(
    ("job", "sql", "columns"),
    [
        (
            enablement.enable_banks,
            expected_sql.LINKABLE_BANKS,
            ("bank_id", "company_id"),
        ),
        (
            enablement.enable_payers,
            expected_sql.LINKABLE_PAYERS,
            ("payer_id", "mto_id"),
        ),
    ],
    ids=["banks", "payers"],
)
def test_enable_links_entities_in_all_countries(spark, data_dir, job, sql, columns):
    started_at = datetime.now()
    links = job(spark, data_dir)
    assert_rows(
        links, [(entity_id, 101) for _, entity_id in sql_rows(sql, data_dir)], *columns
    )
    assert_single_new_batch(links, started_at)


def test_enable_accepts_string_ids_and_duplicates_links_on_rerun(directory_with):
    target = directory_with(
        bank=[(1, "Abc", 1), (2, "Def", 2), (3, "Ghi", None), (4, "Jkl", 77)]
    )
    first = enablement.enable(target, "bank", ["1", "77"], "150")
    second = enablement.enable(target, "bank", "1", 150)
    assert_rows(target.read("mto_bank"), [(1, 150)] * 2, "bank_id", "company_id")
    assert_rows(target.read("mto_bank"), to_multiset(first) + to_multiset(second))


def test_existing_links_can_be_skipped(directory_with):
    target = directory_with(
        bank=[(1, "Abc", 1), (2, "Def", 1)],
        mto_bank=[("a", START, 1, 150), ("b", START, 2, 151)],
    )
    assert_rows(
        enablement.enable(target, "bank", [1], 150, skip_existing=True),
        [(2, 150)],
        "bank_id",
        "company_id",
    )


def test_payer_is_linked_once_per_metadata_row(directory_with):
    metadata = [{"payer_id": payer_id} for payer_id in (2, 3, 3, 4, None)]
    target = directory_with(
        payer=[(1, "None", 1), (2, "One", 1), (3, "Two", 1), (4, "Abroad", 2)],
        payer_metadata=metadata,
    )
    assert_rows(
        enablement.enable(target, "payer", [1], 150),
        [(2, 150), (3, 150), (3, 150)],
        "payer_id",
        "mto_id",
    )


@pytest.mark.parametrize(
    "arguments", [("branch", [1], 150), ("bank", ["one"], 150), ("payer", [1], "1.5")]
)
def test_enable_rejects_invalid_arguments(directory_with, arguments):
    with pytest.raises(ValueError, match="cannot enable|whole number"):
        enablement.enable(directory_with(), *arguments)


def test_backfill_adds_missing_links(spark, data_dir):
    started_at = datetime.now()
    added = enablement.backfill_links(spark, data_dir)
    assert_matches_sql(
        added.drop("id", "created_at"), expected_sql.MISSING_LINKS, data_dir
    )
    assert_single_new_batch(added, started_at)


def test_backfill_preserves_existing_links_and_is_idempotent(spark, awkward_dir):
    target = working_copy(spark, awkward_dir)
    added = enablement.top_up(target)
    assert enablement.top_up(target).isEmpty()
    assert_rows(
        read_links(target), to_multiset(read_links(target.base)) + to_multiset(added)
    )
