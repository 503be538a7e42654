"""Tests for streaming queries restarted between late, duplicate or out-of-order input files."""

import os
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from payout_directory.streaming import contacts, loads, monitoring
from payout_directory.streaming.runtime import KeyedTable, read_input_stream
from tests.support import (
    FailingDirectory,
    assert_rows,
    at,
    bank_row,
    branch_row,
    contact,
    entry,
    create_dataframe,
    lookup,
    payer_list_response,
    write_table,
)


@pytest.fixture
def deliver(spark, tmp_path, configured):
    """Return a helper that writes one input file and runs a stream from its checkpoint until the file is processed."""
    configured({"spark.sql.shuffle.partitions": "2"})
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    file_counter = count()

    def write_and_process(start_query, target, table, rows, modified=None):
        path = input_dir / f"{next(file_counter)}.parquet"
        write_table(path, table, rows)
        if modified:
            os.utime(path, (modified, modified))
        query = start_query(
            read_input_stream(spark, str(input_dir), table),
            target,
            str(tmp_path / "checkpoint"),
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    return write_and_process


def test_branch_load_deduplicates_late_arriving_files(directory_with, deliver):
    target = directory_with(
        bank=[(1, "Abc Bank", 1)], bank_branch=[(7, "Stored", 1, "D")]
    )
    first_batch = [
        branch_row("main"),
        branch_row("stored"),
        branch_row("Lost", "Unknown Bank"),
    ]
    deliver(loads.start_branch_load, target, "branch_sheet", first_batch)
    deliver(
        loads.start_branch_load,
        target,
        "branch_sheet",
        [*first_batch, branch_row("MAIN"), branch_row("Hill")],
        modified=10**9,
    )
    assert_rows(
        target.read("bank_branch"),
        [(7, "Stored"), (8, "Main"), (9, "Hill")],
        "id",
        "name",
    )
    assert_rows(target.read("branch_metadata"), [(7,), (8,), (9,)], "branch_id")
    assert_rows(
        target.read("sheet_reject"),
        [("Unknown Bank", "unknown_bank")],
        "bank_name",
        "reason",
    )


def test_partially_written_batch_completes_after_restart(directory_with, deliver):
    target = FailingDirectory(directory_with(), ["bank_metadata"])
    with pytest.raises(StreamingQueryException):
        deliver(
            loads.start_bank_load,
            target,
            "bank_sheet",
            [bank_row("def bank", company_id=1)],
        )
    deliver(
        loads.start_bank_load,
        target,
        "bank_sheet",
        [bank_row("DEF BANK", company_id=2), bank_row("abc", company_id=3)],
    )
    assert_rows(target.read("bank"), [(1, "Def Bank", 1), (2, "Abc", 1)])
    assert_rows(
        target.read("bank_metadata"), [(1, 1), (1, 2), (2, 3)], "bank_id", "company_id"
    )


def test_stale_or_failed_lookup_does_not_overwrite_status(directory_with, deliver):
    target = directory_with()
    first_batch = [
        lookup("P1", contact("NPR"), fetched_at=at(days=2)),
        lookup("P2", contact(), fetched_at=at(days=2)),
    ]
    second_batch = [
        lookup("P1", contact("EUR"), fetched_at=at(days=1)),
        lookup("P1", fetched_at=at(days=3), status=0.0),
        lookup("P1", fetched_at=at(days=3), http_status=500),
        lookup("P2", contact(method="BANK DEPOSIT"), fetched_at=at(days=2)),
    ]
    for rows in (first_batch, second_batch + first_batch):
        deliver(contacts.start_cash_pickup_status, target, "partner_response", rows)
    status = contacts.cash_pickup_status(target).read()
    assert_rows(
        status,
        [("P1", True, "NPR"), ("P2", False, None)],
        "payee_code",
        "has_cash_pickup",
        "currency",
    )


def test_entries_join_lookups_regardless_of_arrival_order(directory_with, deliver):
    target = directory_with()
    early_lookups = [
        lookup("P1", response_id=11),
        lookup("P1", response_id=12, run_id=2),
    ]
    payer_list = payer_list_response(
        entry("Kiosk", "P1"), entry(None, "P2"), entry("No Code", None), response_id=10
    )
    late_lookups = [
        lookup("P2", response_id=13, fetched_at=at(hours=1), http_status=None),
        lookup("P2", response_id=14, fetched_at=at(hours=1, microseconds=1)),
        lookup("P2", response_id=15, fetched_at=at(microseconds=-1)),
    ]
    for rows in (
        early_lookups,
        [payer_list],
        [*late_lookups, *early_lookups, payer_list],
    ):
        deliver(contacts.start_contact_pairing, target, "partner_response", rows)
    assert_rows(
        contacts.contact_pairs(target),
        [(10, 0, 11, "P1", "Kiosk", 200), (10, 1, 13, "P2", None, None)],
    )


def test_response_health_deduplicates_and_aggregates_by_event_date(
    directory_with, deliver
):
    target = directory_with()
    first_batch = [
        lookup("P1", elapsed_ms=10),
        lookup("P1", fetched_at=at(days=90), http_status=None, elapsed_ms=None),
    ]
    for rows in (
        first_batch,
        [*first_batch, lookup("P1", elapsed_ms=25, http_status=503)],
    ):
        deliver(monitoring.start_response_health, target, "partner_response", rows)
    expected = [(1, at().date(), 2, 0, 1, 17.5), (1, at(days=90).date(), 1, 1, 0, None)]
    assert_rows(monitoring.response_health(target).read(), expected)


def test_late_failure_merges_adjacent_bursts(directory_with, deliver):
    def make_failure(fetched_at, **overrides):
        return lookup("P1", fetched_at=fetched_at, **{"http_status": 500, **overrides})

    target = directory_with()
    after_gap = at(minutes=15, microseconds=1)
    first_batch = [
        make_failure(at()),
        make_failure(at(minutes=10)),
        make_failure(after_gap),
        make_failure(at(minutes=5), msb_id=2),
        lookup("P1"),
    ]
    other_bursts = [
        (1, after_gap, after_gap, 1, 1),
        (2, at(minutes=5), at(minutes=5), 1, 1),
    ]
    deliver(monitoring.start_failure_tracking, target, "partner_response", first_batch)
    assert_rows(
        monitoring.failure_bursts(target),
        [
            (1, at(), at(), 1, 1),
            (1, at(minutes=10), at(minutes=10), 1, 1),
            *other_bursts,
        ],
    )
    deliver(
        monitoring.start_failure_tracking,
        target,
        "partner_response",
        [*first_batch, make_failure(at(minutes=5), http_status=None, run_id=2)],
    )
    assert_rows(
        monitoring.failure_bursts(target),
        [(1, at(), at(minutes=10), 3, 2), *other_bursts],
    )


def test_keyed_table_upsert_is_idempotent_and_compacts_superseded_rows(
    spark, directory_with
):
    target = directory_with()
    table = KeyedTable(target, "failure_slot", ["msb_id"], compact_every=3)
    for batch_id, msb_id, failures in [(0, 1, 5), (1, 2, 6), (1, 2, 6), (2, 1, 7)]:
        batch_df = create_dataframe(
            spark,
            "msb_id slot run_id started_at ended_at failures",
            [(msb_id, 0, 0, at(), at(), failures)],
        )
        table.upsert(batch_df, batch_id)
    assert_rows(table.read(), [(1, 7), (2, 6)], "msb_id", "failures")
    assert target.read("failure_slot").count() == 2


def test_keyed_table_upsert_overwrites_rows_after_batch_id_reset(spark, directory_with):
    table = KeyedTable(directory_with(), "failure_slot", ["msb_id"])
    for batch_id, failures in [(7, 2), (0, 3)]:
        batch_df = create_dataframe(
            spark,
            "msb_id slot run_id started_at ended_at failures",
            [(1, 0, 0, at(), at(), failures)],
        )
        table.upsert(batch_df, batch_id)
    assert_rows(table.read(), [(1, 3)], "msb_id", "failures")
