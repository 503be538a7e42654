"""Tests for load rules on hand-written rows, idempotency and recovery from interrupted loads."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from payout_directory.operators import sizing
from payout_directory.plans.loading import (
    appending,
    delivery,
    expected_sql,
    refresh,
    steps,
)
from payout_directory.plans.loading.banks import run_bank_load
from payout_directory.plans.loading.branches import run_branch_load
from payout_directory.plans.loading.countries import country_by_id
from payout_directory.plans.loading.payers import run_payer_load
from payout_directory.plans.upkeep.findings import count_orphans
from payout_directory.sources.directory import working_copy
from payout_directory.sources.sheet_files import read_sheet_folder
from tests.support import (
    FailingDirectory,
    assert_rows,
    at,
    to_multiset,
    bank_row,
    branch_row,
    contact,
    entry,
    create_dataframe,
    lookup,
    payer_list_response,
    response,
    run_sql,
)

ABC = (1, "Abc Bank", 1)
USD_CONTACT = '{"DeliveryMethod":"CASH PICKUP","ReceipientCurrencyISOCode":"USD"}'


def bank_document(name, code, country="AAA"):
    return (
        f'{{"BankName":"{name}","BankCode":"{code}","PayeeCode":"TRG","SubPayeeAgencyName":"Agency Name",'
        f'"pocID":"","DestinationCountryISOCode":"{country}"}}'
    )


def test_bank_load_adds_one_document_per_code_and_matches_existing_names_exactly(
    directory_with,
):
    sheet = [
        bank_row("abc bank", "01"),
        bank_row("ABC bank", "02"),
        bank_row("ABC bank", "02"),
        bank_row(None, None),
    ]
    target = directory_with(bank=[(9, "ABC BANK", 1)], bank_sheet=sheet)
    run_bank_load(target.read("bank_sheet"), target)
    assert_rows(
        target.read("bank"), [(9, "ABC BANK", 1), (10, None, 1), (11, "Abc Bank", 1)]
    )
    documents = [(bank_document("nan", "nan"), 10, 1)] + [
        (bank_document("Abc Bank", code), 11, 1) for code in ("01", "02")
    ]
    assert_rows(target.read("bank_metadata"), documents)


def test_loads_sheets_keyed_by_country_code_and_rejects_unknown_codes(
    spark, directory_with
):
    target = directory_with()
    sheet = pd.DataFrame({"name": ["crédit"], "bank_code": ["0101"], "company_id": [3]})
    result = run_bank_load({"BBB": sheet, "ZZZ": sheet}, target)
    assert_rows(
        result.added["bank_metadata"], [(bank_document("Crédit", "0101", "BBB"), 1, 3)]
    )
    assert_rows(
        result.rejected.drop("row_id"),
        [("bank_sheet", "ZZZ", "crédit", "unknown_country")],
    )

    branches = create_dataframe(spark, "name bank_name", [("main", "CRÉDIT")])
    result = run_branch_load({"AAA": branches, "BBB": branches}, target)
    assert_rows(result.added["bank_branch"], [(1, "Main", 1, "D")])
    assert_rows(
        result.rejected.drop("row_id"),
        [("branch_sheet", "AAA", "CRÉDIT", "unknown_bank")],
    )


@pytest.mark.parametrize("as_files", [False, True])
def test_rejected_rows_without_source_ids_are_reported_once(
    spark, directory_with, tmp_path, as_files
):
    target = directory_with()

    def count_new_rejects(names):
        sheet = pd.DataFrame({"name": names, "bank_name": "Unknown Bank"})
        partition_dir = tmp_path / str(len(names)) / "country_code=AAA"
        partition_dir.mkdir(parents=True, exist_ok=True)
        sheet.to_csv(partition_dir / "sheet.csv", index=False)
        sheets = (
            read_sheet_folder(spark, str(partition_dir.parent))
            if as_files
            else {"AAA": sheet}
        )
        return run_branch_load(sheets, target, metadata=False).rejected.count()

    first = [f"Branch {number}" for number in range(100)]
    second = ["Main", "Quay"] * 25
    assert [count_new_rejects(names) for names in (first, second, second[::-1])] == [
        100,
        50,
        0,
    ]


def test_delivery_loads_latest_day_without_parsing_unaffected_metadata(
    directory_with, monkeypatch
):
    target = directory_with(
        bank=[ABC],
        bank_branch=[(1, "Main", 1, "D"), (2, "Untouched", 1, "D")],
        branch_metadata=[("untouched", 2, 7)],
        bank_sheet=[bank_row("old bank"), bank_row("new bank", issued_at=at(days=3))],
        branch_sheet=[
            branch_row("yesterday", issued_at=at(hours=23)),
            branch_row("main", issued_at=at(days=1)),
            branch_row("quay", "New Bank", issued_at=at(days=1)),
            branch_row("abroad", country_code="ZZZ", issued_at=at(days=1, hours=9)),
        ],
    )
    digest = appending.document_digest
    fail_if_parsed = F.when(F.col("data") == "untouched", F.raise_error("parsed"))
    monkeypatch.setattr(
        appending,
        "document_digest",
        lambda column: fail_if_parsed.otherwise(digest(column)),
    )
    monkeypatch.setattr(sizing, "LARGE_TABLE_BYTES", 0)
    existing = target.read("bank"), target.read("bank_branch")
    sheets = [
        delivery.filter_latest_day(target.read(table))
        for table in ("bank_sheet", "branch_sheet")
    ]

    result = delivery.run_delivery(*sheets, target)
    expected = [
        ("bank", 1, "New Bank", None, None, None, None, None),
        (
            "bank_metadata",
            1,
            "New Bank",
            None,
            None,
            None,
            1,
            bank_document("New Bank", "01"),
        ),
        ("bank_branch", 1, "New Bank", None, "Quay", None, None, None),
        (
            "branch_metadata",
            1,
            "New Bank",
            None,
            "Quay",
            None,
            7,
            '{"BranchName":"Quay"}',
        ),
        ("branch_metadata", 1, "Abc Bank", 1, "Main", 1, 7, '{"BranchName":"Main"}'),
    ]
    assert_rows(delivery.build_delivery_report(result.added, *existing), expected)
    assert_rows(result.rejected, [("ZZZ", "unknown_country")], "country_code", "reason")
    assert all(
        df.isEmpty() for df in delivery.run_delivery(*sheets, target).added.values()
    )


def test_country_by_id_accepts_string_ids_and_returns_canonical_id(
    spark, directory_with
):
    countries = [
        (3, "Aland", "AAA"),
        (8, "Old Aland", "AAA"),
        (9, None, None),
        (10, "B", "aaa"),
    ]
    folder = directory_with(country=countries).folder
    actual = country_by_id(spark, folder, ["008", "8", 9, "10", "999"])
    assert_rows(
        actual,
        [(8, "Old Aland", "AAA", 3), (9, None, None, None), (10, "B", "aaa", 10)],
    )
    with pytest.raises(ValueError, match="whole number"):
        country_by_id(spark, folder, ["8.0"])


def test_branch_is_added_to_every_matching_bank(directory_with):
    target = directory_with(
        bank=[ABC, (2, "Abc Bank", 1), (3, "Abc Bank", 2)],
        bank_branch=[(5, "Main", 1, "C")],
        branch_sheet=[branch_row("main"), branch_row("main", "Unknown Bank")],
    )
    added = run_branch_load(target.read("branch_sheet"), target).added
    assert_rows(added["bank_branch"], [(6, "Main", 1, "D"), (7, "Main", 2, "D")])
    assert_rows(
        added["branch_metadata"],
        [('{"BranchName":"Main"}', branch, 7) for branch in (5, 6, 7)],
    )


def test_branch_metadata_distinguishes_missing_columns_from_empty_cells_and_skips_null_names(
    directory_with,
):
    sheet = [
        branch_row("Main"),
        branch_row("Main", city=None),
        branch_row("Main", city=""),
        branch_row(None, city="Port"),
    ]
    target = directory_with(bank=[ABC], branch_sheet=sheet)
    added = run_branch_load(target.read("branch_sheet"), target).added
    assert_rows(
        added["bank_branch"], [(1, "Main", 1, "D"), (2, "Not Available", 1, "D")]
    )
    documents = [
        '{"BranchName":"Main"}',
        '{"BranchName":"Main","City":"Not Available"}',
        '{"BranchName":"Main","City":""}',
    ]
    assert_rows(added["branch_metadata"], [(document, 1, 7) for document in documents])


def test_branch_load_deduplicates_rows_and_reports_each_rejected_row_id(
    directory_with, many_partitions
):
    accepted = [
        branch_row(name, bank, **cells)
        for name in ("main", "MAIN", None)
        for bank in ("Abc Bank", "Abc Bank", "ABC BANK", None)
        for cells in ({}, {"city": None})
    ]
    unmatched = [branch_row("main", "No Bank") for _ in range(3)] + [
        branch_row(None, None, "ZZZ") for _ in range(60)
    ]
    target = directory_with(
        bank=[ABC, (2, None, 1)], branch_sheet=(accepted + unmatched) * 2
    )
    result = run_branch_load(target.read("branch_sheet"), target)
    new_branches = [
        (1, "Main", 1),
        (2, "Not Available", 1),
        (3, "Main", 2),
        (4, "Not Available", 2),
    ]
    assert_rows(result.added["bank_branch"], new_branches, "id", "name", "bank_id")
    documents = [
        '{"BranchName":"Main"}',
        '{"BranchName":"Main","City":"Not Available"}',
    ]
    assert_rows(
        result.added["branch_metadata"],
        [(document, branch, 7) for document in documents for branch in (1, 3)],
    )
    assert_rows(result.rejected, [(row["row_id"],) for row in unmatched], "row_id")


def test_existing_documents_match_regardless_of_formatting_unless_malformed(
    directory_with,
):
    # The last document is synthetic and intentionally malformed.
    existing = [
        ('{"City": "S\\u00e3o", "BranchName": "Main"}', 1, 7),
        ('{"BranchName":"Main","City":"Port"}', 1, 8),
        ('{"BranchName":"Main","City":"Hill"} x', 1, 7),
    ]
    sheet = [branch_row("Main", city=city) for city in ("São", "Port", "Hill")]
    target = directory_with(
        bank=[ABC],
        bank_branch=[(1, "Main", 1, "D")],
        branch_metadata=existing,
        branch_sheet=sheet,
    )
    added = run_branch_load(target.read("branch_sheet"), target).added[
        "branch_metadata"
    ]
    assert_rows(
        added,
        [
            (f'{{"BranchName":"Main","City":"{city}"}}', 1, 7)
            for city in ("Port", "Hill")
        ],
    )


def test_payer_load_matches_case_insensitively_and_uses_first_cash_pickup_contact(
    directory_with,
):
    responses = [
        payer_list_response(
            *(
                entry(name, name)
                for name in ("kiosk", "declined", "lower", "empty", "unasked")
            )
        ),
        lookup("kiosk", contact("EUR")),
        lookup("kiosk", contact("NPR", "BANK DEPOSIT"), contact("USD"), contact("EUR")),
        lookup("declined", contact(), status="0"),
        lookup("lower", contact(method="cash pickup")),
        lookup("empty"),
    ]
    target = directory_with(payer=[(1, "KIOSK", 1)], partner_response=responses)
    added = run_payer_load(target.read("partner_response"), target).added
    assert_rows(
        added["payer"],
        [(2, "Declined", 1), (3, "Empty", 1), (4, "Lower", 1), (5, "Unasked", 1)],
    )
    assert_rows(
        added["payer_metadata"], [(1, 1, "kiosk", "1 Road", "555", "USD", USD_CONTACT)]
    )


def test_phone_change_does_not_add_payer_metadata(directory_with):
    target = directory_with(
        payer=[(1, "Kiosk", 1)],
        payer_metadata=[(1, 1, "P1", "Old Road", "000", "USD", USD_CONTACT)],
        partner_response=[
            payer_list_response(entry("Kiosk", "P1")),
            lookup("P1", contact()),
        ],
    )
    assert (
        run_payer_load(target.read("partner_response"), target)
        .added["payer_metadata"]
        .isEmpty()
    )


def test_invalid_response_rejects_entire_run(directory_with):
    # The invalid response bodies are synthetic test data.
    errors = {
        1: {"body": "{}", "http_status": 500},
        2: {"body": '{"StatusCode": 0'},
        3: {"body": '{"statuscode": 0}'},
    }
    responses = [
        payer_list_response(entry(f"Run {run}", "P1"), run_id=run)
        for run in (1, 2, 3, 4)
    ]
    responses += [
        response(payee_code="P9", run_id=run, **error) for run, error in errors.items()
    ]
    responses.append(
        payer_list_response(entry("Abroad", "P1"), run_id=5, country_code="ZZZ")
    )
    target = directory_with(partner_response=responses)
    result = run_payer_load(target.read("partner_response"), target)
    assert_rows(target.read("payer"), [(1, "Run 4", 1)])
    reasons = [
        (1, "http_error"),
        (2, "not_json"),
        (3, "missing_key"),
        (5, "unknown_country"),
    ]
    assert_rows(result.rejected, reasons, "run_id", "reason")


def test_duplicate_responses_are_loaded_or_rejected_once(directory_with):
    responses = [
        payer_list_response(
            entry("quick cash", "Q1"), entry(None, "N1"), entry("no code", None)
        ),
        lookup("Q1", contact()),
        lookup("N1", contact("EUR")),
        payer_list_response(entry("never loaded", "F1"), run_id=2),
        response(None, "F1", run_id=2),
    ]
    directory = directory_with(partner_response=responses * 2)
    result = run_payer_load(directory.read("partner_response"), directory)
    assert_rows(
        result.added["payer"],
        [(1, None), (2, "No Code"), (3, "Quick Cash")],
        "id",
        "name",
    )
    assert_rows(
        result.added["payer_metadata"],
        [(1, "EUR"), (3, "USD")],
        "payer_id",
        "receiving_currency",
    )
    assert_rows(result.rejected, [(2, "not_json")], "run_id", "reason")


def test_payer_load_uses_last_value_of_duplicate_json_key(directory_with):
    contact_json = USD_CONTACT[:-1] + ',"Note":"first","Note":"last"}'
    responses = [
        response(
            '{"PayerList": [], "PayerList": [{"PayeeName": "Old", "PayeeName": "Kiosk", "PayeeCode": "P1"}]}'
        ),
        response(
            f'{{"StatusCode": 1, "StatusCode": 0, "PointOfContactList": ["text", {contact_json}]}}',
            "P1",
        ),
    ]
    target = directory_with(partner_response=responses)
    for _ in range(2):
        assert run_payer_load(
            target.read("partner_response"), target
        ).rejected.isEmpty()
    assert_rows(target.read("payer"), [(1, "Kiosk", 1)])
    assert_rows(target.read("payer_metadata"), [(contact_json,)], "data")


def test_individual_steps_apply_same_validation_as_full_load(spark, directory_with):
    bad_country = {"run_id": 2, "country_code": "ZZZ"}
    responses = [
        payer_list_response(response_id=1),
        lookup("P1", response_id=2),
        lookup("P2", status=1, response_id=3),
    ]
    responses += [
        payer_list_response(response_id=4, **bad_country),
        lookup("P1", response_id=5, **bad_country),
    ] * 2
    folder = directory_with(
        partner_response=responses, bank_sheet=[bank_row("Abc", country_code="aaa")]
    ).folder
    assert_rows(steps.get_usable_responses(spark, folder), [(1, 1, None), (2, 1, "P1")])
    assert_rows(
        steps.get_unknown_country_codes(spark, folder),
        [("ZZZ", "partner_response", 1), ("aaa", "bank_sheet", 1)],
    )


def test_payer_with_non_idempotent_title_case_is_added_once(directory_with):
    responses = [
        payer_list_response(entry("İZMİR", "P1")),
        lookup("P1", contact(Max=20000000.0, Note="🏦")),
    ]
    target = directory_with(partner_response=responses)
    for _ in range(2):
        run_payer_load(target.read("partner_response"), target)
    assert_rows(target.read("payer"), [(1, "İZMİR".title(), 1)])
    assert_rows(
        target.read("payer_metadata"),
        [(USD_CONTACT[:-1] + ',"Max":20000000.0,"Note":"🏦"}',)],
        "data",
    )


def test_refresh_recovers_from_interruptions_and_is_idempotent(spark, awkward_dir):
    target = FailingDirectory(
        working_copy(spark, awkward_dir),
        ["bank_metadata", "branch_metadata", "payer_metadata"],
    )
    while target.pending:
        with pytest.raises(InterruptedError):
            refresh.refresh(target)
    totals = to_multiset(
        run_sql(expected_sql.TABLE_GROWTH, awkward_dir), "table_name", "rows_after"
    )
    assert_rows(refresh.refresh(target), totals, "table_name", "rows_after")
    assert to_multiset(refresh.refresh(target), "rows_added") == {(0,): 6}

    for table in refresh.LOADED_TABLES:
        assert not to_multiset(target.base.read(table)) - to_multiset(
            target.read(table)
        )
    orphan_columns = ("table_name", "null_rows", "dangling_rows")
    assert_rows(
        count_orphans(target),
        to_multiset(count_orphans(target.base), *orphan_columns),
        *orphan_columns,
    )
    for table in ("sheet_reject", "response_reject"):
        assert set(to_multiset(target.read(table)).values()) == {1}
