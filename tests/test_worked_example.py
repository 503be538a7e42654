"""Check report and validation jobs against hand-computed results for a small synthetic directory."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from payout_directory.cli import find_jobs
from tests.support import (
    assert_rows,
    at,
    bank_row,
    branch_row,
    contact,
    entry,
    lookup,
    payer_list_response,
    response,
    write_tables,
)

ROUTING_NUMBER = "000000001"
DAY_0, DAY_1, DAY_2, NEXT_MONTH = (at(days=days) for days in (0, 1, 2, 40))

TABLES = {
    "country": [(1, "Aland", "AAA"), (2, "Beland", "BBB")],
    "bank": [(1, "Abc Bank", 1), (2, "ABC BANK", 1), (3, "Lost Bank", 9)],
    "bank_metadata": [('{"BankCode": "old", "BankCode": "07"}', 1, 1), (None, None, 1)],
    "bank_branch": [
        (1, "Main", 1, "D"),
        (2, "Closed", 1, "D"),
        (3, "Desk", 1, "C"),
        (4, "quay", 2, "D"),
    ],
    "branch_metadata": [
        (f'{{"City": "Port", "RoutingNumber": "{ROUTING_NUMBER}", "Floor": 1}}', 1, 7),
        (
            '{"City": "Port", "City": "Hill", "RoutingNumber": "Not Available", "Floor": 2}',
            1,
            7,
        ),
    ],
    "payer": [(1, "Kiosk", 1), (2, "Shop", 1), (3, "Stall", 1)],
    "payer_metadata": [
        (1, 1, "P1", "Old Road", "555 0100", "USD", None),
        (2, 1, "X", None, None, "EUR", None),
        (2, 2, "Y", None, "(555) 0100", "USD", None),
    ],
    "mto_bank": [
        ("a", DAY_0, 1, 101),
        ("b", NEXT_MONTH, 1, 101),
        ("c", NEXT_MONTH, 8, 101),
    ],
    "mto_payer": [("d", DAY_1, 1, 102)],
    "bank_sheet": [
        bank_row("abc bank", "07", row_id=1),
        bank_row("new name", "07", row_id=2, issued_at=DAY_1),
        bank_row("abroad", "101.0", "ZZZ", row_id=3),
    ],
    "branch_sheet": [
        branch_row(
            "main",
            row_id=1,
            address="1 Road",
            city="Port",
            state="North",
            routing_no=ROUTING_NUMBER,
        ),
        branch_row(
            "MAIN",
            row_id=2,
            issued_at=DAY_2,
            address="2 Road",
            city="PORT",
            state="N/A",
        ),
        branch_row(
            "Hill", "Abc Bnak", row_id=3, issued_at=DAY_1, routing_no=ROUTING_NUMBER
        ),
    ],
    "partner_response": [
        payer_list_response(entry("Kiosk", "P1"), entry("Shop", "P2"), response_id=1),
        lookup("P1", {"DeliveryMethod": "BANK", "Limit": 5}, contact(), response_id=2),
        lookup("P2", status="0", response_id=3),
        payer_list_response(
            entry("Kiosk", "P1", "9 Road", 777),
            response_id=4,
            run_id=2,
            fetched_at=DAY_1,
        ),
        response("<html>", "P1", response_id=5, run_id=2),
    ]
    * 2,
}

CASH = '{"DeliveryMethod":"CASH PICKUP","ReceipientCurrencyISOCode":"USD"}'

EXPECTED = {
    "country_coverage": [(1, 2, 0, 4, 3, 2, 1, 0.75), (2, 0, 0, 0, 0, 0, None, None)],
    "currency_coverage": [
        ("country_currency", 1, "USD", 2, 2),
        ("country_currency", 1, "EUR", 1, 1),
        ("country", 1, None, 2, 2),
        ("currency", None, "USD", 2, 2),
        ("currency", None, "EUR", 1, 1),
        ("total", None, None, 2, 2),
    ],
    "partner_overlap": [(1, 2, 1, 2, 1, 0.5)],
    "partner_cover": [(1, 1, 2, 2, 2)],
    "company_payout_catalog": [
        (101, "bank", 1, "Abc Bank", "AAA", DAY_0, 2, None),
        (102, "payer", 1, "Kiosk", "AAA", DAY_1, None, "EUR,USD"),
    ],
    "enablement_growth": [
        ("bank", 101, date(2025, 3, 1), 1, 1, 1, 1),
        ("bank", 101, date(2025, 4, 1), 2, 1, 1, 2),
        ("payer", 102, date(2025, 3, 1), 1, 1, 1, 1),
    ],
    "integrity_report": [
        ("bank", 3, 0, 1, 1),
        ("payer", 3, 0, 0, 0),
        ("bank_metadata", 2, 1, 0, 0),
        ("bank_branch", 4, 0, 0, 0),
        ("mto_bank", 3, 0, 1, 1),
        ("branch_metadata", 2, 0, 0, 0),
        ("payer_metadata", 3, 0, 0, 0),
        ("mto_payer", 1, 0, 0, 0),
    ],
    "normalise_stored_names": [
        ("bank", 2, "ABC BANK", "Abc Bank", True),
        ("bank_branch", 4, "quay", "Quay", False),
    ],
    "conflicting_branch_metadata": [(1, "City", 2, "Hill", "Port")],
    "unlisted_branches": [(2, 1, "Closed")],
    "dedupe_links": [
        ("bank", 101, 1, "a", DAY_0, 1),
        ("bank", 101, 8, "c", NEXT_MONTH, 0),
        ("payer", 102, 1, "d", DAY_1, 0),
    ],
    "merge_duplicate_banks": [(2, 1, 1, 0, 0)],
    "refresh_payer_details": [
        (1, 1, "P1", "9 Road", "777", True),
        (2, 1, "X", None, None, False),
        (2, 2, "Y", None, "(555) 0100", False),
    ],
    "renamed_banks": [(1, "New Name", "07", 1, "Abc Bank")],
    "place_by_routing_number": [(3, ROUTING_NUMBER, 1, 1)],
    "bank_alias_groups": [
        ("AAA", "Abc Bank", "New Name", 2),
        ("AAA", "New Name", "New Name", 2),
        ("ZZZ", "Abroad", "Abroad", 1),
    ],
    "payer_identity_groups": [(1, 1, 2), (2, 1, 2), (3, 3, 1)],
    "first_row_per_name": [
        ("AAA", "Abc Bank", "Main", 1, None, "1 Road", "Port", 2),
        ("AAA", "Abc Bnak", "Hill", 3, None, None, None, 1),
    ],
    "branch_address_history": [
        ("AAA", "Abc Bank", "Main", 1, "1 Road", DAY_0, DAY_2),
        ("AAA", "Abc Bank", "Main", 2, "2 Road", DAY_2, None),
    ],
    "routing_number_conflicts": [("AAA", ROUTING_NUMBER, 2, 2, 2, DAY_1)],
    "repair_numeric_codes": [("bank_code", 3, "101.0", "00000101")],
    "fill_missing_states": [(2, "North", 1)],
    "sheet_rejects": [
        ("bank_sheet", 3, "ZZZ", "abroad", "unknown_country"),
        ("branch_sheet", 3, "AAA", "Abc Bnak", "unknown_bank"),
    ],
    "load_audit": [
        ("bank_sheet", "AAA", 2, 2, 2, 1, 1),
        ("bank_sheet", "ZZZ", 1, 0, 0, 0, 0),
        ("branch_sheet", "AAA", 3, 2, 1, 1, 0),
    ],
    "validate_responses": [
        (1, 1, "list", "ok", False),
        (2, 1, "lookup", "ok", False),
        (3, 1, "lookup", "declined", False),
        (4, 2, "list", "ok", True),
        (5, 2, "lookup", "not_json", True),
    ],
    "flatten_payer_lists": [
        (1, 0, 1, "AAA", "Kiosk", "P1", "1 Road", "555"),
        (1, 1, 1, "AAA", "Shop", "P2", "1 Road", "555"),
        (4, 0, 1, "AAA", "Kiosk", "P1", "9 Road", "777"),
    ],
    "payer_list_changes": [
        (4, "P1", "AddressLine1", 1, "AAA", DAY_1, "1 Road", "9 Road"),
        (4, "P1", "Phone1", 1, "AAA", DAY_1, "555", "777"),
    ],
    "payer_skip_reasons": [(1, 1, "P2", "declined"), (4, 0, "P1", "run_failed")],
    "flatten_contacts": [
        (2, 0, "P1", "BANK", None, '{"DeliveryMethod":"BANK","Limit":5}', False),
        (2, 1, "P1", "CASH PICKUP", "USD", CASH, True),
    ],
    "first_cash_pickups": [(2, 1, "USD", CASH)],
    "contact_field_census": [
        (1, "DeliveryMethod", "string", 2, DAY_0, DAY_0),
        (1, "Limit", "number", 1, DAY_0, DAY_0),
        (1, "ReceipientCurrencyISOCode", "string", 1, DAY_0, DAY_0),
    ],
    "matched_banks": [(1, "Abc Bank", 1, 1)],
    "matched_branches": [(1, "Main", 1, 1), (2, "Main", 1, 1)],
    "matched_payers": [(1, 0, "Kiosk", 1, 1), (1, 1, "Shop", 1, 2)],
    "linkable_banks": [(1, 1), (1, 2)],
    "linkable_payers": [(1, 1), (1, 1), (1, 2)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    jobs = find_jobs()
    data_dir = write_tables(tmp_path_factory.mktemp("example"), **TABLES)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), jobs[name])
            for name in EXPECTED
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_rows(results[name].result(), EXPECTED[name])
