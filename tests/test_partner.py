"""Tests for partner API ingestion. No test opens a network connection; the URL and tokens are fake."""

import io
import json
import time
import urllib.error
import urllib.request
from functools import partial
from urllib.parse import parse_qs

import pytest

from payout_directory.plans.loading import sync
from payout_directory.sources.partner import (
    Credentials,
    RecordedPartner,
    WebPartner,
    send_over_http,
)
from tests.support import (
    assert_rows,
    to_multiset,
    contact,
    entry,
    create_dataframe,
    lookup,
    payer_list_response,
)

BASE_URL = "https://partner.invalid/"
CREDENTIALS = Credentials("made-up-access", "made-up-secret")


def pretend_service(request, timeout_seconds):
    assert request.get_header("Authentication") == "made-up-access:made-up-secret"
    assert timeout_seconds == 3
    if request.get_method() == "GET":
        payers_by_url = {
            f"{BASE_URL}Inbound/API/payerlist?isocode=AAA": [
                entry("kiosk", "P 1"),
                entry("KIOSK", "P 1"),
                entry("Shop", None),
            ],
            f"{BASE_URL}Inbound/API/payerlist?isocode=BBB": [
                entry("Slow", "slow"),
                entry("Broken", "broken"),
            ],
        }
        return 200, json.dumps({"PayerList": payers_by_url[request.full_url]})
    assert request.full_url == f"{BASE_URL}Inbound/API/poc"
    form = parse_qs(request.data.decode())
    if form["Payee"] == ["slow"]:
        raise TimeoutError
    if form["Payee"] == ["broken"]:
        return 500, f"cannot serve {request.get_header('Authentication')}"
    assert form == {"CountryISOCode": ["AAA"], "Payee": ["P 1"]}
    return 200, json.dumps({"StatusCode": 0, "PointOfContactList": [contact("NPR")]})


def logged_call(log, _request, _timeout_seconds):
    for marker in "(", ")":
        with open(log, "a") as file:
            file.write(marker)
        time.sleep(0.02)
    return 200, "{}"


PARTNERS = {
    "acme": WebPartner(BASE_URL, CREDENTIALS, timeout_seconds=3, send=pretend_service)
}
REPORT_COLUMNS = (
    "run_id",
    "msb_id",
    "country_code",
    "outcome",
    "entries",
    "cash_entries",
    "new_payers",
)


def test_repeated_sync_stores_responses_without_duplicating_payers(directory_with):
    target = directory_with()
    assert_rows(
        sync.sync_country(target, PARTNERS, "acme", "5", "1"),
        [(1, 5, "AAA", "loaded", 3, 2, 2)],
        *REPORT_COLUMNS,
    )
    assert_rows(
        sync.sync_country(target, PARTNERS, "acme", 5, 1),
        [(2, 5, "AAA", "loaded", 3, 2, 0)],
        *REPORT_COLUMNS,
    )
    expected_responses = [(1, 1, None), (2, 1, "P 1"), (3, 2, None), (4, 2, "P 1")]
    assert_rows(
        target.read("partner_response"),
        expected_responses,
        "response_id",
        "run_id",
        "payee_code",
    )
    assert_rows(target.read("payer"), [(1, "Kiosk", 1), (2, "Shop", 1)])
    assert_rows(
        target.read("payer_metadata"),
        [(5, 1, "NPR")],
        "company_id",
        "payer_id",
        "receiving_currency",
    )


def test_failed_sync_stores_redacted_responses_and_loads_no_payers(directory_with):
    target = directory_with()
    assert_rows(
        sync.sync_country(target, PARTNERS, "acme", 5, 2),
        [(1, 5, "BBB", "failed", 0, 0, 0)],
        *REPORT_COLUMNS,
    )
    lookups = target.read("partner_response").filter("payee_code IS NOT NULL")
    expected_responses = [
        ("slow", None, None),
        ("broken", 500, "cannot serve [credentials]"),
    ]
    assert_rows(lookups, expected_responses, "payee_code", "http_status", "body")
    assert_rows(
        target.read("response_reject"), [(1, "http_error")] * 2, "run_id", "reason"
    )
    assert target.read("payer").isEmpty()
    assert "made-up" not in repr(PARTNERS)


@pytest.mark.parametrize(
    ("arguments", "refusal"),
    [
        (("other", 5, 1), "unsupported partner"),
        (("acme", "five", 1), "whole number"),
        (("acme", 5, 77), "unknown country"),
        (("acme", 5, 2), "no code"),
    ],
)
def test_sync_rejects_invalid_arguments(directory_with, arguments, refusal):
    with pytest.raises(ValueError, match=refusal):
        sync.sync_country(
            directory_with(country=[(1, "Aland", "AAA"), (2, "Nowhere", None)]),
            PARTNERS,
            *arguments,
        )


def test_redacts_plain_url_encoded_and_json_escaped_tokens():
    body = 'a b/c+d k/1 | a%20b%2Fc%2Bd%3Ak%2f1 | a+b%2Fc%2Bd | "k\\/1" | other'
    expected = '[credentials] [credentials] | [credentials] | [credentials] | "[credentials]" | other'
    assert Credentials("a b/c+d", "k/1").redact(body) == expected


def test_sync_reports_load_country_id_for_duplicate_country_code(directory_with):
    target = directory_with(country=[(1, "Aland", "AAA"), (7, "New Aland", "AAA")])
    assert_rows(
        sync.sync_country(target, PARTNERS, "acme", 5, 7), [(1,)], "load_country_id"
    )


def test_fetch_payer_lists_includes_countries_with_failed_requests(
    spark, directory_with
):
    countries = [
        (country_id, None, code)
        for country_id, code in enumerate(["AAA", "BBB", "CCC", "DDD"])
    ]
    responses = [
        payer_list_response(entry("Kiosk", "P1")),
        payer_list_response(country_code="BBB", http_status=503),
        payer_list_response(country_code="CCC"),
    ]
    payer_lists = sync.fetch_payer_lists(
        spark, directory_with(country=countries, partner_response=responses).folder
    )
    expected = [
        ("AAA", 200, "ok", "Kiosk"),
        ("BBB", 503, "http_error", None),
        ("CCC", 200, "ok", None),
    ]
    expected += [("DDD", 404, "http_error", None)]
    assert_rows(
        payer_lists, expected, "country_code", "http_status", "verdict", "payee_name"
    )


def test_web_partner_limits_concurrent_calls(spark, tmp_path):
    log = tmp_path / "calls"
    partner = WebPartner(
        BASE_URL, CREDENTIALS, max_concurrent_calls=2, send=partial(logged_call, log)
    )
    requests = create_dataframe(
        spark, "country_code payee_code", [("AAA", str(i)) for i in range(40)]
    ).repartition(8)
    assert to_multiset(partner.answer(requests), "http_status") == {(200,): 40}
    markers = log.read_text()
    assert len(markers) == 80
    assert (
        max(markers[:end].count("(") - markers[:end].count(")") for end in range(80))
        <= 2
    )


def test_replay_filters_runs_by_company_and_country(directory_with):
    responses = [
        payer_list_response(entry("Kiosk", "P1")),
        lookup("P1", contact()),
        payer_list_response(entry("Other Company", "P2"), run_id=2, msb_id=2),
        payer_list_response(entry("Other Country", "P3"), run_id=3, country_code="BBB"),
    ]
    target = directory_with(partner_response=responses)
    partners = {"recorded": RecordedPartner(target.read("partner_response"))}
    assert_rows(
        sync.sync_country(target, partners, "recorded", 1, 1),
        [(1, 1, "AAA", "loaded", 1, 1, 1)],
        *REPORT_COLUMNS,
    )


def test_http_error_returns_status_and_body(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 503, "busy", {}, io.BytesIO("später".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert send_over_http(urllib.request.Request(BASE_URL), 1) == (503, "später")


def test_unbounded_response_body_times_out(monkeypatch):
    class SlowInfiniteResponse(io.BytesIO):
        def read1(self, _size):
            time.sleep(0.01)
            return b" "

    monkeypatch.setattr(
        urllib.request, "urlopen", lambda request, timeout: SlowInfiniteResponse()
    )
    with pytest.raises(TimeoutError):
        send_over_http(urllib.request.Request(BASE_URL), 0.05)
