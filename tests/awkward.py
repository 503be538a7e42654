"""Generate a small directory from pools of edge-case values, with frequent nulls, ties and key collisions.

All data is synthetic, including the malformed JSON and invalid byte sequences.
"""

import json
import random
import uuid
from datetime import datetime, timedelta

from payout_directory.functions.metadata import BRANCH_KEYS

COUNTRIES = [
    (1, "Aland", "AAA"),
    (2, None, "BBB"),
    (3, "Old Aland", "AAA"),
    (4, "Nowhere", None),
    (5, "Void", "007"),
]
CODES = ["AAA"] * 5 + ["BBB"] * 3 + ["007", "aaa", "AAA ", "A/B=%+", "Лист1"]
BANKS = [
    "Abc Bank",
    "ABC BANK",
    "abc bank",
    "Abc Bank ",
    "Abc\u00a0Bank",
    "Abc Bnak",
    "Ab Bank",
    "O'Neil 1St",
    "o'neil 1ST",
    "Crédit",
    "Cre\u0301Dit",
    "CRE\u0301DIT",
    "Банк Один",
    "バンクa",
    "Xy",
    "nan",
    "",
    None,
]
BRANCHES = [
    "Main",
    "MAIN",
    "main",
    "North-East",
    "north-east",
    "Not Available",
    'The "Old" \\ Mill',
    " Quay",
    "",
    None,
]
PAYERS = [
    "Quick Cash - Harbour Road",
    "QUICK CASH - HARBOUR ROAD",
    "Quick Cash - Harbour Roads",
    "Quick Cash - Hill",
    "e-Wallet 24h",
    "E-Wallet 24H",
    "abab",
    "baba",
    "Касса",
    "🏦🏦🏦🏦",
    "Ab",
    "",
    None,
]
ADDRESSES = [
    "1 Road",
    "1 ROAD",
    ' "2", Quay\\',
    "3\tLane\nRear",
    "4 Rue\r\nBis",
    "🏦 é",
    "x" * 5000,
    "N/A",
    " ",
    "",
    None,
]
PHONES = [
    "+1 555 010 0001",
    "(1555) 0100001",
    "15550100002",
    "15550100003",
    "15550100004",
    "123456",
    "N/A",
    "",
    None,
]
BANK_CODES = [
    "00000101",
    "101.0",
    "123456789012.0",
    "101.0\n",
    "00000202",
    "00000303",
    "nan",
    "",
    None,
]
PAYEE_CODES = ["P1", "P2", "P3", "P4", "p1", "", None]
CELLS = {
    "branch_code": ["0001", "1.0", "", None],
    "address": ADDRESSES,
    "city": ["Port", "PORT", "Port ", "Hill", "N/A", "n/a", "", None],
    "state": ["North", "NORTH", "South", "N/A", "", None],
    "district": ["Docks", "Not Available", "  ", None],
    "routing_no": [
        "000000001",
        "000000002",
        "123456789",
        "000000000",
        "1.0",
        "12345678",
        "123456789\n",
        None,
    ],
}
BYTE_SAMPLES = [
    b"ok",
    b"",
    b"\xff\xfe",
    b"a\xe3\xff\x82\xb9b",
    b"\xef\xbf\xbd\xc0\xaf",
    b"\xed\xa0\xbd x \xf0\x9f\x8f",
]
INVALID_JSON_BODIES = [
    None,
    "",
    "<html>",
    '{"StatusCode": 0, "PayerList": [',
    '{"StatusCode": 0} x',
    '{"a": NaN}',
    "[1]",
    "null",
]
CONTACTS = [
    {"DeliveryMethod": "CASH PICKUP", "ReceipientCurrencyISOCode": "USD", "Counter": 1},
    {
        "Note": 'é "🏦"\n',
        "DeliveryMethod": "CASH PICKUP",
        "Max": 12345678.5,
        "Hours": {"To": None, "From": [9, True]},
    },
    {
        "DeliveryMethod": "CASH PICKUP",
        "ReceipientCurrencyISOCode": None,
        "Max": "100",
        "Ids": [],
    },
    {
        "DeliveryMethod": "cash pickup",
        "ReceipientCurrencyISOCode": "EUR",
        "Gebühr": 0.25,
        "Open": False,
    },
    {"deliverymethod": "CASH PICKUP", "DeliveryMethod": None},
    {},
    None,
    "CASH PICKUP",
    '{"DeliveryMethod": "CASH PICKUP", "Größe": 1e5}',
]
TIMES = [datetime(2025, month, 1) for month in (1, 6, 7, 9, 10, 11)]
DELAYS = [timedelta(minutes=minutes) for minutes in (0, 0, 5, 10, 60)] + [
    timedelta(hours=1, microseconds=1)
]


def generate_edge_case_tables(seed):
    """Generate rows for every stored and input table."""
    rng = random.Random(seed)
    return {
        "country": COUNTRIES,
        **_stored(rng),
        **_generate_sheets(rng),
        "partner_response": _generate_responses(rng),
    }


def _stored(rng):
    pick = rng.choice
    country_ids = [1, 1, 1, 2, 2, 3, 4, 5, 99, None]
    company_ids = [1, 2, 3, 7, 7, None]
    bank_ids = range(2, 80, 2)
    branch_ids = range(5, 600, 3)
    payer_ids = range(4, 124, 2)

    def pick_foreign_key(ids):
        return pick([*ids, 9999, 9999, None, None])

    def make_links(ids):
        return [
            (
                str(uuid.UUID(int=rng.getrandbits(128))),
                pick(TIMES),
                pick([*ids, 9999]),
                pick([101, 102, 200]),
            )
            for _ in range(60)
        ]

    def make_bank_document():
        defaults = {
            "PayeeCode": "TRG",
            "SubPayeeAgencyName": "Agency Name",
            "pocID": "",
        }
        return {
            "BankName": "Abc Bank",
            "BankCode": pick(BANK_CODES),
            **defaults,
            "DestinationCountryISOCode": "AAA",
        }

    def make_branch_document():
        fields = rng.sample(list(BRANCH_KEYS), pick([0, 0, 1, 2, 6]))
        return {
            "BranchName": pick(["Main", "North-East"]),
            **{BRANCH_KEYS[name]: pick(CELLS[name]) for name in fields},
        }

    def make_payer_metadata():
        data = _serialize_with_random_format(
            rng, pick([*CONTACTS[:3], {**CONTACTS[0], "Counter": 1.0}])
        )
        code = pick(PAYEE_CODES + [f"Q{number}" for number in range(12)])
        phone = pick(PHONES + [None] * 8)
        return (
            pick(company_ids),
            pick_foreign_key(payer_ids),
            code,
            pick(ADDRESSES),
            phone,
            pick(["USD", "usd", "", None]),
            data,
        )

    return {
        "bank": [(bank_id, pick(BANKS), pick(country_ids)) for bank_id in bank_ids],
        "bank_metadata": [
            (
                _serialize_with_random_format(rng, make_bank_document()),
                pick_foreign_key(bank_ids),
                pick(company_ids),
            )
            for _ in range(200)
        ],
        "bank_branch": [
            (
                branch_id,
                pick(BRANCHES),
                pick_foreign_key(bank_ids),
                pick(["D", "D", "C", None]),
            )
            for branch_id in branch_ids
        ],
        "branch_metadata": [
            (
                _serialize_with_random_format(rng, make_branch_document()),
                pick_foreign_key(branch_ids),
                pick(company_ids),
            )
            for _ in range(900)
        ],
        "payer": [
            (payer_id, pick(PAYERS), pick(country_ids)) for payer_id in payer_ids
        ],
        "payer_metadata": [make_payer_metadata() for _ in range(90)],
        "mto_bank": make_links(bank_ids),
        "mto_payer": make_links(payer_ids),
    }


def _generate_sheets(rng):
    pick = rng.choice
    banks, branches = [], []
    for sheet_id in range(50):
        sheet_info = (sheet_id, pick(TIMES), pick(CODES))
        columns = rng.sample(list(CELLS), pick([0, 1, 3, 6, 6]))
        for _ in range(pick([1, 3])):
            banks.append(
                (
                    len(banks),
                    *sheet_info,
                    pick(BANKS),
                    pick(BANK_CODES),
                    pick([1, 7, None]),
                )
            )
        for _ in range(pick([1, 4, 25])):
            cells = [
                pick(pool) if name in columns or rng.random() < 0.05 else None
                for name, pool in CELLS.items()
            ]
            raw_bytes = pick(BYTE_SAMPLES) if rng.random() < 0.1 else None
            branches.append(
                (
                    len(branches),
                    *sheet_info,
                    columns,
                    pick(BRANCHES),
                    pick(BANKS),
                    *cells,
                    raw_bytes,
                )
            )
    return {"bank_sheet": banks, "branch_sheet": branches}


def _generate_responses(rng):
    pick = rng.choice
    responses = []

    def add_response(run, payee_code, body):
        run_id, msb_id, country_code, started_at, is_flaky = run
        status = 200
        text = json.dumps(body, ensure_ascii=pick([True, False]))
        if is_flaky:
            status = pick([200, 200, 500, None])
            text = pick([text] * 8 + ['{"payerlist": []}', *INVALID_JSON_BODIES])
        call = (
            payee_code,
            started_at + pick(DELAYS),
            pick([5, 20, 900, None]),
            status,
            text,
        )
        responses.extend(
            [(len(responses), run_id, msb_id, country_code, *call)] * pick([1, 1, 1, 2])
        )

    def make_entry():
        fields = {
            "PayeeName": PAYERS,
            "PayeeCode": PAYEE_CODES,
            "AddressLine1": ADDRESSES,
            "Phone1": [*PHONES, 5550100],
        }
        return pick(
            [None, 7]
            + [{key: pick(pool) for key, pool in fields.items() if rng.random() < 0.9}]
            * 20
        )

    for run_id in range(60):
        run = (run_id, pick([1, 2, 7]), pick(CODES), pick(TIMES), rng.random() < 0.3)
        for _ in range(pick([0, 1, 1, 1, 1, 2])):
            add_response(
                run,
                None,
                {
                    "PayerList": pick(
                        [None, {}, [], "[]"] + [[make_entry() for _ in range(6)]] * 16
                    )
                },
            )
        for _ in range(7):
            contacts = pick([None, []] + [rng.choices(CONTACTS, k=3)] * 8)
            status = pick([0] * 10 + [1, "0", 0.0, None, False])
            add_response(
                run,
                pick(PAYEE_CODES[:-1]),
                {"StatusCode": status, "PointOfContactList": contacts},
            )
    rng.shuffle(responses)
    return responses


def _serialize_with_random_format(rng, document):
    """Serialize the document in one of the JSON formats earlier loads used, or occasionally return an invalid body."""
    if rng.random() < 0.1:
        return rng.choice(INVALID_JSON_BODIES)
    separators = rng.choice([(", ", ": "), (",", ":")])
    return json.dumps(
        document,
        separators=separators,
        sort_keys=rng.random() < 0.3,
        ensure_ascii=rng.random() < 0.7,
    )
