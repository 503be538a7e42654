"""Tests for model scoring coverage, holdout performance and predictions on synthetic cases."""

import random
from bisect import bisect_left, bisect_right
from statistics import mean

import pytest

from payout_directory.plans.learning import expected_sql
from payout_directory.plans.learning.cash_pickup import predict_cash_pickup
from payout_directory.plans.learning.chains import cluster_payer_chains
from payout_directory.plans.learning.same_outlet import match_payer_records
from payout_directory.plans.learning.sheet_country import predict_sheet_country
from payout_directory.plans.learning.unusual_sheets import flag_unusual_sheets
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    to_multiset,
    branch_row,
    contact,
    entry,
    lookup,
    payer_list_response,
    sql_rows,
)

CLASSIFIERS = {
    predict_cash_pickup: (expected_sql.HELD_OUT_CASH_PICKUP_LABELS, 0.75),
    match_payer_records: (expected_sql.HELD_OUT_OUTLET_LABELS, 0.9),
}
LATER = at(days=250)


def roc_auc(scored):
    examples = list(to_multiset(scored, "label", "score").elements())
    negatives = sorted(score for label, score in examples if not label)
    doubled_ranks = (
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for label, score in examples
        if label
    )
    return mean(doubled_ranks) / 2 / len(negatives)


@pytest.mark.parametrize("job", CLASSIFIERS, ids=lambda job: job.__name__)
def test_every_holdout_row_has_label_and_probability(spark, data_dir, job):
    scored = job(spark, data_dir)
    assert_matches_sql(scored.drop("score"), CLASSIFIERS[job][0], data_dir)
    assert all(0 <= score <= 1 for (score,) in to_multiset(scored, "score"))


@pytest.mark.parametrize("job", CLASSIFIERS, ids=lambda job: job.__name__)
def test_holdout_roc_auc_meets_threshold(spark, large_sample_dir, job):
    assert roc_auc(job(spark, large_sample_dir)) >= CLASSIFIERS[job][1]


def test_holdout_lookups_do_not_leak_into_cash_pickup_scores(spark, directory_with):
    entries = [entry("Exchange", "P1"), entry("Courier", "P2")]
    training = [payer_list_response(*entries), lookup("P1", contact()), lookup("P2")]
    scores = []
    for positive_code, negative_code in (("P1", "P2"), ("P2", "P1")):
        holdout = [
            payer_list_response(*entries, run_id=2, fetched_at=LATER),
            lookup(positive_code, contact(), run_id=2),
            lookup(negative_code, run_id=2),
        ]
        scored = predict_cash_pickup(
            spark, directory_with(partner_response=training + holdout).folder
        )
        scores.append(dict(to_multiset(scored, "position", "score").keys()))
    assert scores[0] == pytest.approx(scores[1])
    assert scores[0][0] > scores[0][1]


def test_cash_pickup_score_defaults_to_half_without_training_data(
    spark, directory_with
):
    responses = [
        payer_list_response(entry(None, "P1", None, None), fetched_at=LATER),
        lookup("P1", contact()),
    ]
    assert_rows(
        predict_cash_pickup(spark, directory_with(partner_response=responses).folder),
        [(1, 0.5)],
        "label",
        "score",
    )


def test_every_holdout_or_unknown_country_sheet_is_classified(spark, data_dir):
    predictions = predict_sheet_country(spark, data_dir)
    assert_matches_sql(
        predictions.drop("predicted_code"), expected_sql.SHEETS_TO_CLASSIFY, data_dir
    )
    codes = set(
        sql_rows(
            "SELECT three_char_code FROM country WHERE three_char_code IS NOT NULL",
            data_dir,
        )
    )
    assert set(to_multiset(predictions, "predicted_code")) <= codes


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_sheet_country_holdout_accuracy_meets_threshold(spark, request, folder):
    labeled = predict_sheet_country(spark, request.getfixturevalue(folder)).filter(
        "is_known"
    )
    assert (
        mean(
            label == pred
            for label, pred in to_multiset(
                labeled, "country_code", "predicted_code"
            ).elements()
        )
        >= 0.8
    )


def test_sheet_country_is_predicted_from_contents_not_label(spark, directory_with):
    training = [branch_row("Main", "Abc", sheet_id=sheet_id) for sheet_id in (1, 2)] + [
        branch_row("Main", "Def", "BBB", sheet_id=3)
    ]
    test_rows = [
        branch_row("Main", "DEF", "AAA", sheet_id=4, issued_at=LATER),
        branch_row("Quay", "Def", "Sheet1", sheet_id=5),
        branch_row(None, None, "ZZZ", sheet_id=6),
    ]
    predictions = predict_sheet_country(
        spark, directory_with(branch_sheet=training + test_rows).folder
    )
    assert_rows(
        predictions,
        [
            (4, "AAA", True, "BBB"),
            (5, "Sheet1", False, "BBB"),
            (6, "ZZZ", False, "AAA"),
        ],
    )
    untrained_predictions = predict_sheet_country(
        spark, directory_with(branch_sheet=test_rows).folder
    )
    assert_rows(untrained_predictions, [(None,)] * 3, "predicted_code")


def test_chains_require_shared_brand_and_shared_trade_name_partner_or_phone(
    spark, directory_with
):
    # Payer ID -> (name, country ID, partner ID, phone, expected chain ID).
    outlets = {
        1: ("Zenith Pharmacy - Harbour", 1, 1, "555 0100", 1),
        2: ("ZENITH PHARMACY - Hill", 1, 2, None, 1),
        3: ("Zenith Exchange - Market", 1, 2, None, 1),
        4: ("Pharmacy Zenith", 2, 9, "(555) 0100", 1),
        5: ("Zenith Bakery", 1, 1, "555 0199", 5),
        6: ("Zenith Pharmacy - Harbour", 2, 1, None, 6),
        7: ("Corner Shop", 1, 1, "555 0100", 7),
        8: (None, None, None, "555 0100", 8),
        9: ("---", 1, 1, "555 0100", 9),
        10: ("", 1, 1, "555 0100", 10),
    }
    outlets |= {
        key: (f"Pharmacy Owner{key} - Centre", 1, 1, "N/A", key)
        for key in range(11, 20)
    }
    directory = directory_with(
        payer=[(key, name, country) for key, (name, country, *_) in outlets.items()],
        payer_metadata=[
            {"payer_id": key, "company_id": row[2], "phone_number": row[3]}
            for key, row in outlets.items()
        ]
        * 2,
    )
    expected = [
        (key, 1, "Zenith", 4) if row[4] == 1 else (key, key, None, 1)
        for key, row in outlets.items()
    ]
    assert_rows(
        cluster_payer_chains(spark, directory.folder),
        expected,
        "payer_id",
        "chain_id",
        "chain_name",
        "outlets",
    )


def test_trade_names_sharing_only_a_prefix_are_separate_chains(spark, directory_with):
    names = [
        "First National - Hill",
        "First Choice Pawn - Quay",
        "FIRST NATIONAL - Port",
    ]
    names += ["First National Phamacy - Bay"]
    directory = directory_with(
        payer=[(key, name, 1) for key, name in enumerate(names, 1)],
        payer_metadata=[
            {"payer_id": key, "company_id": 1, "phone_number": f"555 010{key}"}
            for key in (1, 2, 3, 4)
        ],
    )
    expected = [(key, 1, "First National") for key in (1, 3, 4)] + [(2, 2, None)]
    assert_rows(
        cluster_payer_chains(spark, directory.folder),
        expected,
        "payer_id",
        "chain_id",
        "chain_name",
    )


def test_every_payer_is_in_exactly_one_chain(spark, data_dir):
    chains = cluster_payer_chains(spark, data_dir)
    assert_rows(
        chains, sql_rows("FROM payer", data_dir), "payer_id", "name", "country_id"
    )
    assert all(
        1 <= outlets <= members
        for (_, outlets), members in to_multiset(chains, "chain_id", "outlets").items()
    )


def test_chains_deduplicate_outlets_and_match_payers_without_metadata_by_brand(
    spark, directory_with
):
    names = [
        "Corner Shop",
        "Corner Shopp",
        "Zenith Kiosk - Hill",
        "ZENITH KIOSK - HILL",
        "Zenith Exchange - Quay",
    ]
    codes = {1: "A", 2: "A", 3: "B", 4: "B"}
    metadata = [
        (1, payer_id, code, None, "555 0100", None, None)
        for payer_id, code in codes.items()
    ]
    directory = directory_with(
        payer=[(key, name, 1) for key, name in enumerate(names, 1)],
        payer_metadata=metadata,
    )
    expected = [(1, None, 1)] * 2 + [(3, "Zenith", 2)] * 3
    assert_rows(
        cluster_payer_chains(spark, directory.folder),
        expected,
        "chain_id",
        "chain_name",
        "outlets",
    )


def test_flags_only_sheets_with_injected_anomalies(spark, directory_with):
    rng = random.Random(3)

    def make_sheet(sheet_id, size=None, **overrides):
        def make_cells(i):
            city = None if rng.random() < 0.05 else "Port"
            defaults = {
                "name": f"Branch {i}",
                "bank_name": f"Bank {i % 4}",
                "routing_no": f"{i + 1:09}",
            }
            return {**defaults, "city": city, **overrides}

        return [
            branch_row(**make_cells(i), sheet_id=sheet_id)
            for i in range(size or rng.randint(40, 70))
        ]

    # Synthetic anomalies, keyed by the expected reason.
    anomalies = {
        "missing_names": {"name": None},
        "numeric_codes": {"routing_no": "101.0"},
        "bad_routing_numbers": {"routing_no": "000000000"},
        "empty_cells": {"city": ""},
        "broken_encoding": {"address_bytes": b"\xff"},
        "unfamiliar_banks": {"bank_name": "Foreign Bank"},
        "repeated_rows": {"name": "Main", "routing_no": "000000001"},
        "size": {"size": 2000},
    }
    rows = [row for i in range(40) for row in make_sheet(i)]
    rows += [
        row
        for i, overrides in enumerate(anomalies.values(), start=100)
        for row in make_sheet(i, **overrides)
    ]
    expected = [(i, False, "") for i in range(40)]
    expected += [(i, True, reason) for i, reason in enumerate(anomalies, start=100)]
    flags = flag_unusual_sheets(spark, directory_with(branch_sheet=rows).folder)
    assert_rows(flags, expected, "sheet_id", "is_unusual", "reasons")


def test_every_sheet_has_anomaly_score(spark, data_dir):
    flags = flag_unusual_sheets(spark, data_dir).filter(
        "score >= 0 AND NOT isnan(score)"
    )
    row_counts = sql_rows(
        "SELECT sheet_id, country_code, count(*) FROM branch_sheet GROUP BY ALL",
        data_dir,
    )
    assert_rows(flags, row_counts, "sheet_id", "country_code", "sheet_rows")
