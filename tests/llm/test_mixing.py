"""Tests for the domain classifier on held-out texts, and for fitted sampling rates against token targets."""

import random

import numpy as np
import pytest

from payout_directory.llm import mixing
from payout_directory.llm.mixing import fit_mixture
from tests.llm.support import (
    documents,
    preserves_colliding_columns,
    generate_text,
    uses_python_udf,
    table,
    with_colliding_columns,
)
from tests.support import assert_rows, to_multiset

LABEL_SCHEMA = "doc_id BIGINT, domain STRING"
DOMAINS = ["web"] * 7 + ["code"] * 2 + ["law"]
WEIGHTS = {"code": 3, "law": 2, "web": 5}


def domain_of(doc_id):
    return DOMAINS[doc_id % len(DOMAINS)]


def write(doc_id):
    rng = random.Random(doc_id)
    return " ".join(
        rng.choices(
            f"{generate_text(domain_of(doc_id), 30)} {generate_text(0, 90)}".split(),
            k=rng.randint(5, 80),
        )
    )


@pytest.fixture(scope="module")
def docs(spark):
    edge_cases = [
        (900, None),
        (901, ""),
        (None, write(1)),
        (902, write(2)),
        (902, write(2)),
        (903, f"{write(3)} " * 100),
    ]
    return with_colliding_columns(
        documents(
            spark, [*((doc_id, write(doc_id)) for doc_id in range(900)), *edge_cases]
        ),
        "rate",
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [
        (1, domain_of(1)),
        (2, None),
        (None, "web"),
        (3, "unwanted"),
        (5000, "absent"),
    ]
    return table(
        spark,
        LABEL_SCHEMA,
        [*((doc_id, domain_of(doc_id)) for doc_id in range(600)), *edge_cases],
    )


def tokens_by_domain(mixture):
    rows = mixture.rates.collect()
    return np.array(
        [np.multiply(row.posteriors, row.n_tokens) for row in rows]
    ), np.array([row.rate for row in rows])


def test_expected_tokens_match_targets_and_copies_match_sampling_rates(
    docs, labels, monkeypatch
):
    monkeypatch.setattr(mixing, "_STEPS_PER_STAGING", 2)
    mixture = fit_mixture(
        docs, labels, {**WEIGHTS, "absent": 9}, budget_tokens=30_000, max_labelled=500
    )
    tokens, rates = tokens_by_domain(mixture)
    assert rates @ tokens == pytest.approx([9000, 6000, 15_000], abs=3)
    assert list(mixture.expected_tokens.values()) == pytest.approx(rates @ tokens)
    assert 0 <= rates.min() < 1 < rates.max() <= 4

    held_out = mixture.rates.filter("doc_id BETWEEN 600 AND 899").collect()
    assert np.mean([row.domain == domain_of(row.doc_id) for row in held_out]) > 0.95
    assert any(max(row.posteriors) < 0.9 for row in held_out)

    mixed_df = mixture.apply(docs)
    rate_rows = mixture.rates.collect()
    assert_rows(
        mixed_df,
        [(row.doc_id,) for row in rate_rows for _ in range(row.copies)],
        "doc_id",
    )
    assert sum(
        row.copies * row.n_tokens for row in rate_rows if row.doc_id != 903
    ) == pytest.approx(
        sum(row.rate * row.n_tokens for row in rate_rows if row.doc_id != 903), rel=0.06
    )
    assert (
        mixed_df.dtypes == docs.dtypes
        and preserves_colliding_columns(mixed_df)
        and not uses_python_udf(mixed_df)
    )


def test_minimises_squared_error_for_infeasible_targets(docs, labels):
    mixture = fit_mixture(
        docs, labels, {"code": 1, "law": 8, "web": 1}, budget_tokens=20_000, max_rate=1
    )
    tokens, rates = tokens_by_domain(mixture)
    targets = np.array([2000, 16_000, 2000])
    available = tokens.sum(axis=0)
    optimal_rates = np.zeros(len(rates))
    for _ in range(2000):
        optimal_rates = np.clip(
            optimal_rates
            + tokens
            @ ((targets - optimal_rates @ tokens) / available)
            / tokens.sum(axis=1).clip(1),
            0,
            1,
        )
    actual_error, min_error = (
        ((candidate_rates @ tokens - targets) ** 2 / available).sum()
        for candidate_rates in (rates, optimal_rates)
    )
    assert 0 <= rates.min() and rates.max() == 1
    assert min_error <= actual_error < 1.03 * min_error


def test_handles_empty_inputs_and_rejects_negative_weights(docs, labels):
    unlabelled = fit_mixture(docs, labels.limit(0), WEIGHTS)
    assert set(to_multiset(unlabelled.rates, "domain", "rate", "copies")) == {
        (None, 1.0, 1)
    }
    assert fit_mixture(docs.limit(0), labels, WEIGHTS).rates.isEmpty()
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(docs, labels, {"web": -1})


def test_falls_back_to_priors_when_labelled_texts_are_empty(spark):
    docs_with_blanks = documents(spark, [(1, None), (2, ""), (3, "one word")])
    mixture = fit_mixture(
        docs_with_blanks,
        table(spark, LABEL_SCHEMA, [(1, "law"), (2, "web")]),
        {"law": 1, "web": 1},
    )
    assert [(row.posteriors, row.rate) for row in mixture.rates.collect()] == [
        ([0.5, 0.5], 1.0)
    ] * 3
