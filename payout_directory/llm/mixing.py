"""Resample a corpus to target domain weights using probabilistic domain assignments.

Document i has n_i tokens, posteriors p_ik and a sampling rate r_i, its expected number of copies. Domain k then
gets T_k = sum of r_i n_i p_ik tokens. Projected gradient descent minimises the sum of (T_k - target_k)^2 / available_k
with rates bounded by 0 and a maximum rate. With rates measured in tokens, the gradient for a document is its
posteriors times the relative residuals, and a step size of 1 never overshoots. Each step is one aggregation over
narrow rows; only the domain totals are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payout_directory.functions.binding import let
from payout_directory.llm.corpus import (
    array_sum,
    collection_literal,
    split_words,
    unique_column_name,
    with_struct_fields,
)
from payout_directory.llm.domain_classifier import (
    MAX_LABELLED,
    DomainClassifier,
    train_domain_classifier,
)
from payout_directory.storage import stage

MAX_RATE = 4.0
# Fitting stops when every domain is within this fraction of the budget of its target, or the loss plateaus.
TOLERANCE = 1e-4
MIN_PROGRESS = 0.01

_STEPS_PER_STAGING = 10


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, represented as a shared initial rate and a sequence of gradient steps.

    ``rates`` has ``doc_id``, ``n_tokens``, ``posteriors``, the most likely ``domain``, ``rate`` and ``copies`` for
    every fitted row. ``expected_tokens`` differs from ``target_tokens`` only where the targets are infeasible.
    """

    classifier: DomainClassifier
    first_rate: float
    steps: list[list[float]]
    max_rate: float
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    rates: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs`` without a shuffle, emitting each row unchanged ``copies`` times."""

        def get_copy_count(membership: Column) -> Column:
            rate = _apply_gradient_steps(
                F.lit(self.first_rate),
                membership["posteriors"],
                self.steps,
                self.max_rate,
            )
            return _sample_copy_count(rate, membership["draw"])

        copy_col = unique_column_name(docs, "copy")
        copy_count = let(_domain_membership(self.classifier), get_copy_count)
        return docs.withColumn(
            copy_col, F.explode(F.array_repeat(F.lit(0), copy_count))
        ).drop(copy_col)


def fit_mixture(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    budget_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    max_labelled: int = MAX_LABELLED,
) -> Mixture:
    """Fit a sampling rate per row of ``docs`` (``doc_id``, ``text``) so that domain token shares match ``weights``.

    Tokens are words. ``train_domain_classifier`` learns the domains from ``labels``. Weights of unlearned domains are
    redistributed among the others; if no learned domain has a positive weight, all rates are equal. The budget
    defaults to the corpus size, reduced if any domain would need a rate above ``max_rate``.

    ``copies`` rounds the rate stochastically using a hash of id and text, so it is deterministic across runs, duplicate
    rows and null ids. Null or empty texts have no tokens and use the priors as posteriors. Other columns are ignored.
    """
    if (
        max_rate <= 0
        or min(weights.values(), default=0) < 0
        or not any(weights.values())
    ):
        raise ValueError(
            "the highest rate and some weight must be positive, and no weight negative"
        )
    classifier = train_domain_classifier(docs, labels, weights, max_labelled)
    domains = classifier.domains
    memberships = stage(
        with_struct_fields(
            docs.select("doc_id", "text"), _domain_membership(classifier)
        ).drop("text")
    )
    *available, corpus_tokens = _token_totals(memberships, F.lit(1.0), len(domains))

    learned_weight = sum(weights[domain] for domain in domains)
    if learned_weight:
        shares = [weights[domain] / learned_weight for domain in domains]
    else:
        shares = [tokens / max(corpus_tokens, 1) for tokens in available]
    if budget_tokens is None:
        budget_caps = (
            max_rate * tokens / share
            for tokens, share in zip(available, shares)
            if share and tokens
        )
        budget_tokens = min([corpus_tokens, *budget_caps])
    targets = [share * budget_tokens for share in shares]
    initial_rate = min(
        budget_tokens / corpus_tokens if corpus_tokens else 1.0, float(max_rate)
    )
    steps, totals = _projected_gradient(
        memberships, initial_rate, targets, available, max_rate
    )

    top_domain_idx = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    rates = memberships.withColumn(
        "rate",
        _apply_gradient_steps(
            F.lit(initial_rate), F.col("posteriors"), steps, max_rate
        ),
    ).select(
        "doc_id",
        "n_tokens",
        "posteriors",
        F.get(collection_literal(domains, "array<string>"), top_domain_idx).alias(
            "domain"
        ),
        "rate",
        _sample_copy_count(F.col("rate"), F.col("draw")).alias("copies"),
    )
    target_tokens = dict(zip(domains, targets))
    expected_tokens = dict(zip(domains, totals))
    return Mixture(
        classifier, initial_rate, steps, max_rate, target_tokens, expected_tokens, rates
    )


def _projected_gradient(
    memberships: DataFrame,
    initial_rate: float,
    targets: Sequence[float],
    available: Sequence[float],
    max_rate: float,
) -> tuple[list[list[float]], list[float]]:
    """Return the gradient steps and resulting domain token totals, periodically staging the intermediate rates."""
    rates = memberships.select(
        "n_tokens", "posteriors", F.lit(initial_rate).alias("rate")
    )
    steps: list[list[float]] = []
    n_staged_steps, prev_loss = 0, float("inf")
    while True:
        rate = _apply_gradient_steps(
            F.col("rate"), F.col("posteriors"), steps[n_staged_steps:], max_rate
        )
        *totals, _ = _token_totals(rates, rate, len(targets))
        residuals = [
            target - total if tokens else 0.0
            for target, total, tokens in zip(targets, totals, available)
        ]
        step = [
            residual / tokens if tokens else 0.0
            for residual, tokens in zip(residuals, available)
        ]
        loss = sum(residual * delta for residual, delta in zip(residuals, step))
        if (
            all(abs(residual) <= TOLERANCE * sum(targets) for residual in residuals)
            or loss >= (1 - MIN_PROGRESS) * prev_loss
        ):
            return steps, totals
        if len(steps) - n_staged_steps == _STEPS_PER_STAGING:
            rates = stage(rates.withColumn("rate", rate))
            n_staged_steps = len(steps)
        # Round so that the result does not depend on floating-point summation order across tasks.
        steps.append([round(delta, 9) for delta in step])
        prev_loss = loss


def _domain_membership(classifier: DomainClassifier) -> Column:
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit("mixture"), "doc_id", "text"), 32)
        / 2.0**32
    )

    def build_membership(words: Column) -> Column:
        n_tokens = F.array_size(words).cast("long")
        posteriors = classifier.posteriors(words)
        return F.struct(
            n_tokens.alias("n_tokens"),
            posteriors.alias("posteriors"),
            uniform_draw.alias("draw"),
        )

    return let(split_words("text"), build_membership)


def _token_totals(memberships: DataFrame, rate: Column, n_domains: int) -> list[float]:
    """Return the expected token count per domain at the given rates, followed by the overall total."""
    weighted = memberships.select(
        (rate * F.col("n_tokens")).alias("tokens"), "posteriors"
    )
    totals = weighted.selectExpr(
        *(f"sum(tokens * posteriors[{i}])" for i in range(n_domains)), "sum(tokens)"
    ).first()
    return [total or 0.0 for total in totals]


def _apply_gradient_steps(
    rate: Column, posteriors: Column, steps: list[list[float]], max_rate: float
) -> Column:
    def apply_step(current_rate: Column, step: Column) -> Column:
        updated_rate = current_rate + array_sum(
            F.zip_with(posteriors, step, lambda posterior, delta: posterior * delta)
        )
        return F.greatest(F.lit(0.0), F.least(updated_rate, F.lit(float(max_rate))))

    return F.aggregate(
        collection_literal(steps, "array<array<double>>"), rate, apply_step
    )


def _sample_copy_count(rate: Column, uniform_draw: Column) -> Column:
    return F.floor(rate + uniform_draw).cast("int")
