"""A naive Bayes classifier over hashed word features, trained and applied without UDFs."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payout_directory.functions.binding import let
from payout_directory.llm.corpus import (
    array_sum,
    collection_literal,
    sample_by_hash,
    split_words,
)
from payout_directory.storage import stage

BUCKETS = 1 << 15
MAX_LABELLED = 20_000
# A bucket gets its own weights if a G-test shows that its frequency differs by domain; the rest share a baseline.
MIN_G_STATISTIC = 20.0
# Words violate the naive Bayes independence assumption, so the log likelihood is divided by this factor.
TEMPERATURE = 4.0

# Weights are quantized to bytes so that all lookup tables stay in the CPU cache during scoring.
_STEPS_PER_NAT = 10
_MAX_STEPS = 127


@dataclass(frozen=True)
class DomainClassifier:
    """Per-domain log priors, baseline log likelihoods (``ordinary``) and per-bucket offsets from that baseline."""

    domains: list[str]
    log_priors: list[float]
    ordinary: list[float]
    weights: list[list[int]]

    def posteriors(self, words: Column) -> Column:
        """Return each domain's posterior probability for an array of words. An empty array yields the priors."""

        def logit(buckets: Column, domain_idx: int) -> Column:
            weights = collection_literal(self.weights[domain_idx], "array<tinyint>")
            weight_sum = F.aggregate(
                buckets, F.lit(0), lambda total, bucket: total + weights[bucket]
            )
            log_likelihood = (
                weight_sum / _STEPS_PER_NAT
                + F.array_size(buckets) * self.ordinary[domain_idx]
            )
            return self.log_priors[domain_idx] + log_likelihood / TEMPERATURE

        def logits(buckets: Column) -> Column:
            return F.array(*(logit(buckets, i) for i in range(len(self.domains)))).cast(
                "array<double>"
            )

        def softmax(values: Column) -> Column:
            exp_values = F.transform(
                values, lambda value: F.exp(value - F.array_max(values))
            )
            return let(
                exp_values,
                lambda exps: F.transform(exps, lambda x: x / array_sum(exps)),
            )

        return let(let(_hash_features(words), logits), softmax)


def train_domain_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    domains: Iterable[str],
    max_labelled: int = MAX_LABELLED,
) -> DomainClassifier:
    """Train on the texts of at most ``max_labelled`` rows of ``labels_df`` (``doc_id``, ``domain``), sampled by hash.

    The limit keeps the labels small enough to broadcast. Null labels, duplicates and labels not in ``domains`` are
    ignored. A domain with no remaining documents is excluded from the model.
    """
    valid_df = (
        labels_df.select("doc_id", "domain")
        .filter(F.col("domain").isin(list(domains)))
        .distinct()
    )
    train_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sample_by_hash(stage(valid_df), max_labelled)), "doc_id"
    )
    train_df = stage(
        train_df.select("domain", _hash_features(split_words("text")).alias("buckets"))
    )
    domain_stats = sorted(
        train_df.groupBy("domain")
        .agg(F.count("*"), F.sum(F.array_size("buckets")))
        .collect()
    )
    if not domain_stats:
        return DomainClassifier([], [], [], [])
    classes, doc_counts, totals = map(list, zip(*domain_stats))

    observed = [F.count_if(F.col("domain") == domain) for domain in classes]
    proportions = [total / max(sum(totals), 1) for total in totals]
    expected = (F.count("*") * proportion for proportion in proportions)
    g_terms = (
        F.when(n > 0, 2 * n * F.log(n / n_expected)).otherwise(0)
        for n, n_expected in zip(observed, expected)
    )
    by_bucket = train_df.select("domain", F.explode("buckets").alias("bucket")).groupBy(
        "bucket"
    )
    g_test_df = by_bucket.agg(
        F.array(*observed).alias("counts"), sum(g_terms).alias("statistic")
    )
    selected = dict(
        g_test_df.filter(F.col("statistic") >= MIN_G_STATISTIC)
        .select("bucket", "counts")
        .collect()
    )
    return DomainClassifier(
        classes,
        [math.log(n / sum(doc_counts)) for n in doc_counts],
        *_compute_weights(selected, totals),
    )


def _hash_features(words: Column) -> Column:
    """Hash words to distinct feature buckets, so a word counts once per text however often it is repeated."""
    return F.array_distinct(
        F.transform(words, lambda word: F.hash(word).bitwiseAND(BUCKETS - 1))
    )


def _compute_weights(
    selected_counts: dict[int, list[int]], totals: list[int]
) -> tuple[list[float], list[list[int]]]:
    """Compute each domain's baseline log likelihood and quantized bucket weights.

    Only differences between domains matter, so each bucket's weights are mean-centred before rounding.
    """
    counts = np.reshape(
        list(selected_counts.values()), (len(selected_counts), len(totals))
    )
    other_counts = np.subtract(totals, counts.sum(axis=0))
    baseline = np.log(
        (other_counts + 0.5) / np.add(totals, 0.5 * (len(selected_counts) + 1))
    )
    log_ratios = np.log((counts + 0.5) / (other_counts + 0.5))
    weights = np.zeros((BUCKETS, len(totals)), int)
    weights[list(selected_counts)] = np.round(
        (log_ratios - log_ratios.mean(axis=1, keepdims=True)) * _STEPS_PER_NAT
    )
    return baseline.tolist(), weights.clip(-_MAX_STEPS, _MAX_STEPS).T.tolist()
