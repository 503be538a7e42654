"""Tests for character n-gram models against the Kneser-Ney formula, and language identification on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from payout_directory.llm import kneser_ney
from payout_directory.llm.language_id import identify_languages, train_language_model
from tests.llm.support import (
    collect_by_id,
    documents,
    preserves_colliding_columns,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.support import assert_rows

# Synthetic languages that use the same letters in different orders.
SYLLABLES = {
    "ka": "ka to mi su ne",
    "ak": "ak ot im us en",
    "sk": "ska stu kni ome mte",
}
TRAINING_TEXTS = [
    "The cat, the HAT & the bat!",
    "That é-cat sat 42 times.",
    "the the the",
    "12",
    None,
]


def generate_language_text(language, seed, num_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def trigrams(text):
    padded = "^^" + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())
    )
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_probability(trigram):
    counts_by_order = [
        Counter(ngram for text in TRAINING_TEXTS for ngram in trigrams(text))
    ]
    for _ in range(2):
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    probability = 1 / kneser_ney.ALPHABET_SIZE
    for order, counts in enumerate(counts_by_order, start=1):
        n1, n2 = (1 + list(counts.values()).count(frequency) for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        if successor_counts := [
            count for ngram, count in counts.items() if ngram[:-1] == trigram[-order:-1]
        ]:
            discounted_count = max(counts[trigram[-order:]] - discount, 0)
            probability = (
                discounted_count + discount * len(successor_counts) * probability
            ) / sum(successor_counts)
    return probability


def fit_ngram_model(spark, max_ngrams):
    training_df = table(
        spark, "label INT, text STRING", [(0, text) for text in TRAINING_TEXTS]
    )
    return kneser_ney.estimate_models(
        kneser_ney.count_ngrams(training_df, 3), 3, max_ngrams
    )[0]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, generate_language_text(language, seed, 3 + seed % 60), language)
        for language in SYLLABLES
        for seed in range(400)
    ]
    return train_language_model(
        documents(
            spark, [*rows, (1, "unlabelled"), (2, None, "ka"), (3, "123", "digits")]
        )
    )


def test_cross_entropy_matches_interpolated_kneser_ney(spark):
    texts = ["the bat sat", "  Zebra?! éa", "x"]
    symbol_counts, entropies = kneser_ney.cross_entropies(
        [fit_ngram_model(spark, 1000)], texts, 3
    )
    assert symbol_counts.tolist() == [len(trigrams(text)) for text in texts]
    expected = [
        np.mean(
            [-math.log2(reference_probability(trigram)) for trigram in trigrams(text)]
        )
        for text in texts
    ]
    assert entropies.ravel() == pytest.approx(expected)


def test_pruned_model_respects_size_limit_and_probabilities_sum_to_one(spark):
    pruned_model = fit_ngram_model(spark, 8)
    assert len(pruned_model.weights.hashes) <= 3 * 8
    for context in ("th", "^^", "qq"):
        ngrams = np.array(
            [
                [*map(ord, context), symbol]
                for symbol in range(1, kneser_ney.ALPHABET_SIZE + 1)
            ],
            np.uint32,
        )
        assert kneser_ney.probabilities([pruned_model], ngrams).sum() == pytest.approx(
            1
        )


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, model):
    rows = [
        (seed, generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(1000, 1100)
    ]
    rows += [(-1, generate_text(1, 40)), (-2, "совсем другой язык")]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert predictions_df.filter(
        "lang != lang_pred OR NOT score BETWEEN 0 AND 1"
    ).isEmpty()
    assert (
        predictions_df.filter("lang IS NOT NULL AND (rejected OR score < 0.9)").count()
        <= 15
    )
    assert_rows(predictions_df.filter("lang IS NULL"), [(True,)] * 2, "rejected")


def test_handles_edge_cases_and_scores_long_texts_without_truncation(spark, model):
    long_text = (
        generate_language_text("ka", 1, 60_000)
        + " "
        + generate_language_text("sk", 2, 100) * 4000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ ́ ?!"),
        (4, long_text),
        (None, generate_language_text("ak", 3)),
        (None, generate_language_text("ak", 3)),
    ]
    docs = with_colliding_columns(documents(spark, rows), "score")
    predictions_df = identify_languages(docs, model)
    actual = collect_by_id(predictions_df)
    assert {
        (actual[doc_id].lang_pred, actual[doc_id].score, actual[doc_id].rejected)
        for doc_id in (1, 2, 3)
    } == {("und", 0, True)}
    assert (actual[4].lang_pred, actual[None].lang_pred) == ("sk", "ak")
    assert preserves_colliding_columns(predictions_df) and predictions_df.count() == 6
    assert identify_languages(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0)), ([(1, "same", "zz"), (2, "same", "aa")], ("aa", 0.5))],
)
def test_handles_empty_training_set_and_tied_scores(spark, rows, expected):
    predictions_df = identify_languages(
        documents(spark, [(1, "some text")]),
        train_language_model(documents(spark, rows)),
    )
    assert_rows(predictions_df, [expected], "lang_pred", "score")
