"""Language identification by minimum cross-entropy under per-language character n-gram models."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payout_directory.functions.binding import let
from payout_directory.llm import kneser_ney
from payout_directory.llm.corpus import (
    array_sum,
    collection_literal,
    unique_column_name,
)
from payout_directory.llm.tasks import replace_column
from payout_directory.storage import stage

UNDETERMINED = "und"
NGRAM_ORDER = 4
MAX_LANGUAGES = 1000
MAX_NGRAMS = 2_000_000
CALIBRATION_FOLDS = 10
FALSE_REJECTION_RATE = 0.01

# Above roughly this length, cross-entropy within a language varies with topic rather than sampling noise.
_STABLE_ENTROPY_SYMBOLS = 500
_SHARPNESS_CHOICES = [2.0**-exponent for exponent in range(11)]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models with calibration parameters fitted on held-out texts.

    ``typical`` holds each language's median cross-entropy, ``max_surprise`` is the anomaly score threshold for
    rejection, and ``sharpness`` is the inverse temperature of the softmax that produces the score.
    """

    languages: dict[str, kneser_ney.CharModel]
    order: int
    typical: dict[str, float] = field(default_factory=dict)
    max_surprise: float = float("inf")
    sharpness: float = 1.0


def train_language_model(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    max_ngrams: int = MAX_NGRAMS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, without deduplicating rows.

    The models keep at most ``max_ngrams`` n-grams in total. For calibration, a second set is trained with 10% of the
    texts held out, and the threshold is set to reject ``false_rejection_rate`` of that fold. Duplicate texts fall
    into the same fold. If the calibration fold is empty, threshold-based rejection is disabled.
    """
    labelled = docs.select("lang", "text").dropna(subset="lang")
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not languages:
        return LanguageModel({}, order)

    # Language i uses label 2i for training counts and 2i + 1 for calibration counts. Model 2i + 1 is trained on both.
    lang_idx = (
        F.array_position(collection_literal(languages, "array<string>"), F.col("lang"))
        - 1
    )
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    texts = labelled.withColumn(
        "label", (2 * lang_idx + is_held_out.cast("int")).cast("int")
    )
    counts = kneser_ney.count_ngrams(texts, order).withColumn(
        "label", F.expr("explode(sequence(label, label | 1))")
    )
    model_counts = stage(
        counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))
    )
    models = kneser_ney.estimate_models(
        model_counts, order, max_ngrams // (2 * len(languages) * order)
    )
    calibration_model, final_model = (
        LanguageModel(
            {
                lang: models[2 * i + fold]
                for i, lang in enumerate(languages)
                if 2 * i + fold in models
            },
            order,
        )
        for fold in (0, 1)
    )
    return replace(
        _calibrate(
            calibration_model, labelled.filter(is_held_out), false_rejection_rate
        ),
        languages=final_model.languages,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full ``text`` alone, replacing that column with the results.

    * ``lang_pred``: the language with the lowest ``cross_entropy`` in bits per symbol, with ties broken by name.
    * ``score``: its calibrated probability among the known languages.
    * ``rejected``: whether even the best match fits too poorly to trust, as with text in an unknown language.

    Null texts and texts without letters get ``und`` with score 0 and are rejected, as are all texts if the model has
    no languages. No shuffle is needed and duplicate rows are kept. Other columns pass through unless names collide.
    """
    length_col = unique_column_name(docs, "length")
    entropies_col = unique_column_name(docs, "entropies")
    min_entropy = F.when(F.col(length_col) > 0, F.array_min(entropies_col))
    best_lang = F.get(
        _language_names(model),
        F.array_position(entropies_col, min_entropy).cast("int") - 1,
    )
    anomaly_score = _anomaly_score(
        min_entropy, best_lang, F.col(length_col), model.typical
    )
    prediction_cols = {
        "lang_pred": F.coalesce(best_lang, F.lit(UNDETERMINED)),
        "score": F.when(min_entropy.isNull(), 0.0).otherwise(
            1
            / _softmax_denominator(
                F.col(entropies_col), F.col(length_col), model.sharpness
            )
        ),
        "cross_entropy": min_entropy,
        "rejected": min_entropy.isNull()
        | F.coalesce(anomaly_score > model.max_surprise, F.lit(False)),
    }
    return (
        _with_cross_entropies(docs, model, length_col, entropies_col)
        .withColumns(prediction_cols)
        .drop(length_col, entropies_col)
    )


def _with_cross_entropies(
    docs: DataFrame, model: LanguageModel, length_col: str, entropies_col: str
) -> DataFrame:
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        list(model.languages.values())
    )
    order = model.order

    def score_texts(texts: pa.Array) -> list[pa.Array]:
        symbol_counts, entropies = kneser_ney.cross_entropies(
            broadcast_models.value, kneser_ney.as_strings(texts), order
        )
        offsets = np.arange(len(entropies) + 1, dtype=np.int32) * entropies.shape[1]
        return [
            pa.array(symbol_counts),
            pa.ListArray.from_arrays(offsets, entropies.ravel()),
        ]

    return replace_column(
        docs, "text", score_texts, f"{length_col} BIGINT, {entropies_col} ARRAY<DOUBLE>"
    )


def _calibrate(
    model: LanguageModel, held_out: DataFrame, false_rejection_rate: float
) -> LanguageModel:
    """Calibrate on held-out texts. Exact percentiles use rounded values to keep cardinality low at any data size."""
    length = F.col("length")
    entropies = F.col("entropies")
    label_entropy = F.col("own")
    lang_idx = F.array_position(_language_names(model), F.col("lang")).cast("int") - 1
    scored = _with_cross_entropies(held_out, model, "length", "entropies").withColumn(
        "own", F.get(entropies, lang_idx)
    )
    scored = stage(scored.filter("length > 0 AND own IS NOT NULL"))
    medians = dict(
        scored.groupBy("lang").agg(F.median(F.round(label_entropy, 3))).collect()
    )
    if not medians:
        return model
    excess_bits = length * (label_entropy - F.array_min(entropies))
    losses = (
        F.avg(
            choice * excess_bits
            + F.log2(_softmax_denominator(entropies, length, choice))
        )
        for choice in _SHARPNESS_CHOICES
    )
    anomaly_score = (
        F.ceil(_anomaly_score(label_entropy, F.col("lang"), length, medians) * 100)
        / 100
    )
    threshold, *losses = scored.agg(
        F.percentile(anomaly_score, 1 - false_rejection_rate), *losses
    ).first()
    _, sharpness = min(zip(np.round(losses, 6), _SHARPNESS_CHOICES))
    return replace(model, typical=medians, max_surprise=threshold, sharpness=sharpness)


def _language_names(model: LanguageModel) -> Column:
    return collection_literal(list(model.languages), "array<string>")


def _anomaly_score(
    entropy: Column, language: Column, length: Column, medians: dict[str, float]
) -> Column:
    """Return the excess over the language's median cross-entropy, scaled by the expected spread at this length."""
    excess = entropy - F.try_element_at(
        collection_literal(medians, "map<string, double>"), language
    )
    return excess / F.sqrt(F.try_divide(F.lit(1), length) + 1 / _STABLE_ENTROPY_SYMBOLS)


def _softmax_denominator(entropies: Column, length: Column, sharpness: float) -> Column:
    """Sum the temperature-scaled likelihoods of all languages, relative to the most likely one."""

    def sum_likelihoods(min_entropy: Column) -> Column:
        return array_sum(
            F.transform(
                entropies,
                lambda entropy: F.pow(
                    2.0, sharpness * length * (min_entropy - entropy)
                ),
            )
        )

    return let(F.array_min(entropies), sum_likelihoods)
