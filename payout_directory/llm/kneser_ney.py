"""Character-level interpolated Kneser-Ney models, trained with Spark and stored in sorted hash arrays.

Follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998), with one discount
per order.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payout_directory.llm.tasks import (
    Batches,
    equal_runs,
    map_batches,
    concat_ranges,
    utf8_bytes,
)
from payout_directory.operators.joins import join_on, union_all
from payout_directory.storage import stage

# Start-of-text marker. The text itself is lower-cased, with each run of non-letters collapsed to one space.
START = "^"
# Approximate number of Unicode letters. The lowest order backs off to a uniform distribution over them.
ALPHABET_SIZE = 1 << 17
PIECE_CHARS = 1 << 18
CHUNK_CHARS = 1 << 21

_SPACE = ord(" ")
_CASE_FOLD_TABLE = np.zeros(sys.maxunicode + 1, np.uint32)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashTable:
    """Lookup table keyed by sorted 64-bit hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash by binary search, returning ``default`` for missing keys."""
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharModel:
    """Character model: P(char | context) = ``weights``[n-gram] + ``backoffs``[context] * P(char | context[1:])."""

    weights: HashTable
    backoffs: HashTable

    @classmethod
    def from_weights(cls, ngrams: np.ndarray, weights: np.ndarray) -> CharModel:
        """Build a model that uses each context's remaining probability mass as its backoff weight."""
        symbols = ngrams.view(np.uint32).reshape(len(ngrams), -1)
        lengths = np.strings.str_len(ngrams)
        hashes, context_hashes = np.zeros((2, len(ngrams)), np.uint64)
        for length in range(1, symbols.shape[1] + 1):
            mask = lengths == length
            hashes[mask], context_hashes[mask] = _hash(symbols[mask, :length]), _hash(
                symbols[mask, : length - 1]
            )
        sort_idx = np.argsort(hashes)
        contexts, context_idx = np.unique(context_hashes[sort_idx], return_inverse=True)
        backoffs = 1 - np.bincount(context_idx, weights[sort_idx])
        return cls(
            HashTable(hashes[sort_idx], weights[sort_idx]),
            HashTable(contexts, backoffs),
        )


def probabilities(models: Sequence[CharModel], ngrams: np.ndarray) -> np.ndarray:
    """Return P(last code point | preceding code points) for each model and each row of ``ngrams``."""
    probs = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for start in reversed(range(ngrams.shape[1])):
        hashes, ngram_idx = np.unique(_hash(ngrams[:, start:]), return_inverse=True)
        contexts, context_idx = np.unique(
            _hash(ngrams[:, start:-1]), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            model_probs *= model.backoffs.get(contexts, 1.0)[context_idx]
            model_probs += model.weights.get(hashes, 0.0)[ngram_idx]
    return probs


def cross_entropies(
    models: Sequence[CharModel], texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each full text's symbol count and its cross-entropy in bits per symbol under each model."""
    symbol_counts = np.zeros(len(texts), np.int64)
    bits = np.zeros((len(texts), len(models)))
    for text_idx, ngram_idx, ngrams in _iter_ngram_chunks(texts, order):
        symbol_counts += np.bincount(text_idx, minlength=len(texts))
        for model_idx, neg_log_probs in enumerate(
            -np.log2(probabilities(models, ngrams))
        ):
            bits[:, model_idx] += np.bincount(
                text_idx, neg_log_probs[ngram_idx], len(texts)
            )
    return symbol_counts, bits / np.maximum(symbol_counts, 1)[:, None]


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count n-grams in ``text`` per label as ``(label, gram, count)``, pre-aggregating before the shuffle."""

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            for label in pc.unique(batch["label"]):
                label_texts = as_strings(
                    batch["text"].filter(pc.equal(batch["label"], label))
                )
                chunks = [
                    pa.table(
                        {
                            "gram": ngrams.view(f"<U{order}").ravel(),
                            "count": np.bincount(ngram_idx),
                        }
                    )
                    for _, ngram_idx, ngrams in _iter_ngram_chunks(label_texts, order)
                ]
                if chunks:
                    totals = (
                        pa.concat_tables(chunks)
                        .group_by("gram", use_threads=False)
                        .aggregate([("count", "sum")])
                    )
                    labels = pa.repeat(label, len(totals))
                    counts = pa.table(
                        {
                            "label": labels,
                            "gram": totals["gram"],
                            "count": totals["count_sum"],
                        }
                    )
                    yield from counts.to_batches()

    partial_counts = map_batches(
        texts.select("label", "text"),
        count_partition,
        "label INT, gram STRING, count BIGINT",
    )
    return partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))


def estimate_models(
    counts: DataFrame, order: int, max_ngrams: int
) -> dict[int, CharModel]:
    """Estimate one model per ``label`` from n-gram counts.

    Each order of each model is pruned to at most its ``max_ngrams`` most frequent n-grams, which bounds the collect
    and broadcast size. Pruned probability mass goes to the backoff weight, so every distribution still sums to one.
    """
    counts_by_order = [counts]
    for _ in range(order - 1):
        counts_by_order.append(
            counts_by_order[-1]
            .groupBy("label", F.expr("substring(gram, 2) AS gram"))
            .count()
        )
    derived_cols = {
        "order": F.length("gram"),
        "context": F.expr("left(gram, length(gram) - 1)"),
    }
    ngrams = stage(union_all(counts_by_order).withColumns(derived_cols))

    # Four buckets per doubling limit a histogram to a few hundred rows. Counts 1 and 2 each get their own bucket.
    buckets = ngrams.groupBy("label", "order", F.floor(4 * F.log2("count")))
    histogram = buckets.agg(F.count("*").alias("grams"), F.min("count").alias("count"))
    cumulative_ngrams = F.sum("grams").over(
        Window.partitionBy("label", "order").orderBy(F.desc("count"))
    )
    # Add one to the numbers of n-grams seen once and twice so that the discount always lies between 0 and 1.
    n1, n2 = (
        F.expr(f"1 + sum(IF(count = {frequency}, grams, 0))") for frequency in (1, 2)
    )
    order_params = (
        histogram.withColumn("fits", cumulative_ngrams <= max_ngrams)
        .groupBy("label", "order")
        .agg(
            (n1 / (n1 + 2 * n2)).alias("discount"),
            F.expr("min(IF(fits, count, NULL)) AS min_count"),
        )
    )
    context_totals = ngrams.groupBy("label", "context").agg(
        F.sum("count").alias("total")
    )
    frequent_ngrams = join_on(ngrams, order_params, ["label", "order"]).where(
        "count >= min_count"
    )
    with_totals = join_on(frequent_ngrams, context_totals, ["label", "context"])
    weights = (
        with_totals.selectExpr("label", "gram", "(count - discount) / total AS weight")
        .toArrow()
        .to_pandas()
    )
    return {
        label: CharModel.from_weights(
            rows["gram"].to_numpy(f"<U{order}"), rows["weight"].to_numpy()
        )
        for label, rows in weights.groupby("label")
    }


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing nulls and texts without letters with an empty string."""
    decoded = (text.decode(errors="replace") for text in utf8_bytes(texts))
    return [text if any(map(str.isalpha, text)) else "" for text in decoded]


def _iter_ngram_chunks(
    texts: list[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per chunk, each symbol's text index, the index of the n-gram ending at it, and the distinct n-grams.

    Very long texts are split into consecutive pieces to bound memory usage.
    """
    piece_offsets = [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(0, len(text), PIECE_CHARS)
    ]
    sizes = [min(len(texts[i]) - offset, PIECE_CHARS) for i, offset in piece_offsets]
    for start, end in equal_runs(np.cumsum(sizes) // CHUNK_CHARS):
        pieces = [
            f"{' ' * (order - 1)}{texts[i][offset : offset + PIECE_CHARS]} "
            for i, offset in piece_offsets[start:end]
        ]
        lengths = np.array([len(piece) for piece in pieces])
        symbols = _normalize_code_points(
            np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        )
        is_letter = symbols != _SPACE
        is_target = is_letter | np.roll(is_letter, 1)
        pad_starts = np.cumsum(lengths) - lengths
        symbols[concat_ranges(pad_starts, pad_starts + order - 1)] = ord(START)
        symbols = symbols[is_target | (symbols == ord(START))]

        windows = np.lib.stride_tricks.sliding_window_view(
            np.append(symbols, np.uint32(ord(START))), order
        )
        target_rows = np.flatnonzero(windows[:, -1] != ord(START))
        ngram_idx, unique_hashes = pd.factorize(_hash(windows)[target_rows])
        unique_rows = np.zeros(len(unique_hashes), np.intp)
        unique_rows[ngram_idx] = target_rows
        text_idx = np.repeat(
            [i for i, _ in piece_offsets[start:end]],
            np.add.reduceat(is_target, pad_starts, dtype=np.intp),
        )
        yield text_idx, ngram_idx, np.ascontiguousarray(windows[unique_rows])


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lower-case letters and marks and map everything else to a space. The lookup table is populated lazily."""
    folded = _CASE_FOLD_TABLE[code_points]
    if folded.all():
        return folded
    for code_point in np.unique(code_points[folded == 0]).tolist():
        _CASE_FOLD_TABLE[code_point] = (
            ord(chr(code_point).lower()[0])
            if unicodedata.category(chr(code_point))[0] in "LM"
            else _SPACE
        )
    return _CASE_FOLD_TABLE[code_points]


def _hash(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        hashes *= _GOLDEN_RATIO_64
        hashes += symbols
    return hashes
