"""Quality filtering: per-document text metrics and removal of boilerplate lines repeated across a host's documents."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payout_directory.functions.binding import let
from payout_directory.functions.text import fill_missing
from payout_directory.llm.corpus import (
    WORD,
    array_sum,
    broadcast_if_small,
    row_key,
    split_words,
    unique_column_name,
    with_struct_fields,
)
from payout_directory.operators.joins import join_on
from payout_directory.storage import stage

SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 3

# Enough bits for any word position in the largest string that Spark can hold.
_POSITION_BITS = 30
_IRREGULAR_SPACE = r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering and boilerplate detection.

    A line is boilerplate on a host if the number of the host's distinct texts containing it exceeds the allowance:
    ``line_share`` of the host's distinct texts, clamped between ``min_allowance`` and ``max_allowance``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_share: float = 0.005
    min_allowance: int = 4
    max_allowance: int = 200
    max_removed_share: float = 0.5


def evaluate_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``text_metrics`` fields and quality results to each row of ``docs`` (``doc_id``, ``text``, ``host_col``).

    * ``base_failed``: the text is too short or too repetitive.
    * ``clean_text``, ``n_removed_lines``, ``n_removed_words``: the text without boilerplate lines, and removal counts.
    * ``depleted``: more than ``max_removed_share`` of the words were removed. ``kept``: neither failed nor depleted.

    Identical texts and duplicate rows count as one document and get the same result, so duplication alone never makes
    a line boilerplate. A null host is treated like any other host, and null ids have no effect. Null or empty texts
    have no words, fail, and are left unchanged. Texts are measured in full regardless of length. Existing columns with
    these names are overwritten.
    """
    key_col = unique_column_name(docs, "key")
    removed_col = unique_column_name(docs, "removed")
    join_key = row_key().withField("host", F.xxhash64(host_col))
    detected = _find_boilerplate(
        docs.select(join_key.alias("key"), "text"), rules
    ).toDF(key_col, removed_col)
    boilerplate = broadcast_if_small(stage(detected), F.array_size(removed_col))
    joined = (
        with_struct_fields(docs, text_metrics("text"))
        .withColumn(key_col, join_key)
        .join(boilerplate, key_col, "left")
    )

    removed_lines = F.col(removed_col)
    n_words = F.col("n_words")
    n_removed_words = F.coalesce(array_sum(removed_lines["words"], "long"), F.lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    exceeds_removal_limit = n_removed_words > rules.max_removed_share * n_words
    result_columns = {
        "base_failed": base_failed,
        "clean_text": F.when(removed_lines.isNull(), F.col("text")).otherwise(
            _remove_lines("text", removed_lines["place"])
        ),
        "n_removed_lines": F.coalesce(F.array_size(removed_lines), F.lit(0)).cast(
            "long"
        ),
        "n_removed_words": n_removed_words,
        "depleted": exceeds_removal_limit,
        "kept": ~base_failed & ~exceeds_removal_limit,
    }
    return joined.withColumns(result_columns).drop(key_col, removed_col)


def filter_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass ``evaluate_quality``, with boilerplate removed from ``text`` and other columns intact."""
    nested = docs.select(
        "doc_id",
        "text",
        F.col(host_col).alias("host"),
        F.struct("*").dropFields("text").alias("rest"),
    )
    valid_docs = evaluate_quality(nested, "host", rules).filter("kept")
    return valid_docs.select("rest.*", F.col("clean_text").alias("text")).to(
        docs.schema.toNullable()
    )


def text_metrics(text: Column | str) -> Column:
    """Return a struct of counts over the full text, all 0 for null.

    * ``n_words``, ``word_chars``: the number of words and their total length in code points.
    * ``n_symbols``: characters that match ``SYMBOL``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once.
    """
    text = fill_missing(text, "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.array_size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": let(
                lines,
                lambda arr: F.array_size(arr) - F.array_size(F.array_distinct(arr)),
            ),
            "n_repeat_words": F.when(
                F.array_size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), compute_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sort truncated hashes to find candidates, then sort those by text to verify."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def pack_hash_and_position(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    hashed = F.transform(
        F.sequence(F.lit(0), F.array_size(words) - WINDOW_WORDS), pack_hash_and_position
    )
    candidates = _filter_duplicate_keys(
        hashed, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    starts = _filter_duplicate_keys(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["words"]
    )["start"]
    covered_positions = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + WINDOW_WORDS - 1))
    )
    return F.array_size(F.array_distinct(covered_positions))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (key(item) == key(F.get(ordered, i - 1)))
            | (key(item) == key(F.get(ordered, i + 1))),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)


def _find_boilerplate(keyed_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """For each ``key`` with boilerplate, return the position (``place``) and word count (``words``) of those lines."""
    lines = stage(_hash_lines(keyed_docs))
    texts_per_host = (
        lines.select("host", "key.text_hash")
        .distinct()
        .groupBy("host")
        .agg(F.count("*").alias("texts"))
    )
    doc_frequencies = (
        lines.select("host", "line", "key.text_hash")
        .distinct()
        .groupBy("host", "line")
        .count()
    )
    candidates = join_on(
        doc_frequencies.filter(F.col("count") > rules.min_allowance),
        texts_per_host,
        ["host"],
    )
    boilerplate = candidates.filter(
        F.col("count")
        > F.least(F.col("texts") * rules.line_share, F.lit(rules.max_allowance))
    )
    matched_lines = join_on(
        lines, stage(boilerplate.select("host", "line")), ["host", "line"], "left_semi"
    )
    return matched_lines.groupBy("key").agg(F.collect_set(F.struct("place", "words")))


def _hash_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return one narrow row per non-blank line. Lines that differ only in case, whitespace or digits share a hash."""
    normalized = F.regexp_replace(
        F.regexp_replace(F.lower("text"), _IRREGULAR_SPACE, " "), "[0-9]", "0"
    )
    lines = keyed_docs.select(
        "key", F.posexplode(F.split(normalized, "\n")).alias("place", "line")
    )
    line = F.trim("line")
    n_words = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
    non_blank_lines = lines.filter(line != "")
    return non_blank_lines.select(
        "key",
        "key.host",
        "place",
        F.xxhash64(line).alias("line"),
        n_words.alias("words"),
    )


def _remove_lines(text_col: str, positions: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return let(F.split(text_col, "\n"), join_remaining)
