"""Tests for the size-bounded word cache."""

import random

import numpy as np
import pyarrow as pa
import pytest

from payout_directory.llm import word_memory
from payout_directory.llm.word_memory import WordCache


def double_with_cache(cache, words, cache_misses=None):
    def compute(word):
        if cache_misses is not None:
            cache_misses.append(word)
        return word * 2

    return cache.values(pa.array(words, pa.binary()), compute).to_pylist()


def test_computes_each_word_once():
    cache, cache_misses = WordCache(1 << 20), []
    for words in (
        [],
        [b""],
        [b"ab", b"ba", b"ab"],
        [b"ba", b"", b"\xff" * 1000],
        [b"\xff" * 1000, b"ab"],
        [],
    ):
        assert double_with_cache(cache, words, cache_misses) == [
            word * 2 for word in words
        ]
    assert cache_misses == [b"", b"ab", b"ba", b"\xff" * 1000]


@pytest.mark.parametrize("colliding", [False, True])
def test_values_are_correct_and_cache_size_is_bounded(colliding, monkeypatch):
    if colliding:
        monkeypatch.setattr(
            word_memory, "_hashes", lambda words: np.zeros(len(words), np.uint64)
        )
    cache, rng = WordCache(5000), random.Random(1)
    for _ in range(200):
        words = [bytes(rng.choices(b"\0abc", k=rng.randrange(7))) for _ in range(40)]
        assert double_with_cache(cache, words) == [word * 2 for word in words]
        assert cache.nbytes <= cache.capacity + sum(
            16 + 3 * len(word) for word in words
        )


def test_cache_is_usable_after_failed_computation():
    cache = WordCache(1 << 20)
    with pytest.raises(KeyError):
        cache.values(pa.array([b"a", b"b"]), {b"a": b"aa"}.__getitem__)
    assert double_with_cache(cache, [b"b", b"a"]) == [b"bb", b"aa"]
