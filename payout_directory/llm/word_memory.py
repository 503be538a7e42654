"""A size-bounded cache of per-word results, backed by flat arrays for vectorised lookups."""

from __future__ import annotations

from array import array
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_INDEX_MASK = np.uint64((1 << 32) - 1)
_POSITION_FACTORS = np.random.default_rng(0).integers(1 << 64, size=64, dtype=np.uint64)


class WordCache:
    """Cache of roughly ``capacity`` bytes, counting the words, their values and 16 bytes of overhead per entry.

    Words are looked up by hash and then checked for equality, so a collision costs time but never returns a wrong
    value. The cache is cleared when full, which lets it adapt to a corpus whose language changes between files.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._forget()

    @property
    def nbytes(self) -> int:
        """The cache size in bytes. It exceeds the capacity by at most what the last call added."""
        return self._words.nbytes + self._values.nbytes + self._index.nbytes

    def values(self, words: pa.Array, compute: Callable[[bytes], bytes]) -> pa.Array:
        """Return the value for each of the binary ``words``, calling ``compute`` once per distinct cache miss."""
        if self.nbytes > self.capacity:
            self._forget()
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        hashes = _hashes(encoded.dictionary) & ~_INDEX_MASK
        positions = np.zeros(len(distinct), np.uint64)
        is_miss = np.ones(len(distinct), bool)
        if len(self._index):
            positions = (
                self._index.take(np.searchsorted(self._index, hashes), mode="clip")
                & _INDEX_MASK
            )
            is_miss = pc.not_equal(self._words.take(positions), distinct).to_numpy(
                zero_copy_only=False
            )
        if misses := distinct.filter(is_miss).to_numpy(zero_copy_only=False).tolist():
            self._values.extend([compute(word) for word in misses])
            self._words.extend(misses)
            positions[is_miss] = len(self._index) + np.arange(len(misses))
            entries = np.sort((hashes | positions)[is_miss])
            self._index = np.insert(
                self._index, np.searchsorted(self._index, entries), entries
            )
        return self._values.take(positions).take(encoded.indices)

    def _forget(self) -> None:
        self._words, self._values = _ByteStrings(), _ByteStrings()
        # Sorted entries: the upper 32 bits hold a word's hash, the lower 32 its position in the two lists.
        self._index = np.zeros(0, np.uint64)


class _ByteStrings:
    """An append-only list of byte strings in Arrow's binary layout, extended in place."""

    def __init__(self):
        self._offsets = array("i", [0])
        self._content = bytearray()

    @property
    def nbytes(self) -> int:
        return len(self._offsets) * self._offsets.itemsize + len(self._content)

    def extend(self, strings: list[bytes]) -> None:
        self._offsets.extend(accumulate(map(len, strings), initial=self._offsets.pop()))
        self._content += b"".join(strings)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(pa.binary(), len(self._offsets) - 1, buffers).take(
            indices
        )


def _hashes(words: pa.Array) -> np.ndarray:
    """Hash each word as the sum of its leading bytes, weighted by a random factor per position."""
    prefixes = pc.binary_slice(words, 0, len(_POSITION_FACTORS))
    lengths = pc.binary_length(prefixes).to_numpy()
    ends = np.cumsum(lengths)
    data = np.frombuffer(prefixes.buffers()[2], np.uint8, lengths.sum())
    terms = _POSITION_FACTORS[np.arange(len(data)) - np.repeat(ends - lengths, lengths)]
    terms *= data
    cumulative_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(terms, out=cumulative_sums[1:])
    return cumulative_sums[ends] - cumulative_sums[ends - lengths]
