"""Word shingling and a MinHash LSH forest for generating candidate pairs.

Based on Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from payout_directory.llm.tasks import concat_ranges

# A path packs one label per level into a non-negative long, with the first level in the highest bits. Sorted paths
# therefore form a prefix trie in which the paths under any node are contiguous.
LEVELS = 7
LABEL_BITS = 9

_SHINGLES_PER_BATCH = 512
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct 64-bit hashes of lower-cased ``width``-word shingles. Shorter texts form one shingle."""
    lowered = text.decode(errors="replace").lower().encode()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lowered.split()), np.uint64)
    width = min(width, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ word_hashes[offset : offset + len(hashes)]
        ) * _GOLDEN_RATIO_64
        hashes ^= hashes >> 32
    hashes.sort()
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


@dataclass(frozen=True)
class LshForest:
    """Forest of ``trees`` MinHash tries that finds a pair at ``threshold`` with probability at least ``recall``."""

    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, but is {self.threshold}"
            )
        if self.recall_at(self.threshold, 1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
            )

    def recall_at(
        self, similarity: float | np.ndarray, depth: int
    ) -> float | np.ndarray:
        """Return the probability that two sets of this similarity share a ``depth``-label prefix in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @cached_property
    def shortest_prefix(self) -> int:
        """The minimum search depth: the deepest level that meets the target recall at the similarity threshold."""
        return next(
            depth
            for depth in range(LEVELS, 0, -1)
            if self.recall_at(self.threshold, depth) >= self.recall
        )

    def paths(self, shingle_set: np.ndarray) -> np.ndarray:
        """Return the set's path in each tree. Each label is the low bits of one MinHash value."""
        multipliers, offsets = self._permutations
        minhashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
        hashes32 = shingle_set.astype(np.uint32)
        for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
            permuted = hashes32[start : start + _SHINGLES_PER_BATCH, None] * multipliers
            permuted += offsets
            np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
        labels = minhashes.reshape(self.trees, LEVELS).astype(np.int64) % (
            1 << LABEL_BITS
        )
        return (labels << LABEL_BITS * np.arange(LEVELS)).sum(axis=1)

    def candidates(
        self, paths: np.ndarray, other_paths: np.ndarray, min_similarity: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidate pairs by matching progressively shorter prefixes across all trees.

        ``min_similarity`` holds the lowest similarity at which each pair could match, or NaN if it cannot. A set's
        search moves up a level only while the expected recall for a match not yet found is below ``recall``.
        """
        sort_idx = np.argsort(other_paths, axis=None)
        trie = other_paths.ravel()[sort_idx]
        set_idx = sort_idx // self.trees
        is_candidate = np.zeros(min_similarity.shape, bool)
        active = np.arange(len(paths))
        for depth in range(LEVELS, self.shortest_prefix - 1, -1):
            suffix_mask = (1 << LABEL_BITS * (LEVELS - depth)) - 1
            prefixes = paths[active].ravel() & ~suffix_mask
            starts = np.searchsorted(trie, prefixes)
            ends = np.searchsorted(trie, prefixes | suffix_mask, "right")
            is_candidate[
                np.repeat(active.repeat(self.trees), ends - starts),
                set_idx[concat_ranges(starts, ends)],
            ] = True
            min_unmatched = np.fmin.reduce(
                min_similarity, axis=1, where=~is_candidate, initial=1.0
            )
            active = np.flatnonzero(self.recall_at(min_unmatched, depth) < self.recall)
            if not len(active):
                break
        return is_candidate & ~np.isnan(min_similarity)

    def weakest_links(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the lowest attainable similarity that meets the threshold for each pair of set sizes, or NaN."""
        size_sums = sizes[:, None] + other_sizes
        min_overlap = np.ceil(size_sums * self.threshold / (1 + self.threshold) - 1e-6)
        is_feasible = min_overlap <= np.minimum(sizes[:, None], other_sizes)
        return np.where(is_feasible, min_overlap / (size_sums - min_overlap), np.nan)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        seeds = np.array(
            [
                xxhash.xxh3_64_intdigest(b"", seed)
                for seed in range(self.trees * LEVELS)
            ],
            np.uint64,
        )
        return (seeds >> 32).astype(np.uint32) | 1, seeds.astype(np.uint32)
