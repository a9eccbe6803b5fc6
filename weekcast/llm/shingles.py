"""Build word shingle sets and signatures such that any two similar sets share at least one signature.

The shingles of both sets are hashed into the same groups. Sets that differ in at most d shingles differ in at most d
groups, so under any common ordering, the first d + 1 groups of each include one that is identical in both (Arasu, Ganti
and Kaushik, 2006). A signature is the hash of a group. Because it covers several shingles, unrelated texts rarely
share one, even when individual shingles are frequent.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import xxhash

from weekcast.llm.arrays import search_sorted, mix64, mark_run_starts
from weekcast.llm.words import NOT_WHITESPACE, Words, compute_ngram_hashes

SIZE_CLASS_GROWTH = 1.5
GROUP_HEADROOM_FACTOR = 1.25


def hash_shingles(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. A text of 1 to ``size`` words has one shingle."""
    words = Words.of(texts, NOT_WHITESPACE)
    positions, bounds = words.spaced(size)
    word_hashes = np.zeros(bounds[-1], np.uint64)
    word_hashes[positions] = words.hashes()
    ngram_hashes = compute_ngram_hashes(word_hashes, size)
    for start, n_words in zip(bounds[:-1].tolist(), words.counts.tolist(), strict=True):
        shingles = np.sort(
            ngram_hashes[start : start + max(n_words - size + 1, min(n_words, 1))]
        )
        yield shingles[mark_run_starts(shingles)]


def hash_shingle_set(shingles: np.ndarray) -> tuple[int, int]:
    """Return the 128-bit hash of a shingle set as two signed 64-bit integers."""
    return tuple(
        np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), "<i8").tolist()
    )


class SignatureGenerator:
    """Generate signatures for a Jaccard threshold. Pairs match on the groups of the smaller set's size class."""

    def __init__(self, threshold: Fraction):
        self.shared = threshold.numerator
        self.whole = threshold.denominator
        self.class_starts = [1]
        while self.class_starts[-1] < 2**32:
            self.class_starts.append(
                math.ceil(self.class_starts[-1] * SIZE_CLASS_GROWTH)
            )

    def groups(
        self, shingles: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield group signatures, group sizes and the maximum number of differing groups per applicable size class."""
        size = len(shingles)
        tolerance = self.whole - self.shared
        if not size:
            return
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        min_match_size = -(-size * self.shared // self.whole)
        max_match_size = size * self.whole // self.shared
        min_class, own_class = (
            bisect_right(self.class_starts, count) for count in (min_match_size, size)
        )
        for size_class in range(min_class, own_class + 1):
            class_max_size = self.class_starts[size_class] - 1
            n_groups = math.ceil(
                GROUP_HEADROOM_FACTOR * (class_max_size * tolerance // self.shared + 1)
            )
            lower_bounds = np.arange(n_groups, dtype=np.uint64) * np.uint64(
                2**64 // n_groups
            )
            edges = np.append(np.searchsorted(shingles, lower_bounds), size)
            signatures = mix64(
                prefix_sums[edges[1:]]
                - prefix_sums[edges[:-1]]
                + lower_bounds
                + np.uint64(size_class)
            )
            match_size = class_max_size if size > class_max_size else max_match_size
            yield signatures, edges[1:] - edges[:-1], (
                size + match_size
            ) * tolerance // (self.whole + self.shared)

    def signatures(
        self, shingles: np.ndarray, frequent_signatures: np.ndarray
    ) -> np.ndarray:
        """Return a set's prefix signatures, ranking larger groups first and the sorted ``frequent_signatures`` last."""
        prefixes = [np.empty(0, np.uint64)]
        for signatures, counts, max_differences in self.groups(shingles):
            counts[search_sorted(frequent_signatures, signatures)[1]] = -1
            prefixes.append(
                signatures[np.argsort(-counts, kind="stable")[: max_differences + 1]]
            )
        return np.concatenate(prefixes)
