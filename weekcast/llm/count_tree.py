"""Set similarity join within a block, using an R-tree over count vectors (Zhang, Wu, Wang and Xing, 2020).

Tokens are hashed into buckets, and each set is represented by its vector of counts per bucket. The overlap of two sets
is at most the sum of the element-wise minima of their vectors. Computed against a bounding box's upper corner, that
sum is an upper bound on the overlap with every set in the box.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np

FANOUT = 16
MIN_GROUPS = 16
MAX_GROUPS = 1024


def meets_jaccard_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether the overlap gives two sets a Jaccard similarity of at least ``threshold``, in exact arithmetic."""
    return (
        overlap * threshold.denominator
        >= (summed_sizes - overlap) * threshold.numerator
    )


class CountTree:
    """A bulk-loaded R-tree. Each node stores its upper corner and minimum set size, which are used for pruning."""

    def __init__(
        self, count_vectors: np.ndarray, sizes: np.ndarray, members: np.ndarray
    ):
        self.members = _order_by_locality(count_vectors, members)
        self.levels = [(count_vectors[self.members], sizes[self.members])]
        while len(self.levels[-1][1]) > FANOUT:
            upper_corners, min_sizes = self.levels[-1]
            offsets = np.arange(0, len(min_sizes), FANOUT)
            self.levels.append(
                (
                    np.maximum.reduceat(upper_corners, offsets),
                    np.minimum.reduceat(min_sizes, offsets),
                )
            )

    def search(
        self,
        query_vector: np.ndarray,
        size: int,
        threshold: Fraction,
        is_eligible: Callable,
    ) -> np.ndarray:
        """Return the eligible members not pruned by the overlap bound, with the most likely matches first."""
        nodes = np.zeros(1, np.intp)
        for level in reversed(range(len(self.levels))):
            upper_corners, min_sizes = self.levels[level]
            nodes = (FANOUT * nodes[:, None] + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            if level == 0:
                nodes = nodes[is_eligible(self.members[nodes])]
            max_overlap = np.minimum(upper_corners[nodes], query_vector).sum(
                axis=1, dtype=np.int64
            )
            may_match = meets_jaccard_threshold(
                max_overlap, size + np.maximum(min_sizes[nodes], max_overlap), threshold
            )
            nodes = nodes[may_match]
            max_overlap = max_overlap[may_match]
        return self.members[
            nodes[np.argsort(min_sizes[nodes] - 2 * max_overlap, kind="stable")]
        ]


def spanning_links(
    sets: list[np.ndarray],
    labels: np.ndarray,
    probes: np.ndarray,
    targets: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield verified edges that produce the same connected components as all similar (probe, target) pairs.

    Sets with the same label are known to be connected, and pairs that are already connected are skipped. A cluster of
    near duplicates therefore costs about one verification per member.
    """
    sizes, labels = np.array([len(tokens) for tokens in sets]), labels.copy()
    token_ids, count_vectors, n_tokens = _encode_shared_tokens(sets, sizes)
    tree = CountTree(count_vectors, sizes, targets)
    in_probe = np.zeros(n_tokens, bool)
    has_probed = np.zeros(len(sets), bool)
    for probe in probes.tolist():

        def is_eligible(members: np.ndarray, probe: int = probe) -> np.ndarray:
            return (labels[members] != labels[probe]) & ~has_probed[members]

        candidates = tree.search(
            count_vectors[probe], sizes[probe], threshold, is_eligible
        )
        in_probe[token_ids[probe]] = True
        while len(candidates):
            target, candidates = candidates[0], candidates[1:]
            if meets_jaccard_threshold(
                np.count_nonzero(in_probe[token_ids[target]]),
                sizes[probe] + sizes[target],
                threshold,
            ):
                yield probe, target
                labels[labels == labels[target]] = labels[probe]
                candidates = candidates[is_eligible(candidates)]
        in_probe[token_ids[probe]], has_probed[probe] = False, True


def _encode_shared_tokens(
    sets: list[np.ndarray], sizes: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, int]:
    """Return each set's dictionary-encoded tokens, the count vectors and the vocabulary size.

    Tokens that occur in only one set cannot contribute to an overlap and are omitted from the sets and vectors.
    """
    tokens, token_ids, frequency = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequency[token_ids] > 1
    set_ids = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    token_ids = token_ids[is_shared]
    n_buckets = min(max(len(token_ids) // len(sets), MIN_GROUPS), MAX_GROUPS)
    buckets = (tokens % n_buckets).astype(np.intp)[token_ids]
    counts = np.bincount(set_ids * n_buckets + buckets, minlength=len(sets) * n_buckets)
    count_vectors = counts.astype(np.min_scalar_type(counts.max())).reshape(
        len(sets), n_buckets
    )
    return (
        np.split(token_ids, np.searchsorted(set_ids, np.arange(1, len(sets)))),
        count_vectors,
        len(tokens),
    )


def _order_by_locality(vectors: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Order members for tight bounding boxes by splitting on the highest-variance dimension at subtree boundaries."""
    if len(members) <= FANOUT:
        return members
    members = members[
        np.argsort(
            vectors[members, vectors[members].var(axis=0).argmax()], kind="stable"
        )
    ]
    split = 1 << (len(members) - 1).bit_length() - 1
    return np.concatenate(
        [
            _order_by_locality(vectors, members[:split]),
            _order_by_locality(vectors, members[split:]),
        ]
    )
