"""Nearest-neighbour scan with incremental distance computation and early pruning (Gao and Long, 2023).

After a random rotation, the first d of D dimensions are an unbiased sample: they account for about d / D of a squared
distance. After each block of dimensions, the partial distance is used to test the hypothesis that a candidate is as
close as the query's k-th nearest neighbour. If it is rejected, the candidate's remaining blocks are skipped.
"""

from dataclasses import dataclass

import numpy as np

from weekcast.llm.arrays import mark_run_starts

BLOCK_DIMENSIONS = 16
SIGNIFICANCE = 2.1
ROUNDING = 1e-5
CANDIDATE_BATCH_ROWS = 128
SCORING_BATCH_PAIRS = 4096


@dataclass(frozen=True)
class Vectors:
    """Ids, the original vectors, and their rotated unit vectors as ``blocks[block, row, dimension]``."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: np.ndarray


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length, without overflow and independently of the other rows."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def to_column_blocks(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Normalise and rotate the vectors, storing each block of dimensions contiguously for all rows."""
    rotated = (l2_normalise(vectors) @ rotation).astype(np.float32)
    return np.ascontiguousarray(
        rotated.reshape(len(vectors), -1, BLOCK_DIMENSIONS).transpose(1, 0, 2)
    )


def prune_candidate_pairs(
    queries: np.ndarray, candidates: np.ndarray, max_sq_dists: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices that pass every test against the query's maximum squared distance."""
    n_dims = BLOCK_DIMENSIONS * np.arange(1, len(queries) + 1)
    max_ratios = np.minimum(
        1, n_dims / n_dims[-1] * (1 + SIGNIFICANCE / np.sqrt(n_dims)) ** 2
    )
    sq_norm_sums = (queries[0] ** 2).sum(axis=1)[:, None] + (candidates[0] ** 2).sum(
        axis=1
    )
    partial_sq_dists = sq_norm_sums - 2 * queries[0] @ candidates[0].T
    query_idx, cand_idx = np.nonzero(
        partial_sq_dists <= max_sq_dists[:, None] * max_ratios[0] + ROUNDING
    )
    partial_sq_dists = partial_sq_dists[query_idx, cand_idx]
    for block in range(1, len(queries)):
        diffs = queries[block].take(query_idx, axis=0) - candidates[block].take(
            cand_idx, axis=0
        )
        partial_sq_dists += np.einsum("ij,ij->i", diffs, diffs)
        may_match = (
            partial_sq_dists <= max_sq_dists[query_idx] * max_ratios[block] + ROUNDING
        )
        query_idx = query_idx[may_match]
        cand_idx = cand_idx[may_match]
        partial_sq_dists = partial_sq_dists[may_match]
    return query_idx, cand_idx


def scan_top_k(
    queries: Vectors, min_scores: np.ndarray, candidates: Vectors, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query ids, candidate ids and exact cosine similarities of each query's top k matches.

    Candidates that score below the query's minimum or have the query's own id are excluded. Candidates are processed
    in batches, and each batch is pruned against the k-th best score so far.
    """
    min_scores = min_scores.copy()
    query_vecs = l2_normalise(queries.originals)
    cand_vecs = l2_normalise(candidates.originals)
    query_idx = np.empty(0, np.intp)
    cand_idx = np.empty(0, np.intp)
    scores = np.empty(0)
    for offset in range(0, len(cand_vecs), CANDIDATE_BATCH_ROWS):
        new_query_idx, new_cand_idx = prune_candidate_pairs(
            queries.blocks,
            candidates.blocks[:, offset : offset + CANDIDATE_BATCH_ROWS],
            2 - 2 * min_scores,
        )
        new_cand_idx = new_cand_idx + offset
        batches = (
            slice(start, start + SCORING_BATCH_PAIRS)
            for start in range(0, len(new_query_idx), SCORING_BATCH_PAIRS)
        )
        scores = np.concatenate(
            [
                scores,
                *(
                    (
                        query_vecs[new_query_idx[batch]]
                        * cand_vecs[new_cand_idx[batch]]
                    ).sum(axis=1)
                    for batch in batches
                ),
            ]
        )
        query_idx = np.concatenate([query_idx, new_query_idx])
        cand_idx = np.concatenate([cand_idx, new_cand_idx])

        valid = np.flatnonzero(
            (scores >= min_scores[query_idx])
            & (queries.ids[query_idx] != candidates.ids[cand_idx])
        )
        valid = valid[
            np.lexsort(
                (candidates.ids[cand_idx[valid]], -scores[valid], query_idx[valid])
            )
        ]
        rank = np.arange(len(valid))
        rank -= np.maximum.accumulate(rank * mark_run_starts(query_idx[valid]))
        min_scores[query_idx[valid[rank == k - 1]]] = scores[valid[rank == k - 1]]
        query_idx = query_idx[valid[rank < k]]
        cand_idx = cand_idx[valid[rank < k]]
        scores = scores[valid[rank < k]]
    return queries.ids[query_idx], candidates.ids[cand_idx], scores
