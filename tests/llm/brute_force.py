"""Reference implementations of the corpus operators, written for clarity and independent of the code under test."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np

ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: str | None, pattern: str = ALPHANUMERIC) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words(text, r"[^\x20\x09-\x0D]+")
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def groups(n_nodes: int, edges) -> list[set[int]]:
    """Return the connected component of each node."""
    component_by_node = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            for node in list(component_by_node[b]):
                component_by_node[node] = component_by_node[a]
    return component_by_node


def find_similar_pairs(sets: list[set], threshold: Fraction) -> list[tuple[int, int]]:
    pairs = combinations([i for i, members in enumerate(sets) if members], 2)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    return [
        (a, b)
        for a, b, overlap in overlaps
        if overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def components(rows: list[tuple], size: int, threshold: Fraction) -> Counter:
    sets = [shingles(row[1], size) for row in rows]
    clusters = groups(len(rows), find_similar_pairs(sets, threshold))
    min_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return Counter(
        (row[0], len(shingle_set), min_id)
        for row, shingle_set, min_id in zip(rows, sets, min_ids, strict=True)
    )


def remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[tuple, bytes]]:
    """Return the removed spans and the remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if ngram_counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        remaining = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append((tuple((run[0], run[-1] + 1) for run in runs), remaining))
    return results


def ppm_bits(
    training_texts: list[bytes], text: bytes, order: int, prefix: bytes
) -> float:
    """Compute the code length in bits under PPM method C with exclusions, one byte at a time."""
    context_counts = defaultdict(Counter)
    for data in (prefix + training_text for training_text in training_texts):
        for i in range(len(prefix), len(data)):
            for size in range(order + 1):
                context_counts[data[i - size : i]][data[i]] += 1
    bits, data = 0.0, prefix + text
    for i in range(len(prefix), len(data)):
        excluded = set()
        for size in range(order, -1, -1):
            counts = {
                byte: n
                for byte, n in context_counts[data[i - size : i]].items()
                if byte not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(data[i], len(counts))
                    / (sum(counts.values()) + len(counts))
                )
            if data[i] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> dict[tuple[int, int], tuple[int, float]]:
    """Return the exact top-k neighbours as a mapping from (query ID, rank) to (neighbour ID, cosine similarity)."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbours = {}
    for query_id in query_ids:
        scores = matrix @ matrix[ids == query_id][0]
        top_k = [i for i in np.lexsort((ids, -scores.round(12))) if ids[i] != query_id][
            :k
        ]
        neighbours |= {
            (query_id, rank): (int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, start=1)
        }
    return neighbours
