"""Tests that nearest neighbour search meets its recall target, returns exact scores and handles edge-case vectors."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from weekcast.llm import neighbours, queries
from weekcast.llm.dimension_scan import (
    to_column_blocks,
    prune_candidate_pairs,
    l2_normalise,
)
from weekcast.llm.neighbours import build_index, measure_recall, search
from weekcast.sources.tables import create_small_dataframe


def embeddings(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(["vector", "list", "floor", "score", "rank"], F.lit("mine"))
    )


def collect_by_rank(df) -> dict:
    return {
        (row.query_id, row["rank"]): (row.vec_id, row.score) for row in df.collect()
    }


def recall(actual: dict, expected: dict) -> float:
    actual_scores = {
        (query_id, vec_id): score for (query_id, _), (vec_id, score) in actual.items()
    }
    expected_scores = {
        (query_id, vec_id): score for (query_id, _), (vec_id, score) in expected.items()
    }
    return np.mean(
        [
            actual_scores.get(pair) == pytest.approx(score, abs=1e-12)
            for pair, score in expected_scores.items()
        ]
    )


def test_prunes_distant_candidates_without_reading_later_blocks():
    class ReadCountingArray(np.ndarray):
        n_read = 0

        def take(self, indices, axis):
            ReadCountingArray.n_read += len(indices)
            return np.asarray(self).take(indices, axis)

    rng = np.random.default_rng(0)
    query = rng.normal(size=(1, 256))
    vectors = np.vstack(
        [query + 0.3 * rng.normal(size=(200, 256)), rng.normal(size=(5000, 256))]
    )
    rotation = np.linalg.qr(rng.normal(size=(256, 256)))[0]
    max_sq_distance = (
        ((l2_normalise(vectors[:200]) - l2_normalise(query)) ** 2)
        .sum(axis=1)
        .max(keepdims=True)
    )
    _, candidates = prune_candidate_pairs(
        to_column_blocks(query, rotation),
        to_column_blocks(vectors, rotation).view(ReadCountingArray),
        max_sq_distance,
    )
    assert candidates.max() < 200 and len(candidates) >= 198
    assert ReadCountingArray.n_read < 0.1 * 15 * len(vectors)


@pytest.mark.parametrize("spread", [0.3, 30])
def test_recall_with_sharded_lists_and_batched_queries(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BATCH", 100)
    monkeypatch.setattr(neighbours, "MEASURED_QUERIES", 64)
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 40))[np.arange(3000) % 12]
    vectors = dict(
        enumerate((centroids + spread * rng.normal(size=(3000, 40))).tolist())
    )
    df = embeddings(spark, vectors.items())
    index = build_index(df, shard_numbers=48 * 70)
    queries_df = df.where("vec_id < 300")
    result = search(index, queries_df)
    actual = collect_by_rank(result)
    expected = brute_force.find_nearest_neighbours(vectors, range(300), 5)
    assert index.shards.agg(
        F.sum(F.length("ids") / 8), F.max("n_shards") > 1
    ).first() == (3000, True)
    assert actual.keys() == expected.keys() and recall(actual, expected) >= 0.93
    assert measure_recall(index, queries_df, result) == pytest.approx(
        recall(actual, expected), abs=0.04
    )


def test_ties_between_duplicate_vectors_resolve_to_smallest_ids(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 20))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    actual = collect_by_rank(
        search(
            build_index(df, shard_numbers=32 * 50), df.where("vec_id IN (3, 600)"), k=3
        )
    )
    assert [
        actual[query_id, rank][0] for query_id in (3, 600) for rank in (1, 2, 3)
    ] == [0, 6, 9, 0, 3, 6]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {i: [math.cos(i), math.sin(i)] for i in range(20)}
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    extra_rows = [
        (None, [1.0, 1.0]),
        (1, valid_vectors[1]),
        (2, [9.0, 9.0]),
        (20, [-1e-300]),
        (21, [1e300, 1e300]),
    ]
    df = embeddings(
        spark,
        [*valid_vectors.items(), *enumerate(invalid_vectors, start=100), *extra_rows],
    )
    actual = collect_by_rank(search(build_index(df), df, k=30))
    expected = brute_force.find_nearest_neighbours(
        valid_vectors | {20: [-1, 0], 21: [1, 1]}, range(22), 30
    )
    assert actual.keys() == expected.keys() and recall(actual, expected) == 1


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert search(
        build_index(embeddings(spark, rows)), embeddings(spark, rows)
    ).isEmpty()


def test_query_meets_recall_target_on_sample_embeddings(spark, given_data):
    vectors = (
        pd.read_parquet(f"{given_data}/embeddings.parquet")
        .set_index("vec_id")
        .embedding.to_dict()
    )
    expected = brute_force.find_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    actual = collect_by_rank(queries.nearest_neighbours(spark, given_data))
    assert actual.keys() == expected.keys() and recall(actual, expected) >= 0.9
