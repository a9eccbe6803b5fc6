"""Approximate nearest neighbours by cosine similarity, using an inverted file (IVF) index and adaptive dimension scans.

Each vector is assigned to its nearest centroid's list. A query scans its nearest list first to get a k-th best score.
It then scans its other probed lists in parallel, using that score to prune most candidates after their first
dimensions (``dimension_scan``). The number of probes is calibrated against brute-force search, so recall also holds on
unclustered data, at the cost of more probes.

Inputs need ``vec_id`` and ``embedding``; other columns are ignored. Rows with a null id, and vectors that are null,
zero or contain a null or non-finite component, are dropped. Shorter vectors are zero-padded. Rows are deduplicated by
id, keeping the lexicographically smallest vector. The result is empty if there are no queries or no candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.arrays import iter_rows
from weekcast.llm.dimension_scan import (
    BLOCK_DIMENSIONS,
    Vectors,
    to_column_blocks,
    scan_top_k,
    l2_normalise,
)
from weekcast.llm.frames import sample_by_hash
from weekcast.sources.workspace import materialize, scratch

N_NEIGHBOURS = 5
TARGET_RECALL = 0.98
MAX_LISTS = 4096
SAMPLE_ROWS_PER_LIST = 64
SAMPLE_NUMBERS = 1 << 24
KMEANS_PASSES = 10
SHARD_NUMBERS = 1 << 17
QUERIES_PER_BATCH = 1024
MEASURED_QUERIES = 256
NO_MIN_SCORE = -2.0


@dataclass(frozen=True)
class VectorIndex:
    """IVF index: a rotation matrix, list centroids, and one materialized row of column-blocked vectors per shard."""

    rotation: np.ndarray
    centroids: np.ndarray
    shards: DataFrame


def build_index(
    rows: DataFrame, shard_numbers: int = SHARD_NUMBERS, seed: int = 0
) -> VectorIndex:
    """Index all valid rows. Lists are split into shards of about ``shard_numbers`` components, regardless of skew.

    Centroids are fitted on a sample of ``SAMPLE_ROWS_PER_LIST`` rows per list, capped at ``SAMPLE_NUMBERS`` components.
    """
    rng = np.random.default_rng(seed)
    with scratch(rows.sparkSession, "vectors") as store:
        vectors = store(select_valid_vectors(rows))
        n_rows, max_length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        dimensions = BLOCK_DIMENSIONS * math.ceil((max_length or 1) / BLOCK_DIMENSIONS)
        n_lists = min(MAX_LISTS, max(1, math.isqrt(n_rows) // 2))
        sample_size = min(n_lists * SAMPLE_ROWS_PER_LIST, SAMPLE_NUMBERS // dimensions)
        sample = sample_by_hash(vectors, "vec_id", n_rows, sample_size, seed).toArrow()
        centroids = _spherical_kmeans(
            l2_normalise(_to_matrix(sample["vector"], dimensions)), n_lists
        )
        rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]

        assigned = store(
            _with_nearest_lists(vectors, centroids, 1).withColumn(
                "list", F.get("lists", 0)
            )
        )
        shard_counts = assigned.groupBy("list").agg(
            F.ceil(F.count("*") * dimensions / shard_numbers).alias("n_shards")
        )
        sharded = assigned.join(F.broadcast(shard_counts), "list").withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), "n_shards")
        )
        rotation_bc = rows.sparkSession.sparkContext.broadcast(rotation)

        def pack_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            packed = {
                name: [array.tobytes()]
                for name, array in vars(_to_vectors(shard, rotation_bc.value)).items()
            }
            return pa.table(
                {name: shard[name][:1] for name in ("list", "shard", "n_shards")}
                | packed
            )

        schema = "list long, shard long, n_shards long, ids binary, originals binary, blocks binary"
        shards = materialize(
            sharded.groupBy("list", "shard").applyInArrow(pack_shard, schema),
            "vector-index",
        )
    return VectorIndex(rotation, centroids, shards)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = N_NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return up to k approximate neighbours per query: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the double-precision cosine similarity of the original vectors; ties go to the smaller id. A query
    never matches its own id, and must not have more dimensions than the indexed vectors. Queries are distributed to the
    lists in batches and never collected, except for a sample of ``MEASURED_QUERIES`` used to choose enough probes to
    reach ``target_recall``. A query whose nearest list has fewer than k candidates probes every list.
    """
    valid_queries = materialize(select_valid_vectors(queries), "queries")
    n_probes = _estimate_n_probes(index, valid_queries, k, target_recall)
    initial_probes = _with_nearest_lists(valid_queries, index.centroids, 1).withColumn(
        "floor", F.lit(NO_MIN_SCORE)
    )
    initial_top_k = materialize(
        _top_k(_scan_lists(index, initial_probes, k), k), "nearest-in-own-list"
    )

    min_scores = initial_top_k.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("floor")
    )
    bounded = _with_nearest_lists(
        valid_queries.join(min_scores, "vec_id"), index.centroids, n_probes
    )
    unbounded = valid_queries.join(min_scores, "vec_id", "left_anti").withColumn(
        "floor", F.lit(NO_MIN_SCORE)
    )
    probes = bounded.unionByName(
        _with_nearest_lists(unbounded, index.centroids, len(index.centroids))
    )
    extra_candidates = _scan_lists(
        index, probes.withColumn("lists", F.slice("lists", 2, MAX_LISTS)), k
    )
    return _top_k(initial_top_k.drop("rank").unionByName(extra_candidates), k)


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int = N_NEIGHBOURS,
    seed: int = 2,
) -> float:
    """Estimate recall@k of ``results`` on a fresh sample of ``MEASURED_QUERIES`` queries, counting ties as hits."""
    _, ground_truth = _sample_ground_truth(
        index, select_valid_vectors(queries), k, seed
    )
    thresholds = ground_truth.groupBy("query_id").agg(
        F.min("score").alias("bar"), F.count("*").alias("n_true")
    )
    hits = F.count_if(F.col("score") >= F.col("bar") - 1e-12).alias("n_hits")
    hit_counts = (
        thresholds.join(results, "query_id", "left")
        .groupBy("query_id", "n_true")
        .agg(hits)
    )
    n_hits, n_true = hit_counts.agg(F.sum("n_hits"), F.sum("n_true")).first()
    return n_hits / n_true if n_true else 1.0


def select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate to one ``vector`` of doubles per ``vec_id``."""
    vectors = rows.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = F.forall("vector", lambda value: F.abs(value) < math.inf) & F.exists(
        "vector", lambda value: value != 0
    )
    return (
        vectors.filter(F.isnotnull("vec_id") & is_valid)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    matrix = np.zeros((len(column), dimensions))
    matrix[np.arange(dimensions) < column.value_lengths().to_numpy()[:, None]] = (
        column.flatten().to_numpy()
    )
    return matrix


def _to_vectors(rows: pa.Table, rotation: np.ndarray) -> Vectors:
    originals = _to_matrix(rows["vector"], len(rotation))
    return Vectors(
        rows["vec_id"].to_numpy(), originals, to_column_blocks(originals, rotation)
    )


def _unpack_shard(shard: dict) -> Vectors:
    ids = np.frombuffer(shard["ids"], np.int64)
    blocks = np.frombuffer(shard["blocks"], np.float32).reshape(
        -1, len(ids), BLOCK_DIMENSIONS
    )
    return Vectors(ids, np.frombuffer(shard["originals"]).reshape(len(ids), -1), blocks)


def _nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    score_chunks = (
        chunk @ centroids.T
        for chunk in np.split(unit_vectors, range(1024, len(unit_vectors), 1024))
    )
    if count == 1:
        return np.concatenate(
            [scores.argmax(axis=1)[:, None] for scores in score_chunks]
        )
    return np.concatenate(
        [
            np.argsort(-scores, axis=1, kind="stable")[:, :count].copy()
            for scores in score_chunks
        ]
    )


def _spherical_kmeans(unit_vectors: np.ndarray, n_lists: int) -> np.ndarray:
    centroids = (
        np.unique(unit_vectors[:n_lists], axis=0)
        if len(unit_vectors)
        else np.eye(1, unit_vectors.shape[1])
    )
    for _ in range(KMEANS_PASSES):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums, _nearest_centroids(unit_vectors, centroids, 1)[:, 0], unit_vectors
        )
        centroids = l2_normalise(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
    return centroids


def _with_nearest_lists(
    vectors: DataFrame, centroids: np.ndarray, count: int
) -> DataFrame:
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def find_nearest_lists(column: pa.Array) -> pa.Array:
        list_ids = _nearest_centroids(
            l2_normalise(_to_matrix(column, centroids_bc.value.shape[1])),
            centroids_bc.value,
            count,
        )
        return pa.ListArray.from_arrays(
            list_ids.shape[1] * np.arange(len(list_ids) + 1), list_ids.ravel()
        )

    return vectors.withColumn(
        "lists", F.arrow_udf(find_nearest_lists, "array<long>")("vector")
    )


def _scan_lists(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Scan the probed lists for candidates by cogrouping each query batch of a list with each of its shards."""
    probes = materialize(queries, "probes").select(
        "vec_id", "vector", "floor", F.explode("lists").alias("list")
    )
    batch_counts = probes.groupBy("list").agg(
        F.ceil(F.count("*") / QUERIES_PER_BATCH).alias("n_batches")
    )
    tiling = F.broadcast(
        batch_counts.join(index.shards.select("list", "n_shards").distinct(), "list")
    )
    batches = (
        probes.join(tiling, "list")
        .withColumn("batch", F.pmod(F.xxhash64("vec_id"), "n_batches"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)))
        .select(
            F.array("list", "shard", "batch").alias("tile"), "vec_id", "vector", "floor"
        )
    )
    shards = (
        index.shards.join(tiling, "list")
        .withColumn("batch", F.explode(F.sequence(F.lit(0), F.col("n_batches") - 1)))
        .select(
            F.array("list", "shard", "batch").alias("tile"),
            "ids",
            "originals",
            "blocks",
        )
    )
    rotation_bc = queries.sparkSession.sparkContext.broadcast(index.rotation)

    def scan_tile(batch: pa.Table, shard: pa.Table) -> pa.Table:
        candidates = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if len(batch) and len(shard):
            candidates = scan_top_k(
                _to_vectors(batch, rotation_bc.value),
                batch["floor"].to_numpy(),
                _unpack_shard(shard.to_pylist()[0]),
                k,
            )
        return pa.table(list(candidates), ["query_id", "vec_id", "score"])

    tiles = batches.groupBy("tile").cogroup(shards.groupBy("tile"))
    return tiles.applyInArrow(scan_tile, "query_id long, vec_id long, score double")


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), *candidates.columns[1:]
    ).filter(F.col("rank") <= k)


def _sample_ground_truth(
    index: VectorIndex, queries: DataFrame, k: int, seed: int
) -> tuple[pa.Table, DataFrame]:
    """Return a bounded sample of queries and their exact neighbours, with list ids, found by brute-force search."""
    sample = sample_by_hash(
        queries, "vec_id", queries.count(), MEASURED_QUERIES, seed
    ).toArrow()
    query_arrays = sample["vec_id"].to_numpy(), l2_normalise(
        _to_matrix(sample["vector"], len(index.rotation))
    )
    queries_bc = queries.sparkSession.sparkContext.broadcast(query_arrays)

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, unit_vectors = queries_bc.value
        for shard in iter_rows(batches):
            vectors = _unpack_shard(shard)
            scores = unit_vectors @ l2_normalise(vectors.originals).T
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            query_idx, rank = np.nonzero(vectors.ids[top_idx] != query_ids[:, None])
            candidates = (
                query_ids[query_idx],
                vectors.ids[top_idx[query_idx, rank]],
                scores[query_idx, top_idx[query_idx, rank]],
            )
            yield pa.record_batch(
                [*candidates, np.full(len(query_idx), shard["list"])],
                ["query_id", "vec_id", "score", "list"],
            )

    return sample, _top_k(
        index.shards.mapInArrow(
            search_exact, "query_id long, vec_id long, score double, list long"
        ),
        k,
    )


def _estimate_n_probes(
    index: VectorIndex, queries: DataFrame, k: int, target_recall: float
) -> int:
    # Use a different seed from the k-means training sample, whose rows are closer to their centroids than other rows.
    sample, ground_truth = _sample_ground_truth(index, queries, k, seed=1)
    unit_vectors = l2_normalise(_to_matrix(sample["vector"], len(index.rotation)))
    probe_ranks = np.argsort(
        _nearest_centroids(unit_vectors, index.centroids, len(index.centroids)), axis=1
    )
    probe_ranks_by_query = dict(
        zip(sample["vec_id"].to_pylist(), probe_ranks, strict=True)
    )
    required_probes = [
        probe_ranks_by_query[row.query_id][row.list] + 1
        for row in ground_truth.collect()
    ]
    return (
        int(np.quantile(required_probes, target_recall, method="higher"))
        if required_probes
        else 1
    )
