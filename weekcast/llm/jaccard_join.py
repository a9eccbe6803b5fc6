"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

Candidate pairs are found with R-trees over count vectors and then verified against the sets (``count_tree``). A single
tree over the whole corpus would not fit in one task and would prune poorly in so many dimensions, so the sets are first
assigned to candidate groups in a way that keeps every similar pair together:

1. Documents with identical sets are deduplicated into one node.
2. Any two similar sets share a signature (``shingles``). Each signature's leader is the set with the smallest id, and
   all sets with the same leader form a candidate group. Most sets share no signature and need no further processing.
3. Each candidate group is split into blocks of bounded size, and each block is self-joined.
4. In groups with multiple blocks, members outside the group's largest component also probe the other blocks. A large
   cluster of near duplicates is already one component at this point and adds no further cost.

The result is exact up to collisions of 64-bit shingle hashes within a pair.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.components import connected_components
from weekcast.llm.count_tree import spanning_links
from weekcast.llm.exchange import find_shared_keys
from weekcast.llm.frames import (
    document_key,
    top_by_weight,
    salted_join,
    unnest_columns,
    nest_columns,
)
from weekcast.llm.shingles import SignatureGenerator, hash_shingle_set, hash_shingles
from weekcast.llm.words import iter_text_chunks, make_text_udf
from weekcast.sources.workspace import Store, materialize, scratch

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_SHINGLES = 1_000_000
MEMBER_OVERHEAD = 500
COMMON_SIGNATURE_SAMPLE_FRACTION = 0.02
MAX_COMMON_SIGNATURES = 1_000_000


def similarity_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Words are split on ASCII whitespace, with A-Z lower-cased, and a text shorter than a shingle forms a single shingle.
    Documents are linked if their shingle sets have a Jaccard similarity of at least ``threshold``. ``component_id`` is
    the smallest id in the document's connected component, including its own. Texts that are null or have no words are
    never linked.

    Rows are compared by text, so duplicate rows share a component, while rows with the same id but different texts may
    not. Rows with a null id are linked like any other, but nulls are ignored when choosing the component id. Texts are
    not truncated, the threshold is inclusive, other columns are ignored, and empty input gives an empty result.
    """
    assignments = _assign_components(docs, shingle_words, threshold, block_shingles)
    return assignments.select("key.doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, preserving all columns.

    Documents without words are all kept. Rows with the same id and text are deduplicated.
    """
    assignments = _assign_components(docs, shingle_words, threshold, BLOCK_SHINGLES)
    duplicates = (
        assignments.filter(F.col("key") != F.col("keeper")).select("key").distinct()
    )
    return unnest_columns(
        nest_columns(docs, key=document_key())
        .dropDuplicates(["key"])
        .join(duplicates, "key", "left_anti")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float, block_shingles: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``component_id`` and ``keeper`` (its component's canonical key)."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)

    def profile_texts(texts: list[bytes]) -> Iterator[tuple]:
        return (
            (len(shingles), hash_shingle_set(shingles))
            for shingles in hash_shingles(texts, shingle_words)
        )

    profile_udf = make_text_udf(
        lambda: profile_texts,
        "struct<n_shingles long, digest struct<owner long, rest long>>",
    )
    profiles = docs.select(
        document_key().alias("key"), profile_udf("text").alias("set")
    ).select("key", "set.*")
    profiles = materialize(profiles, "shingle-profiles")

    with scratch(docs.sparkSession, "jaccard") as store:
        nodes = store(
            profiles.filter(F.col("n_shingles") > 0)
            .groupBy("digest", "n_shingles")
            .agg(_first_key().alias("key"), F.count("*").alias("n_copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        members = _build_candidate_groups(
            docs, nodes, shingle_words, exact_threshold, store
        )
        sets = store(
            _build_shingle_sets(
                docs,
                nodes.join(members.select("node").distinct(), "node"),
                shingle_words,
            )
        )
        roots = _find_components(members, sets, exact_threshold, block_shingles, store)

        with_roots = nodes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        canonical = store(
            with_roots.groupBy("root").agg(
                _first_key().alias("keeper"), F.count("*").alias("n_nodes")
            )
        )
        digest_lookup = salted_join(
            with_roots, canonical, "root", "n_nodes", F.col("node")
        ).select("digest", "n_copies", "keeper")
        digest_lookup = materialize(digest_lookup, "jaccard-classes")
    assignments = salted_join(
        profiles, digest_lookup, "digest", "n_copies", F.col("key"), "left"
    )
    return assignments.withColumn(
        "component_id", F.coalesce("keeper.doc_id", "key.doc_id")
    )


def _first_key() -> Column:
    return F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]


def _build_candidate_groups(
    docs: DataFrame,
    nodes: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    store_result: Store,
) -> DataFrame:
    """Return (``leader``, ``node``, ``weight``) rows such that any two similar nodes share a leader."""
    spark = docs.sparkSession
    generator = SignatureGenerator(threshold)
    texts = docs.select("text")
    expected_keys = int(
        (nodes.agg(F.sum("n_shingles")).first()[0] or 0) * 1.5 * (1 / threshold - 1)
    )

    def iter_shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        sets = (
            shingles
            for chunk in iter_text_chunks(batch["text"])
            for shingles in hash_shingles(chunk, shingle_words)
        )
        return filter(len, sets)

    def iter_all_signatures(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for shingles in iter_shingle_sets(batch):
            yield hash_shingle_set(shingles)[0], np.concatenate(
                [signatures for signatures, _, _ in generator.groups(shingles)]
            )

    # Boilerplate makes some signatures frequent, so order those last. A sample is enough to find them, because the
    # result is exact for any ordering of the signature groups.
    sampled = texts.sample(COMMON_SIGNATURE_SAMPLE_FRACTION, seed=0)
    signature_counts = (
        find_shared_keys(
            sampled,
            iter_all_signatures,
            int(2 * expected_keys * COMMON_SIGNATURE_SAMPLE_FRACTION),
        )
        .groupBy("key")
        .count()
    )
    frequent = top_by_weight(
        store_result(signature_counts.filter(F.col("count") > 2)),
        "count",
        MAX_COMMON_SIGNATURES,
    )
    common_signatures = spark.sparkContext.broadcast(
        np.sort(frequent.toArrow()["key"].to_numpy().view(np.uint64))
    )

    def iter_selected_signatures(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (
                hash_shingle_set(shingles)[0],
                generator.signatures(shingles, common_signatures.value),
            )
            for shingles in iter_shingle_sets(batch)
        )

    with scratch(spark, "signatures") as store:
        shared_keys = store(
            find_shared_keys(texts, iter_selected_signatures, expected_keys)
        )
        leaders = store(
            shared_keys.groupBy("key").agg(
                F.min("owner").alias("leader"), F.count("*").alias("n_owners")
            )
        )
        members = (
            salted_join(shared_keys, leaders, "key", "n_owners", F.col("owner"))
            .select("leader", "owner")
            .distinct()
        )
        weights = nodes.select(
            "digest.owner",
            "node",
            (F.col("n_shingles") + MEMBER_OVERHEAD).alias("weight"),
        )
        return store_result(members.join(weights, "owner").drop("owner"))


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each node's packed shingles. Rehashing these texts is cheaper than storing shingles for all documents."""

    def pack_shingles(texts: list[bytes]) -> Iterator[bytes]:
        return (shingles.tobytes() for shingles in hash_shingles(texts, shingle_words))

    texts = (
        docs.select(document_key().alias("key"), "text")
        .dropDuplicates(["key"])
        .join(nodes, "key")
    )
    return texts.select(
        "node", make_text_udf(lambda: pack_shingles, "binary")("text").alias("shingles")
    )


def _find_components(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
    store: Store,
) -> DataFrame:
    def find_edges(tiles: DataFrame) -> DataFrame:
        with_shingles = tiles.select(
            "leader", "block", "share", "node", "label", "is_probe", "is_target"
        ).join(sets, "node")
        grouped = with_shingles.groupBy("leader", "block", "share")
        return store(
            grouped.applyInArrow(
                lambda tile: _join_tile(tile, threshold), "a long, b long"
            )
        )

    n_blocks = F.ceil(F.sum("weight") / block_shingles)
    group_sizes = store(
        members.groupBy("leader").agg(
            F.count("*").alias("n_members"), n_blocks.alias("n_blocks")
        )
    )
    block_members = salted_join(
        members, group_sizes, "leader", "n_members", F.col("node")
    )
    block_members = store(
        block_members.withColumn(
            "block", F.pmod(F.xxhash64("leader", "node"), "n_blocks")
        )
    )
    self_join_columns = {
        "share": F.lit(0),
        "label": F.col("node"),
        "is_probe": F.lit(True),
        "is_target": F.lit(True),
    }
    roots = connected_components(
        find_edges(block_members.withColumns(self_join_columns))
    )

    multi_block_members = block_members.filter(F.col("n_blocks") > 1)
    if multi_block_members.isEmpty():
        return roots
    labelled = store(
        multi_block_members.join(roots, "node", "left").withColumn(
            "label", F.coalesce("root", "node")
        )
    )
    return connected_components(
        find_edges(_build_cross_block_tiles(labelled, block_shingles, store)).union(
            roots
        )
    )


def _build_cross_block_tiles(
    labelled: DataFrame, block_shingles: int, store: Store
) -> DataFrame:
    """Shard the members outside each candidate group's largest component, and pair each shard with every block."""
    group_stats = store(
        labelled.groupBy("leader", "n_members", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader", "n_members")
        .agg(
            F.max(F.struct("weight", "label"))["label"].alias("largest"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
                "n_shares"
            ),
        )
        .filter(F.col("n_shares") > 0)
    )
    unresolved = salted_join(
        labelled.drop("n_members"), group_stats, "leader", "n_members", F.col("node")
    )
    targets = unresolved.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
    )
    probes = (
        unresolved.filter(F.col("label") != F.col("largest"))
        .withColumn("share", F.pmod(F.xxhash64("node"), "n_shares"))
        .withColumn(
            "block",
            F.explode(
                F.array_remove(
                    F.sequence(F.lit(0), F.col("n_blocks") - 1), F.col("block")
                )
            ),
        )
    )
    tiles = targets.withColumn("is_probe", F.lit(False)).unionByName(
        probes.withColumn("is_probe", F.lit(True))
    )
    return tiles.withColumn("is_target", ~F.col("is_probe"))


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("node")
    sets = [
        np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in tile["shingles"]
    ]
    probes, targets = (
        np.flatnonzero(tile[flag_col].to_numpy())
        for flag_col in ("is_probe", "is_target")
    )
    pairs = np.array(
        list(
            spanning_links(sets, tile["label"].to_numpy(), probes, targets, threshold)
        ),
        np.intp,
    )
    edges = tile["node"].to_numpy()[pairs.reshape(-1, 2)]
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})
