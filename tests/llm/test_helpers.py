"""Tests for the helpers shared by the corpus operators."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from weekcast.llm import exchange
from weekcast.llm.arrays import mix64
from weekcast.llm.components import connected_components
from weekcast.llm.frames import sample_by_hash, top_by_weight, salted_join
from weekcast.llm.words import LETTERS_AND_DIGITS, Words
from weekcast.sources.tables import create_small_dataframe


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAB1é \n,\x00", max_size=60), max_size=5))
def test_tokenization_matches_regex_and_only_equal_words_share_hash(texts):
    words = Words.of([text.encode() for text in texts], LETTERS_AND_DIGITS)
    expected = [word for text in texts for word in brute_force.split_words(text)]
    assert words.counts.tolist() == [
        len(brute_force.split_words(text)) for text in texts
    ]
    assert [words.phrase(i, 1).decode() for i in range(len(expected))] == expected
    assert (
        len(set(zip(expected, words.hashes(), strict=True)))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [b"a" * i + b"b" + b"a" * (99 - i) for i in range(100)]
    assert len(set(Words.of(variants, LETTERS_AND_DIGITS).hashes())) == 100


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = skewed_df.where("key < 20000").groupBy("key").count().hint("merge")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = salted_join(
            skewed_df, lookup_df, "key", "count", F.col("id"), "left"
        )
        result = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(result.id) == list(range(30_000))
    assert (result["count"].notna() == (result.key < 20_000)).all()
    assert result[result.key == 0].task.value_counts().max() < 15_000 / 3


def test_top_by_weight_and_sample_by_hash_respect_limits(spark):
    df = spark.range(1, 128)
    assert [
        top_by_weight(df, "id", limit).agg(F.min("id")).first()[0]
        for limit in (63, 100, 127)
    ] == [None, 32, 1]
    samples = [
        sample_by_hash(input_df, "id", 127, 9, seed=0).collect()
        for input_df in (df, df.repartition(5))
    ]
    assert len(samples[0]) == 9 and samples[0] == samples[1]


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(nodes[:59], nodes[1:60], strict=True),
        *((nodes[100], node) for node in nodes[101:250]),
        (7, 7),
    ]
    roots_df = connected_components(
        create_small_dataframe(spark, edges * 2, "a bigint, b bigint"),
        links_per_task=40,
    )
    expected = {
        node: min(component)
        for node, component in enumerate(brute_force.groups(300, edges))
        if min(component) < node
    }
    assert sorted(map(tuple, roots_df.collect())) == sorted(expected.items())


def test_finds_shared_keys_within_and_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(exchange, "KEYS_PER_CHUNK", 20)

    def generate_keys(batch):
        for owner_id in map(int, batch["text"].to_pylist()):
            yield owner_id, mix64(
                np.array([1, 100 + owner_id // 2, 1000 + owner_id], np.uint64)
            )

    texts_df = spark.range(120, numPartitions=3).select(
        (F.col("id") % 61).cast("string").alias("text")
    )
    actual = set(
        map(tuple, exchange.find_shared_keys(texts_df, generate_keys, 400).collect())
    )
    shared_keys = [
        *((1, owner_id) for owner_id in range(61)),
        *((100 + owner_id // 2, owner_id) for owner_id in range(60)),
    ]
    assert actual == {
        (mix64(np.array([key], np.uint64)).view(np.int64)[0], owner_id)
        for key, owner_id in shared_keys
    }
