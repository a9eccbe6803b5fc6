"""Tests for weighted shard assignment, minimal row movement on resharding, and contiguous slot numbering."""

import zlib

import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_columns_preserved,
    count_rows,
    create_documents_df,
    make_document_rows,
    edge_case_rows,
)
from weekcast.llm import queries
from weekcast.llm.sharding import (
    assign_shards,
    find_moved_rows,
    shard_for_key,
    write_shards,
)


@pytest.fixture
def keys(spark):
    return spark.range(40_000).toDF("doc_id")


def assert_contiguous_slots(assignments_pdf: pd.DataFrame) -> None:
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in assignments_pdf.groupby("shard")
    )


def test_shard_sizes_are_proportional_to_weights(keys):
    sizes = dict(keys.groupBy(shard_for_key("doc_id", [1, 0, 3, 4])).count().collect())
    assert_allclose(
        [sizes.get(shard, 0) for shard in range(4)],
        [5000, 0, 15_000, 20_000],
        rtol=0.05,
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(keys):
    moved_counts = count_rows(find_moved_rows(keys, 9, 10), "new_shard")
    assert list(moved_counts) == [(9,)] and moved_counts[9,] == pytest.approx(
        4000, rel=0.05
    )


def test_reweighting_moves_rows_only_to_or_from_changed_shard(keys):
    assert set(
        count_rows(find_moved_rows(keys, [1, 1, 1], [1, 2, 1]), "new_shard")
    ) == {(1,)}
    assert set(
        count_rows(find_moved_rows(keys, [1, 1, 1], [0, 1, 1]), "old_shard")
    ) == {(0,)}


def test_shard_is_independent_of_key_type(keys):
    assert keys.where(
        shard_for_key("doc_id", 7) != shard_for_key(F.col("doc_id").cast("int"), 7)
    ).isEmpty()


@pytest.mark.parametrize("shards", [0, [], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("doc_id", shards)


def test_slots_are_contiguous_across_blocks_with_hot_key_and_edge_case_rows(
    spark, tmp_path
):
    rows = (
        make_document_rows(["text"] * 3000)
        + [(5, "hot", "en", "a")] * 2000
        + edge_case_rows()
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result_df = assign_shards(create_documents_df(spark, rows), 3)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_columns_preserved(result_df, "shard")
    write_shards(result_df, f"{tmp_path}/shards")
    assignments_pdf = spark.read.parquet(f"{tmp_path}/shards").toPandas()
    assert (
        len(assignments_pdf) == len(rows)
        and (assignments_pdf.groupby("doc_id", dropna=False).shard.nunique() == 1).all()
    )
    assert_contiguous_slots(assignments_pdf)


def test_slots_are_independent_of_input_partitioning_and_order(keys):
    baseline_df = assign_shards(keys, 5)
    repartitioned_df = assign_shards(
        keys.repartition(3).sortWithinPartitions(F.desc("doc_id")), 5
    )
    assert baseline_df.exceptAll(repartitioned_df).isEmpty()


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(create_documents_df(spark, []), 4).isEmpty()


def test_query_returns_assignment_and_metadata_for_every_document(spark, given_data):
    docs_pdf = pd.read_parquet(f"{given_data}/documents.parquet")
    result_pdf = docs_pdf.merge(
        queries.shard_assignments(spark, given_data).toPandas(), validate="1:1"
    )
    assert list(result_pdf["size"]) == [
        len(text.encode()) + 16 for text in docs_pdf.text
    ]
    assert list(result_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in docs_pdf.text
    ]
    assert result_pdf.shard.between(0, 39).all() and set(
        result_pdf.grown_shard[result_pdf.grown_shard != result_pdf.shard]
    ) == {40}
    assert_contiguous_slots(result_pdf)
