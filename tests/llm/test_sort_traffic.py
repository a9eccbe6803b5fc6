"""Tests that the suffix sort minimizes shuffle volume."""

import pickle
import random

import numpy as np
import pyarrow as pa

from weekcast.llm import block_sort
from weekcast.llm.block_sort import ORDER_BY_ALL_COLUMNS, METADATA_BUCKET
from weekcast.llm.difference_cover import BLOCKS_SCHEMA, sort_suffixes
from weekcast.sources.tables import create_small_dataframe
from weekcast.sources.workspace import materialize


def collect_sort_messages(
    records_by_block: list[np.ndarray], splitters: np.ndarray
) -> tuple[list[dict], list[dict]]:
    """Return the request and reply rows of a single sort, with blocks numbered from 0."""
    requests = []
    for block_id, records in enumerate(records_by_block):
        block = {
            "part": 0,
            "block": block_id,
            "splitters": pickle.dumps([splitters]),
            "records": records,
        }
        requests += block_sort._build_requests(
            block,
            lambda block, metadata: ([block["records"]], b""),
            ORDER_BY_ALL_COLUMNS,
        )
    buckets = [
        [row for row in requests if row["address"] == address]
        for address in range(len(splitters) + 1)
    ]
    replies = [
        block_sort._merge_bucket(pa.Table.from_pylist(rows), ORDER_BY_ALL_COLUMNS)
        for rows in buckets
    ]
    return requests, pa.concat_tables(replies).to_pylist()


def as_records(numbers) -> np.ndarray:
    return np.array(numbers, ">u4").view(np.uint8).reshape(-1, 4)


def test_shuffled_records_and_ranks_are_compressible():
    rng, n_records = np.random.default_rng(0), 50_000
    blocks = [as_records(rng.integers(2**32, size=n_records)) for _ in range(4)]
    request_bytes, reply_bytes = (
        sum(
            len(pa.compress(row["data"], "lz4"))
            for row in rows
            if row["bucket"] != METADATA_BUCKET
        )
        for rows in collect_sort_messages(blocks, as_records([2**31]))
    )
    assert request_bytes < 3.5 * n_records * len(blocks)
    assert reply_bytes < 1.5 * n_records * len(blocks)


def test_ranks_round_trip_with_large_gaps_empty_buckets_and_ties():
    numbers = [list(range(100_000)), [99_999, 7, 7, 500, 200_000], [300_000]]
    _, replies = collect_sort_messages(
        list(map(as_records, numbers)), as_records([150_000, 400_000])
    )
    ranked_blocks = [
        block_sort._collect_ranks(
            pa.Table.from_pylist([row for row in replies if row["block"] == block_id]),
            4,
        )
        for block_id in range(len(numbers))
    ]
    ranks = np.concatenate(
        [np.frombuffer(block["ranks"][0].as_py(), ">u4") for block in ranked_blocks]
    )
    assert np.array_equal(
        *(
            np.unique(values, return_inverse=True)[1]
            for values in (ranks, np.concatenate(numbers))
        )
    )
    assert np.unpackbits(
        bytearray(ranked_blocks[1]["tied"][0].as_py()), count=5
    ).tolist() == [1, 1, 1, 1, 0]


def test_blocks_are_joined_to_sample_ranks_once(spark, monkeypatch):
    rng = random.Random(0)
    suffix_mask = np.packbits(np.arange(200) < 180).tobytes()
    blocks_df = materialize(
        create_small_dataframe(
            spark,
            [(0, n, rng.randbytes(200), suffix_mask) for n in range(3)],
            BLOCKS_SCHEMA,
        ),
        "test",
    )
    plans = []
    original_write = type(blocks_df).write.fget

    def capture_plan_on_write(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(type(blocks_df), "write", property(capture_plan_on_write))
    sort_suffixes(
        blocks_df,
        20,
        lambda ranked_df: materialize(ranked_df, "test"),
        bucket_bytes=100,
    )
    assert sum(plan.count("Join Inner, (block") for plan in plans) == 1
