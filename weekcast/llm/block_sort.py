"""Distributed sample sort over packed arrays, ranking each block's many short records across all blocks of its part.

Each block sorts and deduplicates its records, then range-partitions them into buckets using shared splitters. One task
merges each bucket and returns the ranks to the blocks, so a frequent record is shuffled at most once per block.
Parts are independent sorts that run in the same stages.

Records are rows of bytes and may be of several kinds. ``ordering[a][b]`` lists the columns used to compare a record of
kind a with one of kind b. Together these comparisons must define a total order.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import permutations
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.arrays import iter_rows, mark_run_starts
from weekcast.llm.buffers import to_record_batches
from weekcast.sources.workspace import materialize

SAMPLES_PER_BLOCK = 96
BUCKETS_PER_TASK = 3
METADATA_BUCKET = -1
REQUEST_SCHEMA = (
    "part long, block long, address long, bucket long, before long, data binary"
)
REPLY_SCHEMA = "part long, block long, bucket long, before long, data binary"
RANKED_SCHEMA = "part long, block long, ranks binary, tied binary, note binary"

RecordsByKind = list[np.ndarray]
Ordering = list[list[list[slice]]]
ORDER_BY_ALL_COLUMNS: Ordering = [[[slice(None)]]]


@dataclass(frozen=True)
class BlockSorter:
    """Sorts block records within each ``part``. ``parts`` holds the number of buckets per part."""

    parts: DataFrame
    n_buckets: int
    rank_bytes: int

    @classmethod
    def for_blocks(
        cls, blocks: DataFrame, max_records: Column, records_per_bucket: int
    ) -> Self:
        """Create a sorter for blocks of at most ``max_records`` each. A part never has more buckets than blocks."""
        n_buckets = F.least(
            F.ceil(F.sum(max_records) / records_per_bucket), F.count("*")
        )
        parts = blocks.groupBy("part").agg(
            n_buckets.alias("n_buckets"), F.sum(max_records).alias("n_records")
        )
        parts = materialize(parts, "sort-plan")
        total_buckets, max_part_records = parts.agg(
            F.sum("n_buckets"), F.max("n_records")
        ).first()
        return cls(
            parts,
            total_buckets or 1,
            math.ceil((max_part_records or 1).bit_length() / 8),
        )

    def rank(
        self,
        blocks: DataFrame,
        get_records: Callable[[dict, int | None], tuple[RecordsByKind, bytes]],
        ordering: Ordering,
    ) -> DataFrame:
        """Return one row of record ranks per ``part`` and ``block``, ordered by kind and then by input position.

        ``ranks`` holds big-endian, non-consecutive ranks within the part. ``tied`` is a bitmap of the records that
        equal a neighbour in sort order. ``get_records`` takes a block row and an approximate sample size per kind
        (``None`` for all records). It returns the records and extra bytes that are passed through as ``note``.
        """

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                yield from to_record_batches(
                    _build_requests(block, get_records, ordering)
                )

        n_tasks = math.ceil(self.n_buckets / BUCKETS_PER_TASK)
        rank_bytes = self.rank_bytes
        return (
            self._with_splitters(blocks, get_records, ordering)
            .mapInArrow(emit_requests, REQUEST_SCHEMA)
            .repartition(n_tasks, "part", "address")
            .groupBy("part", "address")
            .applyInArrow(
                lambda requests: _merge_bucket(requests, ordering), REPLY_SCHEMA
            )
            .repartition(n_tasks, "block")
            .groupBy("block")
            .applyInArrow(
                lambda replies: _collect_ranks(replies, rank_bytes), RANKED_SCHEMA
            )
        )

    def _with_splitters(
        self, blocks: DataFrame, get_records: Callable, ordering: Ordering
    ) -> DataFrame:
        if self.n_buckets == 1:
            return blocks.withColumn("splitters", F.lit(pickle.dumps([])))

        def sample_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                sample, _ = get_records(block, SAMPLES_PER_BLOCK // len(ordering))
                yield pa.record_batch(
                    {"part": [block["part"]], "sample": [pickle.dumps(sample)]}
                )

        samples = (
            blocks.mapInArrow(sample_blocks, "part long, sample binary")
            .join(self.parts, "part")
            .groupBy("part")
        )
        splitters = samples.applyInArrow(
            lambda part_samples: _select_splitters(part_samples, ordering),
            "part long, splitters binary",
        )
        return blocks.join(materialize(splitters, "splitters"), "part")


def _select_splitters(part_samples: pa.Table, ordering: Ordering) -> pa.Table:
    """Select splitter records, grouped by kind, that divide a part's sample into equal-sized buckets."""
    samples = map(pickle.loads, part_samples["sample"].to_pylist())
    n_buckets = part_samples["n_buckets"][0].as_py()
    records_by_kind, _ = _sorted_distinct(
        [np.concatenate(chunks) for chunks in zip(*samples, strict=True)], ordering
    )
    sort_order = np.argsort(
        np.concatenate(_merged_ranks(records_by_kind, ordering)), kind="stable"
    )
    is_splitter = np.zeros(len(sort_order), bool)
    is_splitter[sort_order[np.arange(1, n_buckets) * len(sort_order) // n_buckets]] = (
        True
    )
    masks = np.split(
        is_splitter,
        np.cumsum([len(records) for records in records_by_kind[:-1]], dtype=np.intp),
    )
    splitters = [
        records[mask] for records, mask in zip(records_by_kind, masks, strict=True)
    ]
    return pa.table(
        {"part": part_samples["part"][:1], "splitters": [pickle.dumps(splitters)]}
    )


def _build_requests(
    block: dict, get_records: Callable, ordering: Ordering
) -> Iterator[dict]:
    records_by_kind, note = get_records(block, None)
    records_by_kind, inverse_indices = _sorted_distinct(records_by_kind, ordering)
    splitters = pickle.loads(block["splitters"])
    chunks_by_kind = []
    for kind, records in enumerate(records_by_kind):
        boundaries = [
            _count_smaller(records, kind, probes, probe_kind, ordering)
            for probe_kind, probes in enumerate(splitters)
        ]
        chunks_by_kind.append(
            np.split(records, np.sort(np.concatenate(boundaries)) if boundaries else [])
        )
    block_key = {"part": block["part"], "block": block["block"]}
    n_before = 0
    for bucket, chunks in enumerate(zip(*chunks_by_kind, strict=True)):
        # Sorted records compress better in the shuffle in column-major than in row-major order.
        data = pickle.dumps([np.asfortranarray(records) for records in chunks])
        yield {
            **block_key,
            "address": bucket,
            "bucket": bucket,
            "before": n_before,
            "data": data,
        }
        n_before += sum(map(len, chunks))
    # Pass the inverse indices through the shuffle so ranks can be restored to input order without sorting again.
    metadata = {
        "bucket": METADATA_BUCKET,
        "before": 0,
        "data": pickle.dumps((inverse_indices, note)),
    }
    yield {
        **block_key,
        "address": hash((block["block"],)) % len(chunks_by_kind[0]),
        **metadata,
    }


def _collect_ranks(replies: pa.Table, rank_bytes: int) -> pa.Table:
    metadata, *bucket_replies = sorted(
        iter_rows(replies.to_batches()), key=lambda reply: reply["bucket"]
    )
    inverse_indices, note = pickle.loads(metadata["data"])
    offsets = [2 * reply["before"] for reply in bucket_replies]
    encoded = []
    for inverse, chunks in zip(
        inverse_indices,
        zip(*(pickle.loads(reply["data"]) for reply in bucket_replies), strict=True),
        strict=True,
    ):
        distinct_encoded = np.concatenate(
            [
                deltas.cumsum(dtype=np.int64) + offset
                for deltas, offset in zip(chunks, offsets, strict=True)
            ]
        )
        encoded.append((distinct_encoded | (np.bincount(inverse) > 1))[inverse])
    encoded = np.concatenate(encoded)
    ranks = (encoded >> 1).astype(">u8").view(np.uint8).reshape(-1, 8)[:, -rank_bytes:]
    rank_fields = {
        "ranks": ranks.tobytes(),
        "tied": np.packbits(encoded & 1).tobytes(),
        "note": note,
    }
    return pa.Table.from_pylist(
        [{"part": metadata["part"], "block": metadata["block"], **rank_fields}]
    )


def _merge_bucket(messages: pa.Table, ordering: Ordering) -> pa.Table:
    """Merge a bucket and reply to each request with its records' ranks, encoded as ``2 * rank + is_tied``.

    Ranks are local to the bucket; ``before`` is set to the number of records that all blocks sent to lower buckets.
    Each request's records are sorted, so its reply is delta-encoded.
    """
    rows = list(iter_rows(messages.drop("address").to_batches()))
    requests = [row for row in rows if row["bucket"] != METADATA_BUCKET]
    if requests:
        payloads = (
            map(np.ascontiguousarray, pickle.loads(request.pop("data")))
            for request in requests
        )
        chunks_by_kind = list(zip(*payloads, strict=True))
        end_offsets = [
            np.cumsum([len(chunk) for chunk in chunks]) for chunks in chunks_by_kind
        ]
        records_by_kind, inverse_indices = _sorted_distinct(
            [np.concatenate(chunks_by_kind.pop(0)) for _ in end_offsets], ordering
        )
        ranks = [
            merged[inverse]
            for merged, inverse in zip(
                _merged_ranks(records_by_kind, ordering), inverse_indices, strict=True
            )
        ]
        is_tied = np.bincount(np.concatenate(ranks)) > 1
        encoded = [
            list(
                map(
                    _delta_encode,
                    np.split(2 * kind_ranks + is_tied[kind_ranks], boundaries[:-1]),
                )
            )
            for kind_ranks, boundaries in zip(ranks, end_offsets, strict=True)
        ]
        n_before = sum(request["before"] for request in requests)
        for request, reply in zip(requests, zip(*encoded, strict=True), strict=True):
            request.update(before=n_before, data=pickle.dumps(reply))
    return pa.Table.from_batches(to_record_batches(rows))


def _delta_encode(ascending: np.ndarray) -> np.ndarray:
    deltas = np.diff(ascending, prepend=0)
    return deltas.astype(np.min_scalar_type(deltas.max(initial=0)))


def _sort_keys(records: np.ndarray, columns: list[slice]) -> np.ndarray:
    key_bytes = (
        records[:, columns[0]]
        if len(columns) == 1
        else np.hstack([records[:, col_slice] for col_slice in columns])
    )
    return np.ascontiguousarray(key_bytes).view(f"S{key_bytes.shape[1]}").ravel()


def _sorted_distinct(
    records_by_kind: RecordsByKind, ordering: Ordering
) -> tuple[RecordsByKind, list[np.ndarray]]:
    """Sort and deduplicate each kind, returning the distinct records and each input record's index into them."""
    distinct, inverse_indices = [], []
    for kind, records in enumerate(records_by_kind):
        keys = _sort_keys(records, ordering[kind][kind])
        sort_order = np.argsort(keys, kind="stable")
        is_first = mark_run_starts(keys[sort_order])
        distinct.append(records.take(sort_order[is_first], axis=0))
        inverse_indices.append(np.empty(len(sort_order), np.int32))
        inverse_indices[-1][sort_order] = np.cumsum(is_first) - 1
    return distinct, inverse_indices


def _count_smaller(
    sorted_records: np.ndarray,
    kind: int,
    probes: np.ndarray,
    probe_kind: int,
    ordering: Ordering,
) -> np.ndarray:
    return np.searchsorted(
        _sort_keys(sorted_records, ordering[kind][probe_kind]),
        _sort_keys(probes, ordering[probe_kind][kind]),
    )


def _merged_ranks(
    records_by_kind: RecordsByKind, ordering: Ordering
) -> list[np.ndarray]:
    """Rank sorted records across all kinds. A rank is the count of smaller records, so equal records share a rank."""
    ranks = [np.arange(len(records)) for records in records_by_kind]
    for kind, other_kind in permutations(range(len(records_by_kind)), 2):
        ranks[kind] += _count_smaller(
            records_by_kind[other_kind],
            other_kind,
            records_by_kind[kind],
            kind,
            ordering,
        )
    return ranks
