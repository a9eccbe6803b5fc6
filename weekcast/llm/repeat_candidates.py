"""Prefilter a corpus to the suffixes that may share a long prefix with another suffix.

Sorting moves dozens of bytes per suffix, and most text is clearly unique. Anchors are short substrings at
content-defined offsets, so identical passages have identical anchors. A passage containing a globally unique anchor
cannot be a duplicate, so only the candidate regions between unique anchors are sorted. Anchor hash collisions only
add false-positive candidates.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from weekcast.llm.arrays import (
    HASH_MULTIPLIER_64,
    search_sorted,
    sliding_int_view,
    mix64,
    concat_ranges,
    mark_run_starts,
)
from weekcast.llm.words import iter_text_chunks

ANCHORS_PER_PASSAGE = 12
SUFFIXES_PER_REGION = 1 << 17
HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)

REGION_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "family": pa.int64(),
        "digest": pa.binary(),
        "start": pa.int64(),
        "text": pa.binary(),
    }
)
SPANS_TYPE = pa.list_(
    pa.struct({"digest": pa.binary(), "start": pa.int64(), "end": pa.int64()})
)
BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "symbols": pa.binary(),
        "wanted": pa.binary(),
        "origins": SPANS_TYPE,
        "copies": SPANS_TYPE,
    }
)


class Anchors:
    """Content-defined anchors over concatenated texts, sized for passages of ``length`` bytes."""

    def __init__(self, texts: list[bytes], length: int):
        self.size = 8 * max(1, length // 32)
        self.data = b"".join([*texts, bytes(8)])
        self.bounds = np.cumsum([0, *map(len, texts)])
        offsets = np.flatnonzero(
            sliding_int_view(self.data, "<u4")[: self.bounds[-1]] * HASH_MULTIPLIER_32
            < 2**32 // anchor_spacing(length)
        )
        # Keep only the last of closely spaced offsets, so a repeated character does not yield an anchor at every byte.
        offsets = offsets[np.diff(offsets, append=len(self.data)) > 4]
        self.places = offsets[
            offsets + self.size
            <= self.bounds[np.searchsorted(self.bounds, offsets, "right")]
        ]

    def hashes(self) -> np.ndarray:
        """Return a hash of each anchor's bytes."""
        hashes = np.zeros(len(self.places), np.uint64)
        words = sliding_int_view(self.data)
        for offset in range(0, self.size, 8):
            hashes = (
                hashes ^ (hashes >> 29) ^ words[self.places + offset]
            ) * HASH_MULTIPLIER_64
        return mix64(hashes)


def anchor_spacing(length: int) -> int:
    """Return the mean distance between anchors in bytes."""
    return max(4, length // ANCHORS_PER_PASSAGE)


def anchor_keys(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the ``owner`` and anchor hashes of each ``text``."""
    owners = iter(batch["owner"].to_pylist())
    for texts in iter_text_chunks(batch["text"]):
        anchors = Anchors(texts, length)
        for hashes in np.split(
            anchors.hashes(), np.searchsorted(anchors.places, anchors.bounds[1:-1])
        ):
            yield next(owners), hashes


def regions(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Extract candidate regions from rows of ``digest``, ``text`` and ``shared`` (anchor hashes).

    Each passage belongs to at most one region. ``family`` is a region's minimum anchor hash, which regions with
    similar content tend to share.
    """
    for batch in batches:
        shared_hashes = np.sort(batch["shared"].flatten().to_numpy())
        digests = batch["digest"].to_pylist()
        records = []
        for texts in iter_text_chunks(batch["text"]):
            anchors = Anchors(texts, length)
            hashes = anchors.hashes().view(np.int64)
            _, inverse, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            unique_anchor_offsets = anchors.places[
                (counts[inverse] == 1) & ~search_sorted(shared_hashes, hashes)[1]
            ]
            starts = np.sort(
                np.concatenate([anchors.bounds[:-1], unique_anchor_offsets + 1])
            )
            ends = np.sort(
                np.concatenate(
                    [anchors.bounds[1:], unique_anchor_offsets + anchors.size - 1]
                )
            )
            for first_start, last_start in np.column_stack([starts, ends - length])[
                ends - starts >= length
            ].tolist():
                text_idx = np.searchsorted(anchors.bounds, first_start, "right") - 1
                for start in range(first_start, last_start + 1, SUFFIXES_PER_REGION):
                    end = min(start + SUFFIXES_PER_REGION - 1, last_start) + length
                    anchor_slice = slice(
                        *np.searchsorted(
                            anchors.places, [start, end - anchors.size + 1]
                        )
                    )
                    min_hash = hashes[anchor_slice].min(initial=0)
                    records.append(
                        (
                            0,
                            min_hash,
                            digests[text_idx],
                            start - anchors.bounds[text_idx],
                            anchors.data[start:end],
                        )
                    )
            digests = digests[len(texts) :]
        yield pa.RecordBatch.from_struct_array(
            pa.array(records, pa.struct(REGION_SCHEMA))
        )


def split_into_parts(
    batches: Iterator[pa.RecordBatch], length: int, n_parts: int
) -> Iterator[pa.RecordBatch]:
    """Partition each region's passages, colocating identical ones so that partitions can be sorted independently.

    The partition key is the passage's minimizer, its smallest substring hash (Roberts et al., 2004). Adjacent passages
    usually share a minimizer and stay together as a shorter region.
    """
    for batch in batches:
        records = []
        for region in batch.to_pylist():
            part_ids = mix64(_minimizer_hashes(region["text"], length)) % n_parts
            run_starts = np.flatnonzero(mark_run_starts(part_ids)).tolist()
            for start, end in pairwise([*run_starts, len(part_ids)]):
                text = region["text"][start : end + length - 1]
                records.append(
                    (
                        int(part_ids[start]),
                        region["family"],
                        region["digest"],
                        region["start"] + start,
                        text,
                    )
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(records, pa.struct(REGION_SCHEMA))
        )


def blocks(
    batches: Iterator[pa.RecordBatch], length: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate regions into blocks for the suffix sort. ``origins`` maps each block back to its source texts.

    Duplicate chunks within a block are sorted only once, and ``copies`` lists all their occurrences.
    """
    pending, pending_bytes = [], 0
    for region in (region for batch in batches for region in batch.to_pylist()):
        if pending and (
            pending_bytes >= block_bytes or region["part"] != pending[0]["part"]
        ):
            yield _build_block(pending, length)
            pending, pending_bytes = [], 0
        pending.append(region)
        pending_bytes += len(region["text"])
    if pending:
        yield _build_block(pending, length)


def covered_spans(starts: np.ndarray, length: int, origins: list[dict]) -> list[dict]:
    """Map sorted passage offsets within the concatenated ``origins`` segments to spans in the source texts."""
    sizes = np.array([origin["end"] - origin["start"] for origin in origins])
    offsets = np.cumsum(sizes) - sizes
    span_starts, span_ends = _merge_overlapping_passages(starts, length)
    origin_idx = np.searchsorted(offsets, span_starts, "right") - 1
    relative_spans = np.column_stack(
        [origin_idx, span_starts - offsets[origin_idx], span_ends - offsets[origin_idx]]
    )
    return [
        {
            "digest": origins[i]["digest"],
            "start": origins[i]["start"] + start,
            "end": origins[i]["start"] + end,
        }
        for i, start, end in relative_spans.tolist()
    ]


def _minimizer_hashes(text: bytes, length: int) -> np.ndarray:
    """Return each passage's minimum k-gram hash, where k is about a third of the passage length."""
    hashes, k = mix64(sliding_int_view(text)), 8
    while 4 * k <= length:
        hashes = mix64(hashes[:-k] * HASH_MULTIPLIER_64 + hashes[k:])
        k = 2 * k
    window_size, n_kgrams = 1, length - k + 1
    while window_size < n_kgrams:
        step = min(window_size, n_kgrams - window_size)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        window_size = window_size + step
    return hashes


def _merge_overlapping_passages(
    starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping passages. Those that only touch stay separate, since they may come from different texts."""
    is_span_start = np.diff(starts, prepend=-length) >= length
    return starts[is_span_start], starts[np.roll(is_span_start, -1)] + length


def _build_block(block_regions: list[dict], length: int) -> pa.RecordBatch:
    anchors = Anchors([region["text"] for region in block_regions], length)
    origins = [
        {**region, "end": region["start"] + len(region["text"])}
        for region in block_regions
    ]
    # A chunk consists of the passages that start between one anchor and the next.
    chunk_starts = np.union1d(anchors.places, anchors.bounds[:-1])
    start_limits = (
        anchors.bounds[np.searchsorted(anchors.bounds, chunk_starts, "right")]
        - length
        + 1
    )
    passage_counts = (
        np.minimum(np.append(chunk_starts[1:], anchors.bounds[-1]), start_limits)
        - chunk_starts
    )
    chunk_starts = chunk_starts[passage_counts > 0]
    passage_counts = passage_counts[passage_counts > 0]

    first_seen: dict[bytes, int] = {}
    chunks = enumerate(
        zip(
            chunk_starts.tolist(),
            (chunk_starts + passage_counts + length - 1).tolist(),
            strict=True,
        )
    )
    first_idx = np.array(
        [
            first_seen.setdefault(anchors.data[start:end], i)
            for i, (start, end) in chunks
        ]
    )
    is_first = first_idx == np.arange(len(first_idx))
    is_duplicated = np.bincount(first_idx)[first_idx] > 1

    starts_to_sort = concat_ranges(chunk_starts[is_first], passage_counts[is_first])
    suffix_mask = np.zeros(len(anchors.data), bool)
    suffix_mask[starts_to_sort] = True
    segments = [
        slice(start, end)
        for start, end in zip(
            *_merge_overlapping_passages(starts_to_sort, length), strict=True
        )
    ]
    block = {
        "part": block_regions[0]["part"],
        "symbols": b"".join(anchors.data[segment] for segment in segments),
        "wanted": np.packbits(
            np.concatenate([suffix_mask[segment] for segment in segments])
        ).tobytes(),
        "origins": covered_spans(starts_to_sort, length, origins),
        "copies": covered_spans(
            concat_ranges(chunk_starts[is_duplicated], passage_counts[is_duplicated]),
            length,
            origins,
        ),
    }
    return pa.RecordBatch.from_pylist([block], BLOCK_SCHEMA)
