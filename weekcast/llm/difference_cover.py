"""Distributed suffix sorting of a text split into blocks, using the difference cover {1, 2} modulo 3.

This implements DC3 (Kärkkäinen, Sanders and Burkhardt, 2006), with every sort distributed across blocks:

1. Sort the symbol triples at the sampled positions (those not divisible by 3) and use each triple's rank as its
   lexicographic name.
2. Recurse on the string of names, which is two thirds as long, to rank the sampled suffixes.
3. Merge in the remaining suffixes. For any two positions, a common shift of 0, 1 or 2 moves both to sampled positions,
   so they can be compared using a few symbols and one rank.

Suffixes are ordered by a fixed-length prefix, so the recursion depth depends on that length rather than on the size of
the text, and adjacent suffixes tie if and only if their prefixes are equal.

A block is a row with ``block``, its ``symbols`` and ``wanted``, a bitmask marking the start of each suffix to sort.
Every block must contain at least one such suffix, and each suffix's prefix must lie within the block. Blocks with the
same ``part`` form one text with one suffix array.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.arrays import iter_rows
from weekcast.llm.block_sort import (
    ORDER_BY_ALL_COLUMNS,
    BlockSorter,
    RecordsByKind,
    Ordering,
)
from weekcast.sources.workspace import Store, scratch

# The two shifts that lead to sampled positions, indexed by position modulo 3.
SHIFTS = ((1, 2), (0, 1), (0, 2))
MAX_DIRECT_SORT_LENGTH = 16
BLOCKS_SCHEMA = "part long, block long, symbols binary, wanted binary"


def sort_suffixes(
    blocks: DataFrame, length: int, store_result: Store, bucket_bytes: int
) -> DataFrame:
    """Sort the ``wanted`` suffixes of materialized byte blocks by their first ``length`` bytes.

    The result is materialized with ``store_result``. It holds each block's ``ranks`` (its slice of the inverse suffix
    array) and ``tied``, as returned by ``BlockSorter.rank``, in ``suffix_starts`` order. Each merge processes about
    ``bucket_bytes`` of the text.
    """
    return _sort(
        blocks,
        length,
        1,
        BlockSorter.for_blocks(blocks, 8 * F.length("wanted"), bucket_bytes),
        store_result,
    )


def suffix_starts(suffix_mask: bytes) -> list[np.ndarray]:
    """Return the start positions set in a block's suffix bitmask, grouped by position modulo 3."""
    bits = np.unpackbits(np.frombuffer(suffix_mask, np.uint8)).view(bool)
    return [
        3 * np.flatnonzero(bits[remainder::3]) + remainder for remainder in range(3)
    ]


def _sort(
    blocks: DataFrame, length: int, width: int, sorter: BlockSorter, store_result: Store
) -> DataFrame:
    if length <= MAX_DIRECT_SORT_LENGTH:
        return store_result(
            sorter.rank(
                blocks,
                partial(_prefix_records, width=width, length=length),
                ORDER_BY_ALL_COLUMNS,
            )
        )
    with scratch(blocks.sparkSession, "sample-ranks") as store:

        def store_with_blocks(samples: DataFrame) -> DataFrame:
            # Materialize to avoid recomputing the join: the merge reads it twice, for splitters and for records.
            return store(blocks.join(samples.select("block", "ranks"), "block"))

        with_ranks = _sort_samples(blocks, length, width, sorter, store_with_blocks)
        build_records = partial(
            _build_merge_records,
            width=width,
            length=length,
            rank_bytes=sorter.rank_bytes,
        )
        return store_result(
            sorter.rank(
                with_ranks, build_records, _merge_ordering(width, sorter.rank_bytes)
            )
        )


def _sort_samples(
    blocks: DataFrame, length: int, width: int, sorter: BlockSorter, store_result: Store
) -> DataFrame:
    if 3 * width <= sorter.rank_bytes:
        # Skip ranking: a triple that is no wider than a rank can serve as its own lexicographic name.
        reduced = blocks.mapInArrow(
            partial(_triples_as_names, width=width), BLOCKS_SCHEMA
        )
    else:
        ranked = sorter.rank(
            blocks, partial(_sampled_triples, width=width), ORDER_BY_ALL_COLUMNS
        )
        reduced = ranked.select(
            "part",
            "block",
            F.col("ranks").alias("symbols"),
            F.col("note").alias("wanted"),
        )
    with scratch(blocks.sparkSession, "names") as store:
        return _sort(
            store(reduced),
            _n_triples(length),
            min(3 * width, sorter.rank_bytes),
            sorter,
            store_result,
        )


def _n_triples(length: int) -> int:
    """Return the number of complete triples that fit in a prefix after any shift."""
    return (length - 2) // 3


def _strided_sample(items: np.ndarray, about: int | None) -> np.ndarray:
    return items[:: max(1, len(items) // about)] if about else items


def _symbol_windows(
    block: dict, width: int, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the bytes of the ``length`` symbols at each start position."""
    return sliding_window_view(
        np.frombuffer(block["symbols"], np.uint8), length * width
    )[starts * width]


def _needed_samples(block: dict, width: int) -> np.ndarray:
    """Return a mask of the sampled suffixes the merge needs: positions 1 modulo 3, followed by positions 2 modulo 3."""
    n_padded = 3 * (len(block["symbols"]) // width // 3 + 1)
    suffix_mask = (
        np.unpackbits(np.frombuffer(block["wanted"], np.uint8), count=n_padded)
        .view(bool)
        .reshape(-1, 3)
    )
    mod0_mask, mod1_mask, mod2_mask = suffix_mask.T
    return np.concatenate(
        [
            mod0_mask | mod1_mask | np.roll(mod2_mask, 1),
            mod0_mask | mod1_mask | mod2_mask,
        ]
    )


def _prefix_records(
    block: dict, about: int | None, width: int, length: int
) -> tuple[RecordsByKind, bytes]:
    return [
        _symbol_windows(
            block,
            width,
            _strided_sample(np.concatenate(suffix_starts(block["wanted"])), about),
            length,
        )
    ], b""


def _sampled_triples(
    block: dict, about: int | None, width: int
) -> tuple[RecordsByKind, bytes]:
    sample_mask = _needed_samples(block, width)
    padded = np.frombuffer(block["symbols"] + bytes(6 * width), np.uint8)
    n_bytes = len(sample_mask) // 2 * 3 * width
    triples = np.concatenate(
        [padded[offset * width :][:n_bytes] for offset in (1, 2)]
    ).reshape(-1, 3 * width)
    return [_strided_sample(triples, about)], np.packbits(sample_mask).tobytes()


def _triples_as_names(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        (triples,), sample_mask = _sampled_triples(block, None, width)
        reduced = {
            "part": block["part"],
            "block": block["block"],
            "symbols": triples.tobytes(),
            "wanted": sample_mask,
        }
        yield pa.RecordBatch.from_pylist([reduced])


def _build_merge_records(
    block: dict, about: int | None, width: int, length: int, rank_bytes: int
) -> tuple[RecordsByKind, bytes]:
    """Build a record per suffix: its first two symbols, the ranks at its two shifts, and its prefix's last symbols."""
    sample_mask = _needed_samples(block, width)
    ranks = np.frombuffer(block["ranks"], np.uint8).reshape(-1, rank_bytes)
    rank_indices = np.zeros(len(sample_mask), np.int32)
    rank_indices[np.concatenate(suffix_starts(np.packbits(sample_mask).tobytes()))] = (
        np.arange(len(ranks))
    )
    tail_offset = 3 * _n_triples(length)

    def get_ranks(positions: np.ndarray) -> np.ndarray:
        return ranks.take(
            rank_indices[
                (positions % 3 - 1) * (len(sample_mask) // 2) + positions // 3
            ],
            axis=0,
        )

    records_by_kind = []
    for starts, shifts in zip(suffix_starts(block["wanted"]), SHIFTS, strict=True):
        starts = _strided_sample(starts, about)
        head = _symbol_windows(block, width, starts, 2)
        tail = _symbol_windows(block, width, starts + tail_offset, length - tail_offset)
        records_by_kind.append(
            np.hstack([head, *(get_ranks(starts + shift) for shift in shifts), tail])
        )
    return records_by_kind, b""


def _merge_ordering(width: int, rank_bytes: int) -> Ordering:
    def get_sort_key_slices(
        left_shifts: tuple[int, int], right_shifts: tuple[int, int]
    ) -> list[slice]:
        shift = min(set(left_shifts) & set(right_shifts))
        rank_start = 2 * width + left_shifts.index(shift) * rank_bytes
        tail_start = 2 * width + 2 * rank_bytes
        return [
            slice(shift * width),
            slice(rank_start, rank_start + rank_bytes),
            slice(tail_start + shift * width, None),
        ]

    return [
        [get_sort_key_slices(left_shifts, right_shifts) for right_shifts in SHIFTS]
        for left_shifts in SHIFTS
    ]
