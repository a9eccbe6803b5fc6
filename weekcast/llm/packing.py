"""Pack document pieces into training sequences without splitting them further (Ding et al., 2024).

Best-fit decreasing needs all its items in one task, so it is applied hierarchically. Tasks first pack hash-partitioned
groups of pieces. Nearly full bins are final. Underfull bins become the items of the next level, which combines them
across groups, and so on. Only ids and lengths are shuffled for packing, and group size stays bounded.
"""

import math
from bisect import bisect_left, insort
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.frames import unnest_columns, nest_columns
from weekcast.llm.tokens import SEQUENCE_LENGTH, tokenize_and_chunk
from weekcast.sources.workspace import materialize

ITEMS_PER_GROUP = 65_536
MIN_FILL_RATIO = 0.99


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    items_per_group: int = ITEMS_PER_GROUP,
    min_fill_ratio: float = MIN_FILL_RATIO,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding ``sequence_id`` and ``offset``. Sequences are filled contiguously from 0.

    Levels are added until all remaining items fit in one group, or none of them can be merged. Each row is placed
    once, including duplicates; a length that is null, below 1 or above ``capacity`` gets null in both output columns.
    Empty input gives empty output. Other columns pass through unless they share a name with an output column.
    """
    indexed_pieces = nest_columns(
        pieces, item=F.monotonically_increasing_id(), size=F.col("length").cast("long")
    )
    indexed_pieces = materialize(indexed_pieces, "pieces")
    items = indexed_pieces.filter(F.col("size").between(1, capacity)).select(
        "item", "size"
    )
    n_items, levels = items.count(), []
    while True:
        n_groups = max(1, math.ceil(n_items / items_per_group))
        levels.append(materialize(_pack_groups(items, n_groups, capacity), "bins"))
        bins = levels[-1].filter(F.col("offset") == 0)
        is_underfull = F.col("fill") < min_fill_ratio * capacity
        n_bins, n_underfull = bins.agg(F.count("*"), F.count_if(is_underfull)).first()
        if n_groups == 1 or n_bins == n_items or n_underfull < 2:
            break
        items = bins.filter(is_underfull).select("item", F.col("fill").alias("size"))
        n_items = n_underfull

    packed = indexed_pieces.join(
        reduce(_resolve_placements, reversed(levels)), "item", "left"
    )
    return unnest_columns(packed, sequence_id=F.col("bin"), offset=F.col("offset"))


def packing_plan(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with their checksum, ``ids_crc32``."""
    pieces = tokenize_and_chunk(docs, tokenizer_file, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with ``ids``, ``length``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that fits it. Return each item's bin id (the index of the bin's
    first item) and its offset within the bin."""
    free_spaces = []
    bins_by_free_space = {}
    bins = []
    offsets = []
    for item, size in enumerate(sizes):
        best_idx = bisect_left(free_spaces, size)
        if best_idx == len(free_spaces):
            bin_id, free_space = item, capacity
        else:
            free_space = free_spaces[best_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[best_idx]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space - size not in bins_by_free_space:
            insort(free_spaces, free_space - size)
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
    return bins, offsets


def _pack_groups(items: DataFrame, n_groups: int, capacity: int) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        sizes = group["size"].to_numpy()
        bins, offsets = best_fit(sizes.tolist(), capacity)
        bin_fills = np.bincount(bins, sizes).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bins],
                "offset": offsets,
                "fill": bin_fills[bins],
            }
        )

    grouped = items.withColumn(
        "group", F.pmod(F.xxhash64("item"), F.lit(n_groups))
    ).groupBy("group")
    return grouped.applyInArrow(
        pack_group, "item long, bin long, offset long, fill long"
    )


def _resolve_placements(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Resolve the final bin and offset of each item in ``lower``, given where ``upper`` placed the repacked bins."""
    parent_bins = upper.select(
        F.col("item").alias("bin"),
        F.col("bin").alias("outer"),
        F.col("offset").alias("shift"),
    )
    return lower.join(parent_bins, "bin", "left").select(
        "item",
        F.coalesce("outer", "bin").alias("bin"),
        (F.col("offset") + F.zeroifnull("shift")).alias("offset"),
    )
