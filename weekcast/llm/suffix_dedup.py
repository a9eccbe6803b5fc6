"""Remove long duplicate passages across a corpus using a suffix array (Lee et al., 2022).

Identical passages are prefixes of adjacent suffixes in sorted order. Suffixes are sorted with the distributed
difference-cover algorithm (``difference_cover``), and any suffix whose prefix matches its neighbour's marks a duplicate
passage. Two lossless reductions run first (``repeat_candidates``): provably unique text is filtered out, and identical
copies are sorted only once.

Within a sort, every block writes to every bucket. To avoid quadratic growth on large corpora, passages are split into
partitions of bounded size, with identical passages colocated, and each partition gets its own suffix array.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from weekcast.llm import repeat_candidates as candidates
from weekcast.llm.arrays import iter_rows
from weekcast.llm.buffers import small_buffers
from weekcast.llm.difference_cover import sort_suffixes, suffix_starts
from weekcast.llm.exchange import find_shared_keys
from weekcast.llm.frames import salted_join, text_bytes, unnest_columns, nest_columns
from weekcast.llm.repeat_candidates import covered_spans
from weekcast.llm.spans import (
    assign_span_runs,
    coalesce_spans,
    collect_sorted_spans,
    remove_spans,
)
from weekcast.sources.workspace import Store, materialize, scratch

PASSAGE_BYTES = 400
BLOCK_BYTES = 1 << 20
BLOCKS_PER_TASK = 4
BLOCKS_PER_PARTITION = 256


def remove_duplicate_passages(
    docs: DataFrame, passage_bytes: int = PASSAGE_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``spans``, the maximal duplicate byte ranges in each ``text``, and ``kept``, the remaining bytes.

    A byte is a duplicate if it lies in a substring of length ``passage_bytes`` that also occurs at another position
    in any text, including overlapping positions in the same text. All occurrences are removed, and matches never cross
    text boundaries. ``kept`` is binary because a span can end inside a multibyte character.

    Null text is treated as empty. All input rows are returned, duplicate rows match each other, and ids may be null.
    Long texts are sorted in overlapping segments, which does not affect the result. Empty input returns an empty
    result. Other columns pass through unless their names collide with an output column.
    """
    if passage_bytes < 8:
        raise ValueError("passages must have at least 8 bytes")
    texts = docs.select(text_bytes().alias("text")).where(
        F.length("text") >= passage_bytes
    )
    with small_buffers(docs.sparkSession), scratch(
        docs.sparkSession, "repeats"
    ) as store:
        text_counts = store(
            texts.groupBy(
                _digest(F.col("text")).alias("digest"), F.length("text").alias("end")
            ).count()
        )
        blocks = _find_candidate_blocks(
            texts,
            text_counts.agg(F.sum("end")).first()[0] or 0,
            passage_bytes,
            block_bytes,
            store,
        )
        unsorted = blocks.select("part", "block", "symbols", "wanted")
        ties = sort_suffixes(
            unsorted,
            passage_bytes,
            lambda ranked: store(ranked.drop("ranks")),
            block_bytes // 2,
        )
        duplicate_spans = (
            ties.join(blocks.select("block", "wanted", "origins"), "block")
            .mapInArrow(
                partial(_find_tied_suffix_spans, length=passage_bytes),
                "digest binary, start long, end long",
            )
            .union(blocks.select(F.inline("copies")))
            .union(
                text_counts.where(F.col("count") > 1).select("digest", F.lit(0), "end")
            )
        )
        runs = assign_span_runs(duplicate_spans, "digest").groupBy("digest", "run")
        merged_spans = runs.agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
        spans_by_digest = merged_spans.groupBy("digest").agg(
            collect_sorted_spans().alias("spans")
        )
        span_lookup = materialize(
            spans_by_digest.join(text_counts.select("digest", "count"), "digest"),
            "repeated-spans",
        )

    # Short texts have no spans, so their join key only needs to distribute duplicates to avoid skew.
    join_key = F.when(F.length(text_bytes()) >= passage_bytes, _digest(text_bytes()))
    keyed = nest_columns(
        docs, digest=F.coalesce(join_key, F.hex(F.xxhash64("doc_id")).cast("binary"))
    )
    with_spans = salted_join(
        keyed, span_lookup, "digest", "count", F.col("row.doc_id"), "left"
    )
    with_spans = with_spans.withColumn("text", F.col("row.text")).withColumn(
        "text", text_bytes()
    )
    return unnest_columns(
        with_spans,
        spans=coalesce_spans("spans"),
        kept=remove_spans(F.col("text"), F.col("spans")),
    )


def _digest(data: Column) -> Column:
    return F.unhex(F.sha2(data, 256))


def _find_candidate_blocks(
    texts: DataFrame, n_bytes: int, length: int, block_bytes: int, store_result: Store
) -> DataFrame:
    texts = texts.withColumn("owner", F.xxhash64("text"))
    shared_anchors = find_shared_keys(
        texts,
        partial(candidates.anchor_keys, length=length),
        n_bytes // candidates.anchor_spacing(length),
    )
    with scratch(texts.sparkSession, "regions") as store:
        anchors_by_owner = (
            store(shared_anchors)
            .groupBy("owner")
            .agg(F.collect_set("key").alias("shared"))
        )
        regions = store(
            texts.groupBy("owner")
            .agg(F.collect_set(F.col("text").cast("string")).alias("texts"))
            .join(anchors_by_owner, "owner", "left")
            .select("shared", F.explode("texts").alias("text"))
            .withColumns({"digest": _digest(text_bytes()), "text": text_bytes()})
            .mapInArrow(
                partial(candidates.regions, length=length),
                from_arrow_schema(candidates.REGION_SCHEMA),
            )
        )
        n_blocks = (regions.agg(F.sum(F.length("text"))).first()[0] or 1) / block_bytes
        if n_blocks > BLOCKS_PER_PARTITION:
            # Splitting produces shorter regions with more overlap, roughly tripling the total size.
            n_blocks *= 3
            split_regions = partial(
                candidates.split_into_parts,
                length=length,
                n_parts=math.ceil(n_blocks / BLOCKS_PER_PARTITION),
            )
            regions = store(regions.mapInArrow(split_regions, regions.schema))
        clustering_cols = "part", "family", "digest", "start"
        return store_result(
            regions.repartitionByRange(
                math.ceil(n_blocks / BLOCKS_PER_TASK), *clustering_cols
            )
            .sortWithinPartitions(*clustering_cols)
            .mapInArrow(
                partial(candidates.blocks, length=length, block_bytes=block_bytes),
                from_arrow_schema(candidates.BLOCK_SCHEMA),
            )
            .withColumn("block", F.monotonically_increasing_id())
        )


def _find_tied_suffix_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        starts = np.concatenate(suffix_starts(block["wanted"]))
        is_tied = np.unpackbits(
            np.frombuffer(block["tied"], np.uint8), count=len(starts)
        ).view(bool)
        if is_tied.any():
            yield pa.RecordBatch.from_pylist(
                covered_spans(np.sort(starts[is_tied]), length, block["origins"])
            )
