"""Benchmark decontamination of training data by word n-gram matching.

Each word n-gram of a benchmark item (ten words by default) is a window. The set of window hashes is broadcast, and a
single scan of the corpus looks up the hash of every n-gram. The few candidate hits are then verified against the window
text, so a hash collision never causes a false positive. Either the matching spans or whole documents can be removed.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item with at least one word
but shorter than a window forms a single window. Null texts have no words. An item with a null id still produces hits
but is not listed in the report.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.arrays import search_sorted
from weekcast.llm.frames import document_key, salted_join, unnest_columns, nest_columns
from weekcast.llm.spans import (
    assign_span_runs,
    coalesce_spans,
    collect_sorted_spans,
    remove_spans,
)
from weekcast.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    make_text_udf,
    compute_ngram_hashes,
)
from weekcast.sources.workspace import materialize, scratch

WINDOW_WORDS = 10
MAX_BROADCAST_HASHES = 4_000_000
MAX_SIEVE_BITS = 28
HIT_SCHEMA = (
    "struct<first_word: long, end_word: long, start: long, end: long, window: binary>"
)
SCAN_SCHEMA = f"struct<n_words: long, hits: array<{HIT_SCHEMA}>>"
WINDOWS_SCHEMA = "array<struct<hash: long, size: int, window: binary>>"


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``spans`` for each row of ``docs``.

    ``n_hit`` counts the words covered by any matching window, ``spans`` holds their byte ranges, and ``items`` holds
    the distinct ids of the matched items as sorted strings. Duplicate rows and null ids are reported like any other,
    and other columns are ignored. An empty benchmark produces no hits. A benchmark with more than ``max_hashes``
    windows is broadcast only as a bitmap filter of at most 32 MB, which leaves more candidates to verify but gives the
    same result.
    """
    scanned, contaminated = _scan(docs, benchmark, window_words, max_hashes)
    return scanned.join(contaminated, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        coalesce_spans("spans").alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark window, preserving all columns."""
    _, contaminated = _scan(docs, benchmark, window_words, MAX_BROADCAST_HASHES)
    return unnest_columns(
        nest_columns(docs, key=document_key()).join(contaminated, "key", "left_anti")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows of ``docs`` with every matching window removed from ``text``. Null texts stay null."""
    _, contaminated = _scan(docs, benchmark, window_words, MAX_BROADCAST_HASHES)
    with_spans = nest_columns(docs, key=document_key()).join(
        contaminated, "key", "left"
    )
    with_spans = with_spans.withColumn("data", F.col("row.text").cast("binary"))
    return unnest_columns(
        with_spans, text=remove_spans(F.col("data"), F.col("spans")).cast("string")
    )


def _scan(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_hashes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of every row, and the verified hits aggregated per distinct contaminated document."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    with scratch(docs.sparkSession, "benchmark-windows") as store:
        windows_udf = make_text_udf(
            lambda: partial(_item_windows, size=window_words), WINDOWS_SCHEMA
        )
        items = benchmark.select(
            F.col("item_id").cast("string"), windows_udf("text").alias("windows")
        )
        windows = store(items.select("item_id", F.inline("windows")))
        window_filter = docs.sparkSession.sparkContext.broadcast(
            _build_window_filter(windows, max_hashes)
        )

        scan_udf = make_text_udf(
            lambda: partial(_find_candidate_hits, **window_filter.value), SCAN_SCHEMA
        )
        scanned = docs.select(
            document_key().alias("key"), scan_udf("text").alias("scan")
        ).select("key", "scan.*")
        scanned = materialize(scanned, "contamination-scan")

        hits = scanned.select("key", F.inline("hits"))
        window_items = windows.groupBy("window").agg(
            F.collect_set("item_id").alias("items")
        )
        matched_windows = store(
            hits.groupBy("window")
            .agg(F.count("*").alias("n_places"))
            .join(window_items, "window")
        )
        verified_hits = salted_join(
            hits.distinct(),
            matched_windows,
            "window",
            "n_places",
            F.struct("key", "start"),
        )
        return scanned, materialize(_aggregate_hits(verified_hits), "contamination")


def _aggregate_hits(hits: DataFrame) -> DataFrame:
    items = F.array_distinct(F.flatten(F.collect_set("items")))
    n_hit = F.max("end_word") - F.min("first_word")
    return (
        assign_span_runs(hits, "key")
        .groupBy("key", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            n_hit.alias("n_hit"),
            items.alias("items"),
        )
        .groupBy("key")
        .agg(
            F.sum("n_hit").alias("n_hit"),
            F.sort_array(items).alias("items"),
            collect_sorted_spans().alias("spans"),
        )
    )


def _build_window_filter(windows: DataFrame, max_hashes: int) -> dict:
    """Return the window sizes, a bitmap with a bit set per hash, and the sorted hashes if at most ``max_hashes``."""
    n_windows, sizes = windows.agg(F.count("*"), F.collect_set("size")).first()
    index_bits = min(n_windows.bit_length() + 7, MAX_SIEVE_BITS)
    bitmap_words = (
        windows.select(
            F.col("hash").bitwiseAND(2**index_bits - 1).cast("int").alias("bit")
        )
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(2**index_bits // 64, "<i8")
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    hashes = (
        np.sort(windows.select("hash").toArrow()["hash"].to_numpy())
        if n_windows <= max_hashes
        else None
    )
    return {"sizes": sorted(sizes), "sieve": bitmap.view(np.uint8), "hashes": hashes}


def _item_windows(texts: list[bytes], size: int) -> Iterator[list[tuple]]:
    words = Words.of(texts, LETTERS_AND_DIGITS)
    word_hashes = words.hashes()
    for first_word, count in zip(
        words.bounds.tolist(), words.counts.tolist(), strict=False
    ):
        length = min(size, count) or size
        ngram_hashes = compute_ngram_hashes(
            word_hashes[first_word : first_word + count], length
        ).view(np.int64)
        yield [
            (value, length, words.phrase(first_word + i, length))
            for i, value in enumerate(ngram_hashes.tolist())
        ]


def _find_candidate_hits(
    texts: list[bytes], sizes: list[int], sieve: np.ndarray, hashes: np.ndarray | None
) -> Iterator:
    words = Words.of(texts, LETTERS_AND_DIGITS)
    word_hashes = words.hashes()
    hits = [[] for _ in texts]
    for size in sizes:
        ngram_hashes = compute_ngram_hashes(word_hashes, size).view(np.int64)
        bit_indices = ngram_hashes & (8 * len(sieve) - 1)
        indices = np.flatnonzero(sieve[bit_indices >> 3] >> (bit_indices & 7) & 1)
        if hashes is not None:
            indices = indices[search_sorted(hashes, ngram_hashes[indices])[1]]
        text_ids = np.searchsorted(words.bounds, indices, "right") - 1
        is_within_text = indices + size <= words.bounds[text_ids + 1]
        indices = indices[is_within_text]
        text_ids = text_ids[is_within_text]
        offsets = words.text_starts[text_ids]
        positions = (
            indices - words.bounds[text_ids],
            words.starts[indices] - offsets,
            words.ends[indices + size - 1] - offsets,
        )
        for text_id, index, first_word, start, end in np.column_stack(
            [text_ids, indices, *positions]
        ).tolist():
            hits[text_id].append(
                (first_word, first_word + size, start, end, words.phrase(index, size))
            )
    return zip(words.counts.tolist(), hits, strict=True)
