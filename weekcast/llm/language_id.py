"""Compression-based language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which it
was observed, after an escape from every longer one (Moffat's method C, with exclusions). The counts are fixed after
training, so a text has one exact code length per language, and the language with the shortest is predicted.

Texts are lower-cased first, and each run of non-letter ASCII characters is collapsed to one space, so that layout,
numbers and markup do not favour any language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.arrays import (
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER_64,
    search_sorted,
    sliding_int_view,
    mark_run_starts,
)
from weekcast.llm.frames import unnest_columns, nest_columns
from weekcast.llm.words import LETTERS, SPACE, iter_text_chunks, make_text_udf
from weekcast.sources.workspace import scratch

UNDETERMINED = "und"
ORDER = 4
MAX_NODES = 2_000_000
MIN_SCORE = 0.9
MAX_BITS_PER_BYTE = 8.0

TEXT_START = b"\xff" * 7 + b" "
THRESHOLDS_PER_DOUBLING = 4
SLICE_BYTES = 1 << 16
COUNT_CHUNK_BYTES = 1 << 21
CACHED_LENGTHS = 1 << 22
FIXED_POINT_SCALE = 2**24


@dataclass(frozen=True)
class LanguageModel:
    """Per-language context trees, each stored as sorted nodes and their counts.

    A node is an integer whose bytes are a sentinel 1, then a context of up to ``order`` bytes, then the next byte.
    """

    order: int
    trees: dict[str, tuple[np.ndarray, np.ndarray]]


def fit_language_model(
    labelled: DataFrame, order: int = ORDER, max_nodes: int = MAX_NODES
) -> LanguageModel:
    """Fit a model by counting the contexts in each full ``text`` by ``lang``. Rows where either is null are ignored.

    ``max_nodes`` is split evenly across languages; a tree over its limit has its least frequent nodes pruned. This
    bounds the data collected to the driver and later broadcast, at 16 bytes per node.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be 0 to 6")
    suffixes = [
        F.col("gram").bitwiseAND(256**size - 1) + 256**size
        for size in range(1, order + 2)
    ]
    with scratch(labelled.sparkSession, "contexts") as store:
        node_counts = store(
            labelled.select(F.col("lang").cast("string"), "text")
            .dropna()
            .mapInArrow(
                partial(_count_grams, order=order), "lang string, gram long, n long"
            )
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
            .select("lang", F.explode(F.array(*suffixes)).alias("node"), "n")
            .groupBy("lang", "node")
            .agg(F.sum("n").alias("n"))
        )
        max_nodes_per_lang = max_nodes // max(
            1, node_counts.select("lang").distinct().count()
        )
        # A context is never rarer than its extensions, so pruning by count preserves a retained node's ancestors.
        cumulative_nodes = F.sum("count").over(
            Window.partitionBy("lang").orderBy(F.desc("n"))
        )
        min_counts = (
            node_counts.groupBy("lang", F.floor(F.log2("n") * THRESHOLDS_PER_DOUBLING))
            .agg(F.count("*").alias("count"), F.min("n").alias("n"))
            .withColumn("count", cumulative_nodes)
            .filter(F.col("count") <= max_nodes_per_lang)
            .groupBy("lang")
            .agg(F.min("n").alias("floor"))
        )
        retained = (
            node_counts.join(F.broadcast(min_counts), "lang")
            .filter(F.col("n") >= F.col("floor"))
            .drop("floor")
            .toArrow()
        )

    trees = {}
    for lang in sorted(retained["lang"].unique().to_pylist()):
        tree = retained.filter(pc.equal(retained["lang"], lang)).sort_by("node")
        trees[lang] = tree["node"].to_numpy().astype(np.uint64), tree["n"].to_numpy()
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its posterior probability under a uniform prior) and ``bits_per_byte``.

    Predictions use only the full ``text``. A null text, a text with no letters, or an empty model gives ``und``, 0 and
    null. Ties are broken by language name, ascending. All rows are preserved, including duplicates, and empty input
    gives empty output. Other columns pass through unless they share a name with an output column.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast((model.order, model.trees))
    predict_udf = make_text_udf(
        lambda: CodeLengthScorer(*model_bc.value).guess,
        "struct<lang string, score double, bits_per_byte double>",
    )
    predictions = nest_columns(
        docs, guess=predict_udf(F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))
    )
    return unnest_columns(
        predictions,
        lang_pred=F.col("guess.lang"),
        score=F.col("guess.score"),
        bits_per_byte=F.col("guess.bits_per_byte"),
    )


def filter_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Keep rows whose language is confidently identified, filling a null ``lang`` with the prediction.

    A document is dropped if it is undetermined, if no language reaches ``min_score``, or if the best language exceeds
    ``max_bits_per_byte``, which indicates a language or script the model was not trained on.
    """
    predictions = identify_languages(nest_columns(docs, text=F.col("text")), model)
    identified = predictions.filter(
        (F.col("score") >= min_score) & (F.col("bits_per_byte") <= max_bits_per_byte)
    )
    return unnest_columns(identified, lang=F.coalesce("row.lang", "lang_pred"))


class ContextTree:
    """Static PPM statistics for one language, stored as sorted arrays."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray):
        self.nodes, self.counts = nodes, counts
        context_starts = np.flatnonzero(mark_run_starts(nodes >> 8))
        self.contexts = nodes[context_starts] >> 8
        self.totals = np.add.reduceat(counts, context_starts)
        self.n_followers = np.diff(context_starts, append=len(nodes))
        # After an escape, the bytes seen in a context are excluded; sum their counts in the next shorter context.
        suffix_masks = LOW_BYTE_MASKS[np.searchsorted(LOW_BYTE_MASKS, nodes) - 2]
        suffix_idx, exists = search_sorted(
            nodes, (nodes & suffix_masks) + suffix_masks + 1
        )
        self.ruled_out = np.add.reduceat(counts[suffix_idx] * exists, context_starts)

    def code_lengths(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding ``order`` bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded_weight = n_excluded = np.zeros(len(grams), np.int64)
        for mask in LOW_BYTE_MASKS[order + 1 : 0 : -1]:
            nodes = (grams[pending] & mask) + mask + 1
            context_idx, is_known = search_sorted(self.contexts, nodes >> 8)
            node_idx, is_coded = search_sorted(self.nodes, nodes)
            escapes = np.where(is_known, self.n_followers[context_idx] - n_excluded, 0)
            weight = np.where(is_coded, self.counts[node_idx], escapes)
            used = escapes > 0
            bits[pending[used]] += np.log2(
                (self.totals[context_idx] - excluded_weight + escapes)[used]
                / weight[used]
            )
            pending = pending[~is_coded]
            context_idx = context_idx[~is_coded]
            is_known = is_known[~is_coded]
            excluded_weight = self.ruled_out[context_idx] * is_known
            n_excluded = self.n_followers[context_idx] * is_known
        bits[pending] += np.log2(256 - n_excluded)
        return bits


class CodeLengthScorer:
    """Scores texts by code length in every language. A fixed-size cache avoids tree traversals for frequent n-grams.

    Lengths are summed as integer multiples of 1 / ``FIXED_POINT_SCALE``, so results do not depend on batching.
    """

    def __init__(self, order: int, trees: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.order, self.languages = order, list(trees)
        self.trees = [ContextTree(*tree) for tree in trees.values()]
        self.slot_bits = (CACHED_LENGTHS // max(4, len(trees))).bit_length() - 1
        self.cached_grams = np.full(2**self.slot_bits, LOW_BYTE_MASKS[8])
        self.cached_lengths = np.zeros((2**self.slot_bits, len(trees)), np.int64)

    def code_lengths(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits per language, and its number of encoded bytes."""
        totals = np.zeros((len(texts), len(self.trees)), np.int64)
        n_bytes = np.zeros(len(texts), np.int64)
        for grams, bounds in gram_slices(texts, self.order, SLICE_BYTES):
            text_indices = np.flatnonzero(np.diff(bounds))
            totals[text_indices] += np.add.reduceat(
                self._gram_lengths(grams), bounds[text_indices]
            )
            n_bytes += np.diff(bounds)
        return totals / FIXED_POINT_SCALE, n_bytes

    def guess(self, texts: list[bytes]) -> Iterator[tuple[str, float, float | None]]:
        """Yield the predicted language, its probability and its bits per byte for each text."""
        for bits, n_bytes in zip(*self.code_lengths(texts), strict=True):
            if n_bytes and self.languages:
                best = bits.argmin()
                yield self.languages[best], 1 / np.exp2(bits[best] - bits).sum(), bits[
                    best
                ] / n_bytes
            else:
                yield UNDETERMINED, 0.0, None

    def _gram_lengths(self, grams: np.ndarray) -> np.ndarray:
        slots = self._slots(grams)
        lengths = self.cached_lengths.take(slots, axis=0)
        cache_misses = np.flatnonzero(self.cached_grams.take(slots) != grams)
        new_grams, inverse = np.unique(grams[cache_misses], return_inverse=True)
        new_lengths = np.empty((len(new_grams), len(self.trees)), np.int64)
        for lang_idx, tree in enumerate(self.trees):
            new_lengths[:, lang_idx] = np.rint(
                tree.code_lengths(new_grams, self.order) * FIXED_POINT_SCALE
            )
        lengths[cache_misses] = new_lengths[inverse]
        slots, first_idx = np.unique(self._slots(new_grams), return_index=True)
        self.cached_grams[slots], self.cached_lengths[slots] = (
            new_grams[first_idx],
            new_lengths[first_idx],
        )
        return lengths

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return (grams * HASH_MULTIPLIER_64 >> (64 - self.slot_bits)).view(np.int64)


def normalise_text(text: bytes) -> bytes:
    """Normalise a text for encoding: lower-cased words, each followed by one space."""
    data = np.frombuffer(
        b" " + text.decode(errors="replace").lower().encode().translate(LETTERS) + b" ",
        np.uint8,
    )
    in_word = data != SPACE
    return data[1:][in_word[1:] | in_word[:-1]].tobytes()


def gram_slices(
    texts: list[bytes], order: int, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield slices of up to ``size`` integer-packed n-grams (context plus byte), with each text's offsets in them."""
    padded_texts = [TEXT_START + normalise_text(text) for text in texts]
    grams = [sliding_int_view(padded, ">u8")[1:] for padded in padded_texts]
    bounds = np.cumsum([0, *map(len, grams)])
    for start in range(0, bounds[-1], size):
        clipped = np.clip(bounds, start, start + size)
        text_indices = np.flatnonzero(np.diff(clipped))
        segments = [
            grams[i][clipped[i] - bounds[i] : clipped[i + 1] - bounds[i]]
            for i in text_indices
        ]
        yield np.concatenate(segments, dtype=np.uint64) & LOW_BYTE_MASKS[
            order + 1
        ], clipped - start


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang)), COUNT_CHUNK_BYTES
            ):
                for grams, _ in gram_slices(texts, order, 2 * COUNT_CHUNK_BYTES):
                    distinct, counts = np.unique(
                        grams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(distinct)),
                            "gram": distinct,
                            "n": counts,
                        }
                    )
