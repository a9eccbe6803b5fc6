"""Detect license notices, including reworded or rewrapped ones, with an exact set-similarity join.

Each text is split into overlapping blocks of words. A block matches a template if it contains enough of the template's
distinct words. Words are ordered by block frequency across the corpus, rarest first, and three filters
(Xiao, Wang, Lin and Yu, 2008) prune candidate pairs without false negatives:

- prefix: a block allowed to miss m words of a template must contain one of the template's m + 1 rarest;
- length: the block has at least as many words as the required overlap;
- position: enough words follow the shared one, in both the block and the template.

The remaining pairs are verified by set intersection. Only built-in Spark functions are used, and no text is shuffled.
"""

import json
import math
import re
import string
from collections.abc import Iterable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.license_templates import PHRASES, TEMPLATES
from weekcast.sources.workspace import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_CONTAINMENT = 0.9
MAX_TEMPLATE_WORDS = 100_000
MATCHES_SCHEMA = "array<struct<block_start: int, label: string, containment: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Iterable[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Scan each text for license notices and return one row per row of ``docs``.

    - ``n_words``: the word count. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
      lower-cased. Word positions are zero-based.
    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of exact matches of ``phrases``, their
      minimum and maximum start positions (null if there are none), and their labels.
    - ``matches``: every block-template pair with at least ``min_containment``. If the words matching one template are
      a proper subset of those matching another in the same block, only the more specific template is kept.
    - ``labels``: the phrase and template match labels, sorted and comma-separated. ``score``: the highest containment
      among the matches, or 0 if there are none.

    Blocks overlap so that any passage up to 25% longer than the longest template fits entirely in one block.
    Null and empty texts have no words. Duplicate rows and null ids are scanned normally, other columns are
    ignored, and empty input gives empty output.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    template_words = [
        (label, words)
        for label, texts in templates.items()
        for words in map(words_of, texts)
        if words
    ]
    if not 0 < sum(len(words) for _, words in template_words) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates of one scan must hold 1 to {MAX_TEMPLATE_WORDS} words"
        )
    vocabulary = sorted({word for _, words in template_words for word in words})
    stride = block_stride(max(len(words) for _, words in template_words))

    lowercase_text = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    scanned = materialize(
        docs.select(
            "doc_id",
            F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
        ).select(
            F.monotonically_increasing_id().alias("row_no"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _find_phrase_positions(F.col("words"), phrases).alias("places"),
            _split_into_blocks(F.col("words"), vocabulary, stride).alias("blocks"),
        ),
        "license-blocks",
    )
    blocks = scanned.select("row_no", F.inline("blocks"))
    matches = _match_templates(
        blocks,
        template_words,
        _order_by_rarity(blocks, vocabulary),
        Fraction(str(min_containment)),
    )
    matches_by_row = (
        _keep_most_specific(matches)
        .groupBy("row_no")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("block_start", "label", "containment"))
            ).alias("matches")
        )
    )

    matches_col = F.coalesce("matches", F.array().cast(MATCHES_SCHEMA))
    return scanned.join(matches_by_row, "row_no", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        _concat_labels(F.col("places.label")).alias("base_labels"),
        _concat_labels(F.concat("places.label", matches_col["label"])).alias("labels"),
        F.coalesce(F.array_max(matches_col["containment"]), F.lit(0.0)).alias("score"),
        matches_col.alias("matches"),
    )


def words_of(template: str) -> list[str]:
    """Split a template or phrase into words, using the same rules as for documents."""
    return re.findall(
        WORD_PATTERN,
        template.translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )


def block_stride(max_template_length: int) -> int:
    """Return the stride between block starts, in words. The block size is twice the stride."""
    return math.ceil(1.25 * max_template_length)


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_occurrences(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda pos: (F.get(words, pos) == phrase[0])
            & (F.slice(words, pos + 1, len(phrase)) == F.lit(phrase)),
        )
        starts = F.when(F.array_contains(words, phrase[0]), starts).otherwise(F.array())
        return F.transform(
            starts,
            lambda pos: F.struct(pos.alias("start"), F.lit(label).alias("label")),
        )

    empty_array = F.array().cast("array<struct<start: int, label: string>>")
    return F.concat(
        empty_array,
        *(
            find_occurrences(words_of(text), label)
            for text, label in phrases.items()
            if words_of(text)
        ),
    )


def _split_into_blocks(words: Column, vocabulary: list[str], stride: int) -> Column:
    """Split a text into overlapping blocks. Out-of-vocabulary words cannot affect containment and are dropped."""

    def build_block(start: Column) -> Column:
        vocab_words = F.filter(
            F.slice(words, start + 1, 2 * stride), lambda word: word.isin(vocabulary)
        )
        return F.struct(
            start.alias("block_start"), F.array_distinct(vocab_words).alias("tokens")
        )

    return F.transform(
        F.sequence(
            F.lit(0), F.greatest(F.size(words) - stride - 1, F.lit(0)), F.lit(stride)
        ),
        build_block,
    )


def _order_by_rarity(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the vocabulary by ascending block frequency. At most one count per word is collected to the driver."""
    frequency = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda token: (frequency.get(token, 0), token))


def _build_prefix_index(
    template_words: list[tuple[str, list[str]]],
    order: list[str],
    min_containment: Fraction,
) -> list[dict]:
    rank = {token: pos for pos, token in enumerate(order)}
    entries = []
    for label, words in template_words:
        template = sorted(set(words), key=rank.get)
        min_overlap = math.ceil(min_containment * len(template))
        entries += [
            {
                "token": token,
                "template_at": pos,
                "template": template,
                "needed": min_overlap,
                "label": label,
            }
            for pos, token in enumerate(template[: len(template) - min_overlap + 1])
        ]
    return entries


def _create_index_df(spark: SparkSession, entries: list[dict]) -> DataFrame:
    schema = "array<struct<token: string, template_at: int, template: array<string>, needed: int, label: string>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(entries)), schema))
    )


def _match_templates(
    blocks: DataFrame,
    template_words: list[tuple[str, list[str]]],
    order: list[str],
    min_containment: Fraction,
) -> DataFrame:
    entries = _build_prefix_index(template_words, order, min_containment)
    prefix_tokens = sorted({entry["token"] for entry in entries})
    probes = (
        blocks.filter(F.exists("tokens", lambda token: token.isin(prefix_tokens)))
        .withColumn("tokens", F.array_intersect(F.lit(order), "tokens"))
        .select("*", F.posexplode("tokens").alias("block_at", "token"))
    )
    is_long_enough = F.size("tokens") >= F.col("needed")
    max_overlap = F.least(
        F.size("tokens") - F.col("block_at"), F.size("template") - F.col("template_at")
    )
    # The join emits a pair once per shared prefix token; deduplicate by keeping the row for the rarest one.
    is_first_shared_token = F.get("shared", 0) == F.col("token")
    return (
        probes.join(
            F.broadcast(_create_index_df(blocks.sparkSession, entries)), "token"
        )
        .filter(is_long_enough & (max_overlap >= F.col("needed")))
        .withColumn("shared", F.array_intersect("template", "tokens"))
        .filter(is_first_shared_token & (F.size("shared") >= F.col("needed")))
        .withColumn("containment", F.size("shared") / F.size("template"))
        .select("row_no", "block_start", "label", "shared", "containment")
    )


def _keep_most_specific(matches: DataFrame) -> DataFrame:
    def is_proper_superset(other: Column) -> Column:
        return (F.size(other) > F.size("shared")) & (
            F.size(F.array_except("shared", other)) == 0
        )

    block_overlaps = F.collect_list("shared").over(
        Window.partitionBy("row_no", "block_start")
    )
    return matches.withColumn("rivals", block_overlaps).filter(
        ~F.exists("rivals", is_proper_superset)
    )


def _concat_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
