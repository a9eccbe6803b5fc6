"""Document toxicity scoring with a convolutional classifier, and flagging with per-language thresholds.

The score depends only on the text. A global threshold would still treat languages unequally, because languages with
few labels get less confident scores, so each language's threshold is tuned on its own labelled documents.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.frames import sample_by_hash, text_bytes, unnest_columns, nest_columns
from weekcast.llm.text_cnn import TextCnn, train
from weekcast.llm.words import make_text_udf
from weekcast.sources.workspace import prepare_lookup_table, scratch

SAMPLE_ROWS = 12_000
SAMPLE_BYTES = 32 << 20
MAX_SAMPLED_TEXT_BYTES = 256 << 10
TOXIC_SAMPLE_FRACTION = 0.25
DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 256
MIN_CALIBRATION_ROWS = 10


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    max_text_bytes: int = MAX_SAMPLED_TEXT_BYTES,
    seed: int = 0,
) -> TextCnn:
    """Train the classifier on full texts whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels_df``.

    Texts of up to ``max_text_bytes`` bytes are sampled by hash, capped at ``sample_rows`` distinct texts and
    ``sample_bytes`` bytes in total. Toxic documents are rare, so a quarter of the rows is reserved for them. A
    document or text with conflicting labels is treated as toxic. If either class is missing, the model predicts
    the smoothed fraction of toxic labels for every text.
    """
    with scratch(docs_df.sparkSession, "toxicity-sample") as materialise:
        labelled_df = materialise(
            _deduplicate_labels(labels_df).join(
                docs_df.select("doc_id").distinct(), "doc_id"
            )
        )
        n_labels, n_toxic = labelled_df.agg(
            F.count("*"), F.count_if(F.col("toxic") == 1)
        ).first()
        toxic_quota = min(n_toxic, int(sample_rows * TOXIC_SAMPLE_FRACTION))
        toxic_df, non_toxic_df = (
            sample_by_hash(
                labelled_df.filter(F.col("toxic") == label),
                "doc_id",
                n_rows,
                quota,
                seed,
            )
            for label, n_rows, quota in (
                (1, n_toxic, toxic_quota),
                (0, n_labels - n_toxic, sample_rows - toxic_quota),
            )
        )
        candidates_df = materialise(
            docs_df.select("doc_id", text_bytes().alias("text"))
            .join(F.broadcast(toxic_df.unionByName(non_toxic_df)), "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
            .withColumns(
                {"turn": F.xxhash64("text", F.lit(seed)), "size": F.length("text")}
            )
            .filter(F.col("size") <= max_text_bytes)
        )
        sizes = (
            candidates_df.select("turn", "size")
            .orderBy("turn")
            .limit(sample_rows)
            .toArrow()
        )
        hashes = sizes["turn"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) <= sample_bytes
        ]
        sample = (
            candidates_df.filter(
                F.col("turn") <= F.lit(hashes[-1] if len(hashes) else None)
            )
            .toArrow()
            .sort_by("turn")
        )
    return train(
        sample["text"].to_pylist(),
        sample["toxic"].to_numpy(),
        (n_toxic + 0.1) / (n_labels + 1),
        seed,
    )


def score_toxicity(docs_df: DataFrame, model: TextCnn) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that the full ``text`` is toxic. Null is scored as an empty text.

    Long texts are processed in slices, which does not affect the score. All rows are preserved, including duplicates,
    and empty input gives empty output. An existing ``score`` column is overwritten; other columns pass through. The
    model has a fixed size of 17 MB and is broadcast.
    """
    weights = docs_df.sparkSession.sparkContext.broadcast(vars(model))
    return docs_df.withColumn(
        "score",
        make_text_udf(lambda: TextCnn(**weights.value).probabilities, "double")("text"),
    )


def calibrate_language_thresholds(
    scored_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Return, for each ``lang``, the ``threshold`` on ``score`` that maximises ``f1`` over all its labelled documents.

    Thresholds are multiples of 1 / ``THRESHOLD_STEPS``. Ties are broken by distance to the default, then by the lower
    value. Null languages and languages with fewer than ``MIN_CALIBRATION_ROWS`` rows of either class are omitted.
    """
    score_bucket = F.least(
        F.floor(F.col("score") * THRESHOLD_STEPS), F.lit(THRESHOLD_STEPS - 1)
    )
    histogram_df = (
        scored_df.select("doc_id", "lang", score_bucket.alias("step"))
        .dropna()
        .distinct()
        .join(_deduplicate_labels(labels_df), "doc_id")
        .groupBy("lang", "step")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
    )
    is_flagged = (F.col("step") >= F.col("cut")).cast("int")
    f1 = F.try_divide(
        2 * F.sum(is_flagged * F.col("n_toxic")),
        F.sum(is_flagged * F.col("n") + F.col("n_toxic")),
    )
    n_minority_class = F.least(F.sum("n_toxic"), F.sum("n") - F.sum("n_toxic"))
    rank_order = (
        F.desc("f1"),
        F.abs(F.col("threshold") - DEFAULT_THRESHOLD),
        "threshold",
    )
    return (
        histogram_df.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (F.col("cut") / THRESHOLD_STEPS).alias("threshold"))
        .agg(f1.alias("f1"), n_minority_class.alias("support"))
        .filter(F.col("support") >= MIN_CALIBRATION_ROWS)
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("lang").orderBy(*rank_order)),
        )
        .filter(F.col("place") == 1)
        .select("lang", "threshold", "f1")
    )


def flag_toxic(scored_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add ``threshold`` (per language, falling back to the default) and ``flagged`` (``score >= threshold``)."""
    joined_df = nest_columns(scored_df, lang=F.col("lang")).join(
        prepare_lookup_table(thresholds_df), "lang", "left"
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return unnest_columns(
        joined_df, threshold=threshold, flagged=F.col("row.score") >= threshold
    )


def _deduplicate_labels(labels_df: DataFrame) -> DataFrame:
    valid_df = labels_df.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    return valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
