"""Predefined corpus queries. Each takes a SparkSession and a data directory and runs one operator on a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.decontamination import contamination_report
from weekcast.llm.frames import text_bytes
from weekcast.llm.jaccard_join import similarity_components
from weekcast.llm.language_id import fit_language_model, identify_languages
from weekcast.llm.licenses import scan_licenses
from weekcast.llm.line_dedup import remove_boilerplate
from weekcast.llm.neighbours import build_index, search
from weekcast.llm.packing import packing_plan
from weekcast.llm.sharding import assign_shards, shard_for_key
from weekcast.llm.suffix_dedup import remove_duplicate_passages
from weekcast.llm.toxicity import (
    DEFAULT_THRESHOLD,
    fit_toxicity,
    flag_toxic,
    calibrate_language_thresholds,
    score_toxicity,
)
from weekcast.sources.tables import read_table
from weekcast.sources.workspace import materialize

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
QUERY_ID_MODULUS = 50


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more sources, returning each text with its original and removed line counts."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and classify at both 0.5 and a per-language threshold, holding out 20% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, n_folds=5)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = materialize(
        score_toxicity(docs, fit_toxicity(docs, train_labels)).select(
            "doc_id", "lang", "score"
        ),
        "toxicity",
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    return flag_toxic(
        scored, calibrate_language_thresholds(scored, train_labels)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "flagged",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot with 40 shards, plus its shard after scaling to 41."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(records, N_SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", N_SHARDS + 1)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document by explicit name or notice text."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("matches")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of at most 2,048 tokens."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity of at least 0.85."""
    return similarity_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by minimum code length, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, n_folds=4)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a digest of the matched item ids."""
    report = contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes in duplicate 400-byte passages and a digest of the remaining bytes."""
    n_bytes = F.length(text_bytes()).cast("long")
    return remove_duplicate_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings),
        embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return a fold membership predicate based on the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold,
        F.lit(False),
    )
