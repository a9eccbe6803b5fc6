"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the ``documents`` schema. ``run`` checkpoints each result as Parquet in the shared directory, so losing an
executor requires recomputing at most the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.decontamination import drop_contaminated
from weekcast.llm.frames import unnest_columns, nest_columns
from weekcast.llm.jaccard_join import drop_near_duplicates
from weekcast.llm.language_id import fit_language_model, filter_identified
from weekcast.llm.line_dedup import remove_boilerplate
from weekcast.llm.packing import packing_plan
from weekcast.sources.tables import read_table
from weekcast.sources.workspace import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents whose language cannot be identified."""
    return filter_identified(docs, fit_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, recompute ``n_chars``, and drop boilerplate-only documents.

    Duplicated articles keep their body, so that the next stage can retain one copy of each.
    """
    nested_df = nest_columns(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
    )
    cleaned_df = remove_boilerplate(nested_df, spare_copies=True)
    filtered_df = cleaned_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return unnest_columns(
        filtered_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity of at least 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item of the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of at most 2,048 tokens."""
    return packing_plan(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return each chunk's position in the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
