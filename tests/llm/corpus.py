"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "key",
        "salt",
        "hot_key",
        "lines",
        "removed",
        "words",
        "data",
        "digest",
        "count",
        "item",
        "size",
    ),
    *(
        "block",
        "place",
        "guess",
        "spans",
        "score",
        "shard",
        "offset",
        "n_removed",
        "a.b",
    ),
]


def random_words(seed: int, n_words: int, alphabet: str = "abcdefghij") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghij") -> str:
    return " ".join(random_words(seed, n_words, alphabet))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate ID."""
    duplicate_row = (9003, random_text(3, 90), "en", "b")
    return [
        (9000, None, "en", "a"),
        (9001, "", None, None),
        (9002, " \t\r\n\x0b\x0c ", "en", ""),
        duplicate_row,
        duplicate_row,
        (9004, random_text(4, 30), "en", "a"),
        (9004, random_text(5, 30), None, "b"),
        (None, random_text(6, 80), "en", None),
        (None, None, None, None),
        (-7, "ÄÖÜ straße İK 日本語 😀 \x00 one,TWO", "de", "c"),
        (2**62, random_text(7, 60_000), "en", "a"),
        (9005, "x" * 30_000, "en", "a"),
        (9006, "123 456 !!!", "en", "a"),
    ]


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    return [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)]


def create_documents_df(spark, rows: list[tuple], n_partitions: int = 3) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that test for name collisions."""
    df = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(n_partitions)
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def count_rows(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def assert_columns_preserved(df: DataFrame, *output_columns: str) -> None:
    row = df.first().asDict()
    assert len(df.columns) == len(row)
    assert all(
        row[name] == "mine"
        for name in CONFLICTING_COLUMNS
        if name not in output_columns
    )
