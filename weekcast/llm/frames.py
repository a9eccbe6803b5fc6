"""Shared DataFrame helpers for the corpus operators: avoiding column name collisions and joining on skewed keys."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"
ROWS_PER_SALT = 128
MAX_SALTS = 16_384
MAX_HOT_KEYS = 10_000


def nest_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in the ``row`` struct and add working columns alongside it, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias(ROW),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_columns(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the input columns and append the result columns. A result replaces an input column of the same name."""
    names = rows.schema[ROW].dataType.names
    input_columns = {
        name.lower() if name.lower() in result_columns else name: F.col(ROW)[name]
        for name in names
    }
    # Compute the results first: in a single select, Spark could resolve names in their lambdas to the input columns.
    with_results = rows.select(
        ROW, *(column.alias(name) for name, column in result_columns.items())
    )
    columns = input_columns | {name: F.col(name) for name in result_columns}
    return with_results.select(
        *(column.alias(name) for name, column in columns.items())
    )


def document_key() -> Column:
    """Return a join key that distinguishes documents even with null or duplicate ids. Equal rows have equal keys."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute or copy it on every lambda call."""
    return F.transform(F.array(value), func)[0]


def top_by_weight(df: DataFrame, weight_col: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows of a materialized DataFrame, those with the largest positive ``weight_col``.

    The cutoff falls on a power of two and comes from a histogram. A sort with a limit would make every task send
    ``limit`` rows to a single partition.
    """
    histogram = (
        df.groupBy(F.floor(F.log2(weight_col)))
        .agg(F.min(weight_col), F.count("*"))
        .collect()
    )
    cutoff, n_rows = None, 0
    for _, min_weight, count in sorted(histogram, reverse=True):
        n_rows += count
        cutoff = min_weight if n_rows <= limit else cutoff
    return df.filter(F.col(weight_col) >= F.lit(cutoff))


def sample_by_hash(
    rows: DataFrame, key: str, n_rows: int, size: int, seed: int
) -> DataFrame:
    """Sample the ``size`` rows with the smallest key hashes from ``n_rows`` rows with distinct keys.

    A prefilter drops most other rows before the sort.
    """
    key_hash = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(2**40))
    candidates = rows.filter(
        key_hash < 2**40 * (size + 8 * math.sqrt(size) + 20) / max(n_rows, 1)
    )
    return candidates.orderBy(key_hash, key).limit(size)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialized ``lookup`` table with one row per key, salting hot keys to avoid skew.

    The lookup's ``count_col`` holds the approximate row count of each key. Rows with the hottest keys are salted by the
    hash of ``salt_by``, and the lookup row is replicated for each salt. The hashes of those keys are inlined in the
    query plan. At most ``MAX_HOT_KEYS`` keys are salted, and no other hot key has more than ``2 / MAX_HOT_KEYS`` of
    the rows.
    """
    hot_keys = lookup.filter(F.col(count_col) > ROWS_PER_SALT).select(
        F.xxhash64(key).alias("hash"), count_col
    )
    hashes_by_salt_count: dict[int, list[str]] = {}
    for key_hash, row_count in top_by_weight(
        hot_keys, count_col, MAX_HOT_KEYS
    ).collect():
        salt_count = min(
            4 ** math.ceil(math.log(row_count / ROWS_PER_SALT, 4)), MAX_SALTS
        )
        hashes_by_salt_count.setdefault(salt_count, []).append(f"{key_hash}L")
    n_salts = F.lit(1)
    for salt_count, hashes in hashes_by_salt_count.items():
        n_salts = F.when(
            F.expr(f"xxhash64(`{key}`) IN ({', '.join(hashes)})"), salt_count
        ).otherwise(n_salts)

    salted_rows = rows.withColumn("salt", F.pmod(F.hash(salt_by), n_salts))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "salt"], how).drop("salt")
