"""Data quality profiling for a raw order export: find, count and sample malformed and duplicate lines."""

import random
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.columns import (
    CATEGORY,
    DAILY_KEYS,
    DAY,
    LINE_KEYS,
    N_LINES,
    PRODUCT,
    QUANTITY,
    RAW_COLUMNS,
    RAW_DATE,
    RAW_QUANTITY,
    WAREHOUSE,
)
from weekcast.functions.expressions import evaluate_once
from weekcast.functions.parsing import is_parenthesised, parse_day, parse_quantity
from weekcast.operators.blocks import add_running_total
from weekcast.operators.cleaning import has_keys, is_valid, parse_lines
from weekcast.sources.tables import create_small_dataframe
from weekcast.sources.workspace import prepare_lookup_table

HOT_KEY_LINES = 20_000
COPIES_PER_CHUNK = 100_000
SAMPLE_BUCKETS = 1024

_KEY_HASH = "key_hash"


def find_lines_without_date(raw_df: DataFrame) -> DataFrame:
    """Return the lines without a parseable date, with ``reason`` set to ``missing`` or ``unreadable``."""
    reason = F.when(F.trim(RAW_DATE) != "", "unreadable").otherwise("missing")
    return raw_df.filter(parse_day(F.col(RAW_DATE)).isNull()).withColumn(
        "reason", reason
    )


def find_parenthesised_lines(raw_df: DataFrame) -> DataFrame:
    """Return the lines whose raw quantity contains an opening parenthesis, with the parsed ``quantity``."""
    raw_quantity = F.col(RAW_QUANTITY)
    return raw_df.filter(raw_quantity.contains("(")).withColumn(
        QUANTITY, parse_quantity(raw_quantity)
    )


def find_duplicate_lines(
    raw_df: DataFrame, hot_lines: int = HOT_KEY_LINES
) -> DataFrame:
    """Return all but the first line per product, warehouse, category and day, numbered by ``copy_no``.

    Lines are ordered by raw quantity, nulls first. Most keys use a single window. To avoid skew, hot keys (roughly
    ``hot_lines`` lines or more) are pre-aggregated into counts of identical lines, then numbered across many tasks.
    """
    lines = _add_daily_key_hash(raw_df)
    hot_keys = prepare_lookup_table(_estimate_hot_keys(raw_df, hot_lines))
    if hot_keys.isEmpty():
        numbered_df = _number_duplicates_by_window(lines)
    else:
        regular_df, skewed_df = (
            lines.join(hot_keys, _KEY_HASH, how) for how in ("left_anti", "left_semi")
        )
        numbered_df = _number_duplicates_by_window(regular_df).unionByName(
            _number_hot_key_duplicates(skewed_df), allowMissingColumns=True
        )
    return numbered_df.filter(F.col("copy_no") >= 2).select(
        *DAILY_KEYS, "copy_no", RAW_QUANTITY
    )


def explode_copy_numbers(
    df: DataFrame, first: Column, last: Column, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Explode each row into one per ``copy_no`` from ``first`` to ``last``, chunking long ranges across tasks."""
    chunk_start = F.col("chunk_start")
    chunks = df.withColumn(
        "chunk_start", F.explode(F.sequence(first, last, F.lit(chunk)))
    )
    copy_numbers = F.sequence(chunk_start, F.least(chunk_start + (chunk - 1), last))
    # An explicit partition count stops AQE from coalescing the partitions, which are small until exploded.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        chunks.repartition(n_partitions, *chunks.columns)
        .withColumn("copy_no", F.explode(copy_numbers))
        .drop(chunk_start)
    )


def build_quality_aggregates() -> dict[str, Column]:
    """Build aggregate expressions that count all parsed lines, each type of data quality issue, and valid lines."""
    return {
        N_LINES: F.count("*"),
        "n_no_date": F.count_if(F.col(DAY).isNull()),
        "n_bad_quantity": F.count_if(F.col(QUANTITY).isNull()),
        "n_parenthesised": F.count_if(is_parenthesised(F.col(RAW_QUANTITY))),
        "n_valid": F.count_if(is_valid()),
    }


def build_audit_report(raw_df: DataFrame) -> DataFrame:
    """Build a one-row report in a single scan: malformed and duplicate line counts, plus statistics of valid lines."""
    quality_aggs = build_quality_aggregates()
    has_valid = F.col("n_valid") > 0
    daily_stats = (
        parse_lines(raw_df)
        .groupBy(*DAILY_KEYS)
        .agg(
            *(expr.alias(name) for name, expr in quality_aggs.items()),
            F.sum(F.when(is_valid(), F.col(QUANTITY))).alias(QUANTITY),
        )
    )
    key_stats = daily_stats.groupBy(*LINE_KEYS).agg(
        *(F.sum(name).alias(name) for name in (*quality_aggs, QUANTITY)),
        F.count("*").alias("n_days"),
        F.count_if(has_valid).alias("n_daily_rows"),
        F.min(F.when(has_valid, F.col(DAY))).alias("first_day"),
        F.max(F.when(has_valid, F.col(DAY))).alias("last_day"),
    )

    def sum_or_zero(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    def count_distinct_valid(key: str) -> Column:
        return F.count_distinct(F.when(has_valid, F.col(key)))

    return key_stats.agg(
        sum_or_zero(N_LINES).alias(N_LINES),
        sum_or_zero(F.when(~has_keys(), F.col(N_LINES))).alias("n_missing_key"),
        *(
            sum_or_zero(name).alias(name)
            for name in ("n_no_date", "n_bad_quantity", "n_parenthesised")
        ),
        sum_or_zero(F.col(N_LINES) - F.col("n_days")).alias("n_duplicates"),
        sum_or_zero("n_valid").alias("n_valid"),
        sum_or_zero("n_daily_rows").alias("n_daily_rows"),
        count_distinct_valid(PRODUCT).alias("n_products"),
        count_distinct_valid(WAREHOUSE).alias("n_warehouses"),
        count_distinct_valid(CATEGORY).alias("n_categories"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum(QUANTITY).alias("total_quantity"),
    )


def sample_lines(raw_df: DataFrame, size: int = 1, seed: int = 0) -> DataFrame:
    """Sample ``size`` lines without replacement from each pool: ``any``, ``no_date`` and ``parenthesised``.

    Sampling is uniform within a pool, duplicates included, and depends only on the seed and the data, not on row
    order. The first scan counts each pool's lines per hash bucket and allocates the samples to buckets, so the second
    scan shuffles only the selected buckets.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    pools = F.array(
        F.lit("any"),
        F.when(parse_day(F.col(RAW_DATE)).isNull(), "no_date"),
        F.when(is_parenthesised(F.col(RAW_QUANTITY)), "parenthesised"),
    )
    bucket = F.pmod(F.xxhash64(*RAW_COLUMNS), F.lit(SAMPLE_BUCKETS))
    pooled_df = (
        raw_df.select(*RAW_COLUMNS, F.explode(pools).alias("pool"))
        .dropna(subset="pool")
        .withColumn("bucket", bucket)
    )

    allocations = _allocate_samples_to_buckets(pooled_df, size, seed)
    line_counts = (
        pooled_df.join(F.broadcast(allocations), ["pool", "bucket"])
        .groupBy(*allocations.columns, *RAW_COLUMNS)
        .count()
    )
    # Serialise to JSON: hashing the fields directly cannot distinguish lines that differ only in which field is null.
    line_counts = line_counts.withColumn("line", F.to_json(F.struct(*RAW_COLUMNS)))
    sample_window = Window.partitionBy("pool", "bucket").orderBy(
        F.xxhash64(F.lit(seed), "line", "copy_no"), "line"
    )
    return (
        explode_copy_numbers(line_counts, F.lit(1), F.col("count"))
        .withColumn("draw_no", F.row_number().over(sample_window))
        # The literal bound lets Spark push the rank limit below the shuffle, so each task sends only its top rows.
        .filter((F.col("draw_no") <= size) & (F.col("draw_no") <= F.col("n_draws")))
        .select("pool", "pool_size", *RAW_COLUMNS)
    )


def _add_daily_key_hash(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(
        "*", evaluate_once({DAY: parse_day(F.col(RAW_DATE))})
    ).withColumn(_KEY_HASH, F.xxhash64(*DAILY_KEYS))


def _estimate_hot_keys(raw_df: DataFrame, hot_lines: int) -> DataFrame:
    """Estimate from a sample which keys have ``hot_lines`` lines or more. This affects performance, not results."""
    fraction = min(20 / hot_lines, 1.0)
    key_counts = (
        _add_daily_key_hash(raw_df.sample(fraction, seed=0)).groupBy(_KEY_HASH).count()
    )
    return key_counts.filter(F.col("count") >= fraction * hot_lines).select(_KEY_HASH)


def _number_duplicates_by_window(lines: DataFrame) -> DataFrame:
    key_window = Window.partitionBy(_KEY_HASH, *DAILY_KEYS).orderBy(RAW_QUANTITY)
    return lines.withColumn("copy_no", F.row_number().over(key_window).cast("long"))


def _number_hot_key_duplicates(lines: DataFrame) -> DataFrame:
    line_counts = lines.groupBy(*DAILY_KEYS, RAW_QUANTITY).count()
    ranges = add_running_total(
        line_counts, DAILY_KEYS, RAW_QUANTITY, "count", "last_no"
    )
    return explode_copy_numbers(
        ranges, F.col("last_no") - F.col("count") + 1, F.col("last_no")
    )


def _allocate_samples_to_buckets(
    pooled_df: DataFrame, size: int, seed: int
) -> DataFrame:
    """Return the number of lines to sample per pool and bucket: at most ``3 * SAMPLE_BUCKETS`` rows."""
    bucket_sizes: dict[str, dict[int, int]] = {}
    for pool, bucket, count in sorted(
        pooled_df.groupBy("pool", "bucket").count().collect()
    ):
        bucket_sizes.setdefault(pool, {})[bucket] = count

    allocations = []
    for pool, sizes in bucket_sizes.items():
        buckets, end_offsets = list(sizes), list(accumulate(sizes.values()))
        positions = random.Random(f"{seed}:{pool}").sample(
            range(end_offsets[-1]), min(size, end_offsets[-1])
        )
        sample_counts = Counter(
            buckets[bisect_right(end_offsets, position)] for position in positions
        )
        allocations += [
            (pool, bucket, end_offsets[-1], n_draws)
            for bucket, n_draws in sample_counts.items()
        ]
    return create_small_dataframe(
        pooled_df.sparkSession,
        allocations,
        "pool string, bucket bigint, pool_size bigint, n_draws int",
    )
