"""Scale the number of shuffle partitions with the input size.

Spark sizes tasks by compressed input bytes. An order line compresses to a few bytes but takes on the order of a hundred
after grouping, filling missing weeks and sorting, so a default-sized task would need gigabytes of memory.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from weekcast.sources.files import get_file_size

FILE_BYTES_PER_TASK = 2 << 20
ROWS_PER_TASK = 500_000
MAX_FILE_SIZE_LOOKUPS = 100

# An aggregation-only task can handle this many times the rows of a task that also fills missing weeks and sorts.
MAX_TASK_SIZE_FACTOR = 8

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
MAX_SPLIT_BYTES = 12 << 20

# Per-session stack of split sizes to restore, one for each active small_splits context, oldest first.
_previous_split_sizes: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_previous_split_sizes_lock = Lock()


def estimate_partitions_from_files(rows: DataFrame) -> int | None:
    """Estimate a partition count from the input file sizes. Return None if one partition per core is enough."""
    files = [] if rows.isStreaming else sorted(rows.inputFiles())
    if not files:
        return None
    spark = rows.sparkSession
    sampled_files = files[:: math.ceil(len(files) / MAX_FILE_SIZE_LOOKUPS)]
    n_bytes = (
        sum(get_file_size(spark, url) for url in sampled_files)
        * len(files)
        / len(sampled_files)
    )
    return _for_all_cores(spark, n_bytes / FILE_BYTES_PER_TASK)


def estimate_partitions_from_count(rows: DataFrame) -> int | None:
    """Estimate a partition count from the row count, for DataFrames without input files, such as a micro-batch."""
    return _for_all_cores(rows.sparkSession, rows.count() / ROWS_PER_TASK)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input to keep task size bounded."""
    n_tasks = estimate_partitions_from_files(rows)
    return rows.repartition(n_tasks, *keys) if n_tasks else rows.repartition(*keys)


def spread(rows: DataFrame, n_tasks: int | None, *keys: str) -> DataFrame:
    """Repartition into ``n_tasks`` partitions before an aggregation, window or join on ``keys``. No-op for None."""
    return rows.repartition(n_tasks, *keys) if n_tasks else rows


def repartition_for_aggregation(
    rows: DataFrame, n_tasks: int | None, *keys: str
) -> DataFrame:
    """Repartition before a simple aggregation on high-cardinality keys. No-op if ``n_tasks`` is None.

    Up to the bypass merge threshold, Spark writes shuffle output directly to disk; above it, each task buffers its
    input split. Partitions are therefore allowed to grow, up to a limit, before their count exceeds the threshold.
    """
    if n_tasks:
        bypass_threshold = int(
            rows.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
        )
        cores = rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            min(n_tasks, bypass_threshold),
            math.ceil(n_tasks / MAX_TASK_SIZE_FACTOR),
            cores,
        )
    return spread(rows, n_tasks, *keys)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size for jobs that run inside the context.

    A task buffers its whole split if it feeds a shuffle above the bypass merge threshold or aggregates on
    high-cardinality keys. The setting is session-wide; if contexts overlap across threads, the last to exit restores it.
    """
    with _previous_split_sizes_lock:
        previous_size = spark.conf.get(SPLIT_SIZE_KEY)
        n_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            previous_size
        )
        spark.conf.set(SPLIT_SIZE_KEY, min(n_bytes, MAX_SPLIT_BYTES))
        _previous_split_sizes.setdefault(spark, []).append(previous_size)
    try:
        yield
    finally:
        with _previous_split_sizes_lock:
            spark.conf.set(SPLIT_SIZE_KEY, _previous_split_sizes[spark].pop())


def _for_all_cores(spark: SparkSession, n_tasks: float) -> int | None:
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(n_tasks / cores) if n_tasks > cores else None
