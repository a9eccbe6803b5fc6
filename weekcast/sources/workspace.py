"""Persist intermediate results so that they survive executor loss.

All files are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.session import is_single_machine
from weekcast.sources.files import HadoopDirectory

MAX_BROADCAST_ROWS = 500_000
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, use a temporary directory in local mode and raise otherwise."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_single_machine(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(
            configured_dir
            or HadoopDirectory(spark, tempfile.gettempdir()).create_temporary(
                "weekcast"
            )
        )
    return configured_dir or sc.getCheckpointDir()


def create_work_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the Spark application ends."""
    return HadoopDirectory(spark, get_checkpoint_dir(spark)).create_temporary(purpose)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so later scans can use column pruning and predicate pushdown."""
    return _write_and_read_back(
        rows, f"{create_work_dir(rows.sparkSession, purpose)}/rows"
    )


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose output is deleted when the context exits.

    Inside the context, Spark also cleans up shuffle files after each write, so a multi-step job needs disk space
    for its largest step rather than for all steps combined.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        with HadoopDirectory(spark, get_checkpoint_dir(spark)).temporary(
            purpose
        ) as temp_dir:
            yield lambda rows: _write_and_read_back(
                rows, f"{temp_dir}/{uuid.uuid4().hex}"
            )
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_setting)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate the lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def prepare_lookup_table(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint and count the lookup side of a join. It is broadcast up to ``max_rows`` and shuffled otherwise."""
    checkpointed_df = checkpoint(rows)
    return broadcast_if_small(checkpointed_df, checkpointed_df.count(), max_rows)


def broadcast_if_small(
    rows: DataFrame, n_rows: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Mark a narrow table for broadcast if ``n_rows``, an upper bound on its row count, is at most ``max_rows``."""
    return F.broadcast(rows) if n_rows <= max_rows else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
