"""Limit Arrow and Parquet buffer sizes when processing rows of up to several megabytes.

Arrow batches and Parquet pages are held off-heap, where Spark neither tracks nor spills them, and the memory pools of
the JVM and each Python worker retain much of their peak allocation. By default, a batch holds up to 64 MB and a page
holds at least 100 rows, regardless of row size.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 1 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
PAGE_CHECK_MIN_ROWS_CONF = "parquet.page.size.row.check.min"

# Per-session stack of the config values saved on entry to each active context, oldest first.
_saved_confs: WeakKeyDictionary[SparkSession, list[dict[str, str | None]]] = (
    WeakKeyDictionary()
)
_saved_confs_lock = Lock()


@contextmanager
def small_buffers(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches and Parquet pages to about 1 MB for jobs run within this context.

    The config is session-wide. If contexts overlap across threads, the last one to exit restores the original values.
    """
    with _saved_confs_lock:
        current_limit = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                spark.conf.get(BATCH_BYTES_CONF)
            )
        )
        overrides = {
            BATCH_BYTES_CONF: min(current_limit, BATCH_BYTES),
            PAGE_CHECK_MIN_ROWS_CONF: 1,
        }
        _saved_confs.setdefault(spark, []).append(
            {key: spark.conf.get(key, None) for key in overrides}
        )
        _apply_conf(spark, overrides)
    try:
        yield
    finally:
        with _saved_confs_lock:
            _apply_conf(spark, _saved_confs[spark].pop())


def to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches, flushing each batch once its binary values reach ``BATCH_BYTES``."""
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += sum(len(value) for value in row.values() if isinstance(value, bytes))
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch)
            batch, n_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch)


def _apply_conf(spark: SparkSession, conf: dict) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
