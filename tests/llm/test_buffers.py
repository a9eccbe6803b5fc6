"""Tests that batches and Parquet pages stay small for large rows, and that the session config is restored."""

import pytest
from pyspark.sql import functions as F

from weekcast.llm.buffers import (
    BATCH_BYTES,
    BATCH_BYTES_CONF,
    to_record_batches,
    small_buffers,
)
from weekcast.sources.workspace import materialize


def test_batch_is_flushed_after_reaching_byte_limit():
    sizes = [0, BATCH_BYTES - 1, 1, 3 * BATCH_BYTES, 5, 5]
    rows = [{"id": row_id, "data": bytes(size)} for row_id, size in enumerate(sizes)]
    assert [batch.to_pylist() for batch in to_record_batches(rows)] == [
        rows[:3],
        rows[3:4],
        rows[4:],
    ]
    assert list(to_record_batches([])) == []


def test_writes_one_parquet_page_per_large_row(spark):
    df = spark.range(6, numPartitions=1).select(
        F.repeat(F.col("id").cast("string"), 2**21).alias("data")
    )
    with small_buffers(spark):
        (url,) = materialize(df, "test").inputFiles()
    apache = spark._jvm.org.apache
    reader = apache.parquet.hadoop.ParquetFileReader.open(
        spark._jsc.hadoopConfiguration(), apache.hadoop.fs.Path(url)
    )
    n_pages = reader.readOffsetIndex(
        reader.getRowGroups()[0].getColumns()[0]
    ).getPageCount()
    reader.close()
    assert n_pages == 6


@pytest.mark.parametrize(
    ("own", "inside"), [(None, BATCH_BYTES), ("32m", BATCH_BYTES), ("4k", 4096)]
)
def test_batch_limit_never_increases_and_config_is_restored_on_error(
    spark, own, inside
):
    session = spark.newSession()
    if own:
        session.conf.set(BATCH_BYTES_CONF, own)
    original_conf = session.conf.getAll
    with pytest.raises(InterruptedError), small_buffers(session):
        assert session.conf.get(BATCH_BYTES_CONF) == str(inside)
        raise InterruptedError
    assert session.conf.getAll == original_conf


def test_config_is_restored_when_last_overlapping_context_exits(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    first_context = small_buffers(session)
    first_context.__enter__()
    with small_buffers(session):
        first_context.__exit__(None, None, None)
        assert session.conf.get(BATCH_BYTES_CONF) == str(BATCH_BYTES)
    assert session.conf.getAll == original_conf
