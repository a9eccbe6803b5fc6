"""Streaming ingestion of order files."""

from pyspark.sql import DataFrame

from weekcast.operators.deliveries import (
    RECEIVED_AT,
    get_accepted_records,
    build_delivery_log,
    mark_current,
    parse_deliveries,
    get_rejected_records,
)
from weekcast.sources.stored_table import StoredTable, read_stored_table
from weekcast.sources.workspace import cached
from weekcast.streaming.runner import run_stream


def ingest_deliveries(
    deliveries: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Append each delivery's records to ``orders`` or ``quarantine``, and a summary row to ``log``.

    Return the log with an ``is_current`` flag. Records from superseded deliveries are retained, so readers should
    filter on the file IDs of the current deliveries.
    """
    spark = deliveries.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_deliveries(batch_df)) as records_df:
            StoredTable(spark, f"{output}/orders").append(
                get_accepted_records(records_df), batch_id
            )
            StoredTable(spark, f"{output}/quarantine").append(
                get_rejected_records(records_df), batch_id
            )
            StoredTable(spark, f"{output}/log").append(
                build_delivery_log(batch_df, records_df), batch_id
            )

    run_stream(deliveries, process_batch, output, interval)
    return mark_current(read_stored_table(spark, f"{output}/log")).drop(RECEIVED_AT)
