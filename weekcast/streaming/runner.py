"""Write a stream to stored tables with exactly-once semantics.

Order lines can arrive months late and must not be dropped, so there is no watermark to bound streaming state. Running
totals are therefore persisted in the stored tables, where each batch writes only the keys it changes. On restart, Spark
replays the incomplete batch with the same batch ID, and each table skips IDs it has already committed.
Batch IDs are tied to the stream's checkpoint, so keep or delete an output location's tables and checkpoint together.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None = None,
) -> None:
    """Pass each micro-batch of new or updated rows to ``process_batch``, checkpointing under ``output``.

    Without ``interval``, process all available data and return. With a trigger interval such as
    ``"5 minutes"``, run until the query is stopped.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/_progress"
    )
    query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not any("addBatch" in progress.durationMs for progress in query.recentProgress):
        # An empty batch initializes the tables if no data has ever arrived. ID -1 precedes all real batch IDs.
        process_batch(stream.sparkSession.createDataFrame([], stream.schema), -1)
