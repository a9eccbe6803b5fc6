"""Running counts of invalid and duplicate order lines per warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.columns import DAILY_KEYS, DAY, WAREHOUSE
from weekcast.operators.audit import build_quality_aggregates
from weekcast.operators.cleaning import parse_lines
from weekcast.sources.sizing import (
    repartition_for_aggregation,
    estimate_partitions_from_count,
)
from weekcast.sources.stored_table import StoredTable, partition_by_month
from weekcast.sources.workspace import cached
from weekcast.streaming.runner import run_stream


def track_order_quality(
    raw: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain and return the ``counts`` table, with one row per warehouse (null is treated as an empty string).

    A valid line is a duplicate if its (product, warehouse, category, day) key has been seen at any earlier time. The
    ``seen`` table stores these keys, and each micro-batch is checked only against the month partitions it touches.
    """
    counts_table = StoredTable(raw.sparkSession, f"{output}/counts")
    seen_table = StoredTable(
        raw.sparkSession, f"{output}/seen", partition_by_month(DAY)
    )
    quality_aggs = build_quality_aggregates()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        n_tasks = estimate_partitions_from_count(batch_df)
        lines_df = repartition_for_aggregation(
            parse_lines(batch_df).fillna({WAREHOUSE: ""}), n_tasks, *DAILY_KEYS
        )
        daily_df = lines_df.groupBy(*DAILY_KEYS).agg(
            *(expr.alias(name) for name, expr in quality_aggs.items())
        )
        with cached(daily_df):
            new_keys_df = seen_table.new_among(
                daily_df.filter(F.col("n_valid") > 0).select(*DAILY_KEYS), DAILY_KEYS
            )
            # Count every valid line as a duplicate, then subtract one for each new key.
            increments_df = daily_df.withColumn(
                "n_duplicates", F.col("n_valid")
            ).unionByName(
                new_keys_df.withColumn("n_duplicates", F.lit(-1)),
                allowMissingColumns=True,
            )
            if counts_table.exists():
                increments_df = increments_df.unionByName(
                    counts_table.read(), allowMissingColumns=True
                )
            sum_exprs = [
                F.sum(name).alias(name) for name in (*quality_aggs, "n_duplicates")
            ]
            # Commit the counts first: they must be based on the keys seen before this batch, even on a retry.
            counts_table.replace(
                increments_df.groupBy(WAREHOUSE).agg(*sum_exprs), batch_id
            )
            seen_table.append(new_keys_df, batch_id, n_tasks)

    run_stream(raw, process_batch, output, interval)
    return counts_table.read()
