"""Ordered computations over groups too large for a single task.

A window function sorts each group in one task. These helpers instead range-partition the rows into similarly sized
blocks, regardless of group boundaries, and carry only a small aggregate from each block to the next.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.sources.workspace import prepare_lookup_table, materialize

BLOCK = "block"


def assign_range_blocks(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition by ``order`` and add ``block``, the partition ID, which is non-decreasing in that order.

    Range boundaries are sampled and vary between evaluations, so materialise the result before reusing it.
    """
    return df.repartitionByRange(*order).withColumn(BLOCK, F.spark_partition_id())


def add_running_total(
    df: DataFrame, keys: Sequence[str], order: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per group, including the current row. Key comparison is null-safe."""
    blocks = materialize(
        assign_range_blocks(df, *keys, order), "ordered-blocks"
    ).withColumn("group", F.struct(*keys))
    cumulative_block_total = F.sum("total").over(
        Window.partitionBy("group").orderBy(BLOCK)
    )
    block_offsets = (
        blocks.groupBy("group", BLOCK)
        .agg(F.sum(value_col).alias("total"))
        .select(
            "group", BLOCK, (cumulative_block_total - F.col("total")).alias("carried")
        )
    )
    local_running_total = F.sum(value_col).over(
        Window.partitionBy(BLOCK, "group").orderBy(order)
    )
    joined_df = blocks.join(prepare_lookup_table(block_offsets), ["group", BLOCK])
    return joined_df.select(
        *df.columns, (F.col("carried") + local_running_total).alias(output_col)
    )
