"""Assign records to shards with minimal data movement on resharding.

Each (key, shard) pair is scored by its hash, and the key goes to the highest-scoring shard (rendezvous hashing; Thaler
and Ravishankar, 1998). A score is independent of the other shards, so adding a shard only moves records into it, and
removing one only moves records out of it. Scores of ``ln(u) / weight`` distribute keys in proportion to shard weights.
Only built-in Spark functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.frames import unnest_columns, nest_columns
from weekcast.sources.workspace import prepare_lookup_table, materialize, scratch


def shard_for_key(key: Column | str, shards: int | Sequence[float]) -> Column:
    """Return the zero-based shard id for a key. ``shards`` is a count of equal shards or a sequence of weights.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so changing their type
    does not reassign them. Equal keys map to the same shard, as do null keys.
    """
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be above 0"
        )
    key_str = (F.col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key_str, shard), 12) + 0.5) / 2.0**52
        return F.when(
            weight > 0,
            F.struct((F.log(uniform) / weight).alias("bid"), shard.alias("shard")),
        )

    return F.array_max(F.transform(F.lit(weights), score_shard))["shard"]


def assign_shards(
    df: DataFrame, shards: int | Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` (see ``shard_for_key``) and ``slot``, a consecutive zero-based row index within the shard.

    Slots are ordered by key hash, giving each shard a deterministic pseudorandom order. Rows with the same key,
    including null, get adjacent slots in unspecified order. To avoid numbering a whole shard in one task, rows are
    range-partitioned into sorted blocks of similar size, which may split a key, and each block is offset by the number
    of preceding rows. Empty input returns an empty result. Other columns pass through unless their names collide with
    an output column.
    """
    sort_cols = ["shard", "key_hash", "key"]
    key_str = F.col(key).cast("string")
    with scratch(df.sparkSession, "unsorted-shards") as store:
        # Materialize first so that retried tasks break ties between equal keys consistently.
        keyed = nest_columns(
            df,
            shard=shard_for_key(key, shards),
            key_hash=F.xxhash64(key_str),
            key=key_str,
        )
        keyed = store(keyed.withColumn("place", F.monotonically_increasing_id()))
        blocks = keyed.repartitionByRange(*sort_cols, "place").sortWithinPartitions(
            *sort_cols
        )
        index_cols = {
            "block": F.spark_partition_id(),
            "place": F.monotonically_increasing_id(),
        }
        blocks = materialize(
            blocks.withColumns(index_cols).drop("key_hash", "key"), "shards"
        )

    rows_before = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy("block")
    ) - F.col("n_rows")
    block_offsets = (
        blocks.groupBy("shard", "block")
        .agg(F.count("*").alias("n_rows"), F.min("place").alias("first"))
        .select("shard", "block", (rows_before - F.col("first")).alias("shift"))
    )
    with_offsets = blocks.join(prepare_lookup_table(block_offsets), ["shard", "block"])
    return unnest_columns(
        with_offsets, shard=F.col("shard"), slot=F.col("place") + F.col("shift")
    )


def find_moved_rows(
    df: DataFrame,
    old_shards: int | Sequence[float],
    new_shards: int | Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows reassigned by a change in shard count or weights, with ``old_shard`` and ``new_shard``."""
    assigned = df.withColumns(
        {
            "old_shard": shard_for_key(key, old_shards),
            "new_shard": shard_for_key(key, new_shards),
        }
    )
    return assigned.filter(F.col("old_shard") != F.col("new_shard"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write assigned rows to a new path as Parquet, partitioned by shard, with consecutive slots in each file."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
