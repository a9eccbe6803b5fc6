"""Detection of fingerprints shared by multiple texts, where each text has hundreds and nearly all are unique.

With one row per fingerprint, Spark's overhead would far exceed the 16-byte payload, so fingerprints are shuffled as
packed arrays: one message from each chunk of texts to each bucket of keys.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.arrays import mix64, mark_run_starts
from weekcast.llm.buffers import BATCH_BYTES, to_record_batches

KEYS_PER_CHUNK = 1 << 19
KEYS_PER_BUCKET = 1 << 19
KEYS_PER_SHARE = 1 << 10
MESSAGE_SCHEMA = "bucket long, is_shared boolean, keys binary, owners binary"


def find_shared_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
    expected_keys: int,
) -> DataFrame:
    """Return (``key``, ``owner``) rows for every key with two or more owners. The result may contain duplicates.

    ``extract_keys`` yields each text's owner id and its uniformly distributed 64-bit keys; texts with the same owner
    must have the same keys. A key that occurs twice for one owner also counts as shared. To avoid skew, a key's bucket
    receives one entry per chunk however frequent the key is. The other entries are already known to be shared and are
    distributed across all buckets.
    """
    n_buckets = max(
        1,
        math.ceil(expected_keys / KEYS_PER_BUCKET),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, n_keys = {}, 0
        for owner, keys in (
            entry for batch in batches for entry in extract_keys(batch)
        ):
            if len(keys) and owner not in chunk:
                chunk[owner], n_keys = keys, n_keys + len(keys)
            if n_keys >= KEYS_PER_CHUNK:
                yield from to_record_batches(_build_messages(chunk, n_buckets))
                chunk, n_keys = {}, 0
        if chunk:
            yield from to_record_batches(_build_messages(chunk, n_buckets))

    # Sort for determinism, so that a retried task produces the same chunks.
    messages = texts.sortWithinPartitions(F.xxhash64("text")).mapInArrow(
        emit_messages, MESSAGE_SCHEMA
    )
    return (
        messages.repartition(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_merge_messages, "key long, owner long")
    )


def _build_messages(chunk: dict[int, np.ndarray], n_buckets: int) -> list[dict]:
    keys = np.concatenate(list(chunk.values()))
    owners = np.repeat(
        np.array(list(chunk), np.int64),
        [len(owner_keys) for owner_keys in chunk.values()],
    )
    order = np.argsort(keys)
    is_first = mark_run_starts(keys[order])
    duplicate_idx = order[~is_first | ~np.roll(is_first, -1)]
    # Restore the original order so that each owner's entries are contiguous and compress well.
    distinct_idx = np.sort(order[is_first])

    shards = np.arange(len(duplicate_idx), dtype=np.uint64) // KEYS_PER_SHARE + (
        keys.sum() >> 1
    )
    messages = []
    for is_shared, indices, buckets in (
        (False, distinct_idx, mix64(keys[distinct_idx])),
        (True, duplicate_idx, shards),
    ):
        buckets = (buckets % n_buckets).astype(np.min_scalar_type(n_buckets))
        bucket_order = np.argsort(buckets, kind="stable")
        run_starts = np.flatnonzero(mark_run_starts(buckets[bucket_order]))
        messages += [
            {
                "bucket": bucket,
                "is_shared": is_shared,
                "keys": keys[idx].tobytes(),
                "owners": owners[idx].tobytes(),
            }
            for bucket, idx in zip(
                buckets[bucket_order[run_starts]].tolist(),
                np.split(indices[bucket_order], run_starts)[1:],
                strict=True,
            )
        ]
    return messages


def _merge_messages(messages: pa.Table) -> pa.Table:
    keys, owners = (
        np.frombuffer(b"".join(messages[name].to_pylist()), np.int64)
        for name in ("keys", "owners")
    )
    key_counts = [packed_keys.as_buffer().size // 8 for packed_keys in messages["keys"]]
    is_shared = np.repeat(messages["is_shared"].to_numpy(), key_counts)
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    run_starts = np.flatnonzero(mark_run_starts(keys))
    has_multiple_owners = np.minimum.reduceat(
        owners, run_starts
    ) != np.maximum.reduceat(owners, run_starts)
    shared_mask = is_shared[order] | np.repeat(
        has_multiple_owners, np.diff(run_starts, append=len(keys))
    )
    shared = pa.table({"key": keys[shared_mask], "owner": owners[shared_mask]})
    return pa.Table.from_batches(
        shared.to_batches(BATCH_BYTES // (keys.itemsize + owners.itemsize)),
        shared.schema,
    )
