"""Compact, mergeable summary statistics of a tall numeric table, sufficient for exact linear fits and correlations.

Each task reduces its rows to the R factor of their QR decomposition. Factors are merged by stacking them and
decomposing again (tall-and-skinny QR; Demmel, Grigori, Hoemmen and Langou, 2012). Unlike sums of squares, this is
numerically stable when columns are nearly collinear or a few orders are extreme outliers.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

MAX_GROUPS = 50_000
FAN_IN = 32
BATCHES_PER_BLOCK = 5


@dataclass(frozen=True)
class RowSummary:
    """Row count, per-column min and max, and the R factor of the data with an intercept column prepended."""

    n_rows: int
    factor: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        """Summarise the rows of a matrix."""
        factor = compute_triangular_factor(
            np.column_stack([np.ones(len(matrix)), matrix])
        )
        return cls(
            len(matrix),
            factor,
            matrix.min(axis=0, initial=np.inf),
            matrix.max(axis=0, initial=-np.inf),
        )

    @classmethod
    def merged(cls, summaries: Sequence[Self], width: int) -> Self:
        """Merge partial summaries into one that covers all their rows."""
        summaries = summaries or [cls.of(np.empty((0, width)))]
        return cls(
            sum(summary.n_rows for summary in summaries),
            compute_triangular_factor(
                np.vstack([summary.factor for summary in summaries])
            ),
            np.min([summary.low for summary in summaries], axis=0),
            np.max([summary.high for summary in summaries], axis=0),
        )

    @classmethod
    def from_bytes(cls, payload: bytes, width: int) -> Self:
        """Deserialise a summary written by :meth:`to_bytes`."""
        count, low, high, factor = np.split(
            np.frombuffer(payload), [1, 1 + width, 1 + 2 * width]
        )
        return cls(int(count[0]), factor.reshape(width + 1, width + 1), low, high)

    def to_bytes(self) -> bytes:
        """Serialise the summary for storage in a binary column."""
        return np.concatenate(
            [[self.n_rows], self.low, self.high, self.factor.ravel()]
        ).tobytes()

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant columns."""
        return self.low < self.high

    @property
    def mean(self) -> np.ndarray:
        """The column means, or zeros if the summary is empty."""
        if self.n_rows == 0:
            return np.zeros(len(self.low))
        return np.clip(self.factor[0, 1:] / self.factor[0, 0], self.low, self.high)

    @property
    def centred(self) -> np.ndarray:
        """A square matrix with the same Gram matrix as the mean-centred data."""
        return self.factor[1:, 1:] * self.varies

    @property
    def std(self) -> np.ndarray:
        """The population standard deviations; exactly 0 for constant columns."""
        return np.linalg.norm(self.centred, axis=0) / np.sqrt(max(self.n_rows, 1))

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix; entries involving a constant column are 0."""
        normalised = self.centred / np.where(
            self.varies, np.linalg.norm(self.centred, axis=0), 1
        )
        return np.clip(normalised.T @ normalised, -1, 1)


def compute_triangular_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the R factor of the QR decomposition of ``matrix``, zero-padded to a square matrix."""
    factor = np.zeros((matrix.shape[1], matrix.shape[1]))
    if len(matrix):
        reduced = np.linalg.qr(matrix, mode="r")
        factor[: len(reduced)] = reduced
    return factor


def summarise(rows: DataFrame, columns: Sequence[str]) -> RowSummary:
    """Summarise numeric columns in one pass."""
    summaries = summarise_groups(rows, [F.col(name) for name in columns], by=[F.lit(0)])
    return RowSummary.merged(list(summaries.values()), len(columns))


def summarise_groups(
    rows: DataFrame, columns: Sequence[Column], by: Sequence[Column]
) -> dict[tuple, RowSummary]:
    """Collect one summary per group key to the driver. Raise if there are more than ``MAX_GROUPS`` groups."""
    summary_rows = summary_table(rows, columns, by).limit(MAX_GROUPS + 1).collect()
    if len(summary_rows) > MAX_GROUPS:
        raise ValueError(
            f"cannot hold summaries of more than {MAX_GROUPS} groups; use summary_table"
        )
    return {
        tuple(key): RowSummary.from_bytes(payload, len(columns))
        for *key, payload in summary_rows
    }


def summary_table(
    rows: DataFrame, columns: Sequence[Column], by: Sequence[Column]
) -> DataFrame:
    """Summarise numeric columns in one pass, returning ``key_0``, ``key_1``, ... and ``summary`` for each group.

    Only partial summaries are shuffled, so groups may be of any size. Large clusters merge them by tree aggregation.
    """
    keys = [f"key_{index}" for index in range(len(by))]
    width = len(columns)
    keyed_df = rows.select(*by, F.array(*columns).cast("array<double>")).toDF(
        *keys, "row"
    )
    schema = StructType([*keyed_df.schema[:-1], StructField("summary", BinaryType())])
    arrow_schema = to_arrow_schema(schema)

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, RowSummary]]:
        for block in _combine_batches(batches):
            matrix = as_matrix(block["row"], width)
            indexed = block.append_column("row_no", pa.array(np.arange(len(block))))
            groups = indexed.group_by(keys, use_threads=False).aggregate(
                [("row_no", "list")]
            )
            for key, row_indices in zip(
                groups.select(keys).to_pylist(), groups["row_no_list"], strict=True
            ):
                yield tuple(key.values()), RowSummary.of(
                    matrix[row_indices.values.to_numpy()]
                )

    def deserialise(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, RowSummary]]:
        for batch in batches:
            for *key, payload in (
                row.values() for row in batch.select(schema.names).to_pylist()
            ):
                yield tuple(key), RowSummary.from_bytes(payload, width)

    def merge(
        summaries: Iterator[tuple[tuple, RowSummary]],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, RowSummary] = {}
        for key, summary in summaries:
            totals[key] = (
                RowSummary.merged([totals[key], summary], width)
                if key in totals
                else summary
            )
        records = [
            dict(zip(keys, key, strict=True), summary=total.to_bytes())
            for key, total in totals.items()
        ]
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    def shuffle_and_merge(df: DataFrame, *extra_keys: Column) -> DataFrame:
        return df.repartition(*keys, *extra_keys).mapInArrow(
            lambda batches: merge(deserialise(batches)), schema
        )

    partials = keyed_df.mapInArrow(
        lambda batches: merge(summarise_batches(batches)), schema
    )
    n_branches = rows.sparkSession.sparkContext.defaultParallelism
    while n_branches > FAN_IN:
        n_branches = math.ceil(n_branches / FAN_IN)
        partials = shuffle_and_merge(
            partials.withColumn("branch", F.spark_partition_id() % n_branches),
            F.col("branch"),
        )
    return shuffle_and_merge(partials)


def as_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length numeric arrays to a NumPy matrix. Raise on non-finite values."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    matrix = arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), width)
    if not np.isfinite(matrix).all():
        raise ValueError(
            "inputs and labels must be finite numbers; fill missing values first"
        )
    return matrix


def _combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine Arrow batches into larger tables to amortise the cost of the per-group QR decomposition."""
    while chunk := list(islice(batches, BATCHES_PER_BLOCK)):
        yield pa.Table.from_batches(chunk)
