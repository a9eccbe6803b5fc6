"""Training sets with the encoding and summary statistics shared by all model families, computed in a single pass."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.columns import (
    CATEGORY,
    DEMAND,
    FEATURES,
    SERIES_KEYS,
    SERIES_WEEK_KEYS,
    WEEK,
)
from weekcast.models.encoding import MAX_CATEGORIES, Encoding, Scaling
from weekcast.models.summary import (
    RowSummary,
    summarise_groups,
    summary_table,
    compute_triangular_factor,
)
from weekcast.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# Sentinel cutoff dates that select no weeks and all weeks, respectively.
NO_WEEKS_CUTOFF = date(1000, 1, 1)
ALL_WEEKS_CUTOFF = date.max

FREQUENT_CATEGORIES = 256


@dataclass(frozen=True)
class TrainingSet:
    """Feature rows, their encoding, and summary statistics of the input columns followed by the label.

    ``many_categories`` flags high category cardinality, in which case the encoding and summary omit the one-hot columns.
    ``arranged_in`` is the partition count if the rows are already partitioned and sorted for :meth:`examples`.
    """

    rows: DataFrame
    encoding: Encoding
    summary: RowSummary
    last_day: date = ALL_WEEKS_CUTOFF
    many_categories: bool = False
    arranged_in: int | None = None

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return self.summary.n_rows

    @property
    def n_partitions(self) -> int:
        """The number of partitions in :meth:`examples`."""
        return self.arranged_in or choose_partition_count(self.n_rows)

    @property
    def scaling(self) -> Scaling:
        """The mean and standard deviation of each input."""
        return Scaling(
            tuple(self.summary.mean[:-1].tolist()),
            tuple(self.summary.std[:-1].tolist()),
        )

    def arranged_rows(self) -> DataFrame:
        """Return the rows hash-partitioned and sorted by key, giving balanced partitions in a deterministic order."""
        if self.arranged_in:
            return self.rows
        return self.rows.repartition(
            self.n_partitions, *SERIES_WEEK_KEYS
        ).sortWithinPartitions(WEEK, *SERIES_KEYS)

    def examples(self) -> DataFrame:
        """Return each row's label and ``inputs`` array in a deterministic order, so seeded fits are reproducible."""
        return self.arranged_rows().select(
            F.col(DEMAND).cast("double"), self.encoding.inputs().alias("inputs")
        )

    def with_dense_inputs(self) -> Self:
        """Return a training set for model families that need dense one-hot inputs.

        With ``many_categories``, encoding every category is infeasible, so only the most frequent are encoded and the
        rest share the intercept. No rows are dropped.
        """
        if not self.many_categories:
            return self
        log.warning(
            "this model family tells only the %d most frequent categories apart",
            FREQUENT_CATEGORIES,
        )
        category_counts = (
            self.rows.filter(F.col(CATEGORY) != "").groupBy(CATEGORY).count()
        )
        frequent = [
            row[0]
            for row in category_counts.orderBy(F.desc("count"), CATEGORY).take(
                FREQUENT_CATEGORIES
            )
        ]
        pooled = self.rows.withColumn(
            CATEGORY,
            F.when(F.col(CATEGORY).isin(frequent), F.col(CATEGORY)).otherwise(""),
        )
        dense_set = build_training_set(
            pooled, self.encoding.with_product, self.encoding.features
        )
        return replace(
            self,
            encoding=dense_set.encoding,
            summary=dense_set.summary,
            many_categories=False,
        )


def build_training_set(
    rows: DataFrame, with_product: bool = True, features: Sequence[str] = FEATURES
) -> TrainingSet:
    """Build a training set from all of ``rows``."""
    return build_training_sets(rows, [ALL_WEEKS_CUTOFF], with_product, features)[0]


def build_training_sets(
    rows: DataFrame,
    cutoff_dates: Sequence[date | None],
    with_product: bool = True,
    features: Sequence[str] = FEATURES,
) -> list[TrainingSet]:
    """Build one training set per inclusive cutoff in ``cutoff_dates``; None selects no rows.

    A single pass summarises the rows by category and by interval between consecutive cutoffs. Each set, with its own
    category list, is then assembled from these summaries, so additional folds need no additional scans.
    """
    cutoffs = [day or NO_WEEKS_CUTOFF for day in cutoff_dates]
    bounds = sorted(set(cutoffs))
    interval = sum((F.col(WEEK) > bound).cast("int") for bound in bounds)
    numeric_encoding = Encoding((), with_product, tuple(features))
    train_df = rows.filter(F.col(WEEK) <= bounds[-1])
    columns = [*numeric_encoding.numeric_inputs(), F.col(DEMAND)]
    summary_rows = summary_table(
        train_df, columns, by=[interval, F.col(CATEGORY)]
    ).take(MAX_CATEGORIES * len(bounds) + 1)
    many_categories = (
        len({category for _, category, _ in summary_rows}) > MAX_CATEGORIES
    )
    if many_categories:
        group_summaries = summarise_groups(train_df, columns, by=[interval, F.lit("")])
    else:
        group_summaries = {
            tuple(key): RowSummary.from_bytes(payload, len(columns))
            for *key, payload in summary_rows
        }

    def build_for_cutoff(cutoff: date) -> TrainingSet:
        partials: dict[str, list[RowSummary]] = {}
        for interval_index, category in sorted(group_summaries):
            if bounds[interval_index] <= cutoff:
                partials.setdefault(category, []).append(
                    group_summaries[interval_index, category]
                )
        by_category = {
            category: RowSummary.merged(summaries, len(columns))
            for category, summaries in partials.items()
        }
        encoding = replace(numeric_encoding, categories=tuple(sorted(by_category)[1:]))
        summary = _merge_summaries_with_indicators(by_category, encoding)
        return TrainingSet(
            rows.filter(F.col(WEEK) <= cutoff),
            encoding,
            summary,
            cutoff,
            many_categories and bool(partials),
        )

    return [build_for_cutoff(cutoff) for cutoff in cutoffs]


def prepartition_training_sets(folds: Sequence[TrainingSet]) -> list[TrainingSet]:
    """Repartition, sort and checkpoint the folds' shared table once, for reuse across a hyperparameter search."""
    largest_fold = max(folds, key=lambda fold: fold.last_day)
    rows = checkpoint(largest_fold.arranged_rows())
    return [
        replace(
            fold,
            rows=rows.filter(F.col(WEEK) <= fold.last_day),
            arranged_in=largest_fold.n_partitions,
        )
        for fold in folds
    ]


def choose_partition_count(n_rows: int) -> int:
    """Return the partition count for an iterative fit. It scales with sqrt(n_rows), up to 500,000 rows per partition.

    The count depends only on the data, so seeded fits are reproducible on any cluster.
    """
    return max(math.ceil(math.sqrt(n_rows / 4_000)), math.ceil(n_rows / 500_000), 1)


def _merge_summaries_with_indicators(
    by_category: Mapping[str, RowSummary], encoding: Encoding
) -> RowSummary:
    """Merge per-category summaries and insert the indicator columns without one-hot encoding the underlying rows.

    Within its category, an indicator equals the intercept column, which is non-zero only in the R factor's first row.
    """
    if not by_category:
        return RowSummary.merged([], len(encoding.terms) + 1)
    summaries = [by_category[category] for category in sorted(by_category)]
    first_rows = np.array([summary.factor[0] for summary in summaries])
    stacked = np.vstack(
        [
            first_rows,
            compute_triangular_factor(
                np.vstack([summary.factor[1:] for summary in summaries])
            ),
        ]
    )
    indicators = (np.eye(len(stacked), len(summaries)) * first_rows[:, 0])[:, 1:]

    n_features = len(encoding.features)
    return RowSummary(
        sum(summary.n_rows for summary in summaries),
        compute_triangular_factor(
            np.hstack(
                [stacked[:, : n_features + 1], indicators, stacked[:, n_features + 1 :]]
            )
        ),
        np.insert(
            np.min([summary.low for summary in summaries], axis=0),
            n_features,
            np.zeros(len(summaries) - 1),
        ),
        np.insert(
            np.max([summary.high for summary in summaries], axis=0),
            n_features,
            np.ones(len(summaries) - 1),
        ),
    )
