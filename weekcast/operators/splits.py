"""Time-based splits of feature rows, so that models are always evaluated on weeks after their training data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.columns import DEMAND, WEEK
from weekcast.settings import DEFAULTS

IS_TEST = "is_test"


@dataclass(frozen=True)
class Fold:
    """A fold that trains up to ``train_end`` and validates from ``valid_start`` to ``valid_end``, all inclusive.

    Folds built from an empty table have no dates and select no rows.
    """

    number: int
    train_end: date | None = None
    valid_start: date | None = None
    valid_end: date | None = None

    def is_training(self) -> Column:
        """Return a predicate matching rows in the training period."""
        return F.col(WEEK) <= F.lit(self.train_end)

    def is_validation(self) -> Column:
        """Return a predicate matching rows in the validation period."""
        return F.col(WEEK).between(F.lit(self.valid_start), F.lit(self.valid_end))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the fold's training and validation sets."""
        return df.filter(self.is_training()), df.filter(self.is_validation())


def get_latest_week(df: DataFrame) -> date | None:
    """Return the latest week in the DataFrame, or None if it is empty."""
    return df.agg(F.max(WEEK)).first()[0]


def build_rolling_folds(
    latest_week: date | None,
    count: int,
    size_days: int = 28,
    offset_days: int = 28,
    gap_days: int = 0,
) -> list[Fold]:
    """Build folds every ``offset_days`` back from ``latest_week``, with ``gap_days`` between training and validation."""
    if min(count, size_days, offset_days) < 1 or gap_days < 0:
        raise ValueError(
            "count, size and offset must be positive, and the gap must not be negative"
        )
    if latest_week is None:
        return [Fold(number) for number in range(count)]
    end_dates = [
        latest_week - timedelta(days=number * offset_days) for number in range(count)
    ]
    return [
        Fold(
            number,
            end - timedelta(days=size_days + gap_days),
            end - timedelta(days=size_days - 1),
            end,
        )
        for number, end in enumerate(end_dates)
    ]


def build_holdout_fold(
    latest_week: date | None, holdout_days: int = DEFAULTS.holdout_days
) -> Fold:
    """Build a fold that tests on weeks at most ``holdout_days`` before ``latest_week`` and trains on all earlier ones."""
    return build_rolling_folds(latest_week, count=1, size_days=holdout_days + 1)[0]


def train_test_split(
    df: DataFrame, holdout_days: int = DEFAULTS.holdout_days
) -> tuple[DataFrame, DataFrame]:
    """Split rows into a training set (before the holdout period) and a test set (within it)."""
    return build_holdout_fold(get_latest_week(df), holdout_days).split(df)


def mark_test_rows(
    df: DataFrame, holdout_days: int = DEFAULTS.holdout_days
) -> DataFrame:
    """Add an ``is_test`` column that flags rows in the holdout period."""
    return df.withColumn(
        IS_TEST, build_holdout_fold(get_latest_week(df), holdout_days).is_validation()
    )


def assign_splits(
    df: DataFrame, holdout_days: int = DEFAULTS.holdout_days, validation_days: int = 365
) -> DataFrame:
    """Add ``split_name``: ``test`` in the holdout, ``validation`` in the period before it, and otherwise ``train``."""
    age_days = F.datediff(df.agg(F.max(WEEK)).scalar(), WEEK)
    split_name = F.when(age_days <= holdout_days, "test").when(
        age_days <= holdout_days + validation_days, "validation"
    )
    return df.withColumn("split_name", split_name.otherwise("train"))


def describe_folds(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return one row per fold with its date bounds and each split's row count and demand, using a single scan."""
    weekly_totals = df.groupBy(WEEK).agg(
        F.count("*").alias("n_rows"), F.sum(DEMAND).alias(DEMAND)
    )

    def sum_where(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    def summarise_fold(fold: Fold) -> Column:
        is_training = fold.is_training()
        is_validation = fold.is_validation()
        return F.struct(
            F.lit(fold.number).alias("fold_no"),
            F.lit(fold.train_end).cast("date").alias("train_end"),
            F.lit(fold.valid_start).cast("date").alias("valid_start"),
            F.lit(fold.valid_end).cast("date").alias("valid_end"),
            sum_where("n_rows", is_training).alias("n_train"),
            sum_where("n_rows", is_validation).alias("n_valid"),
            sum_where(DEMAND, is_training).alias("train_demand"),
            sum_where(DEMAND, is_validation).alias("valid_demand"),
        )

    return weekly_totals.agg(
        F.array(*map(summarise_fold, folds)).alias("folds")
    ).select(F.inline("folds"))
