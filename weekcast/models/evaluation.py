"""Evaluation of predictions against actual demand, compared with the last-week baseline."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.columns import ACTUAL, DEMAND, LAG_ONE_WEEK, PREDICTED, SERIES_WEEK_KEYS
from weekcast.functions.metrics import msle
from weekcast.models.linear import (
    LinearModel,
    add_selected_model_prediction,
    fit_linear,
)
from weekcast.models.training import build_training_sets
from weekcast.operators.splits import Fold
from weekcast.sources.tables import create_small_dataframe
from weekcast.sources.workspace import checkpoint

MODEL_NO = "model_no"


def select_outcomes(scored_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the key columns, ``extra_cols``, ``y_true`` and ``y_pred`` from scored feature rows."""
    return scored_df.select(
        *SERIES_WEEK_KEYS, *extra_cols, F.col(DEMAND).alias(ACTUAL), PREDICTED
    )


def add_overall_msle(results_df: DataFrame) -> DataFrame:
    """Add an ``msle`` column holding the MSLE over all rows."""
    results_df = checkpoint(results_df)
    return results_df.withColumn(
        "msle", results_df.agg(msle(F.col(ACTUAL), F.col(PREDICTED))).scalar()
    )


def build_holdout_report(
    history_df: DataFrame, holdout: Fold, model: LinearModel
) -> DataFrame:
    """Report errors for the ``last_week`` baseline (``all`` and ``holdout`` scopes) and the model (holdout only)."""

    def build_metrics(predictor: str, scope: str, prediction: Column) -> Column:
        return F.struct(
            F.lit(predictor).alias("predictor"),
            F.lit(scope).alias("scope"),
            F.count(prediction).alias("n_rows"),
            msle(F.col(DEMAND), prediction).alias("msle"),
        )

    is_holdout = holdout.is_validation()
    metrics = F.array(
        build_metrics("last_week", "all", F.col(LAG_ONE_WEEK)),
        build_metrics("last_week", "holdout", F.when(is_holdout, F.col(LAG_ONE_WEEK))),
        build_metrics("model", "holdout", F.when(is_holdout, F.col(PREDICTED))),
    )
    return (
        model.estimate(history_df)
        .agg(metrics.alias("errors"))
        .select(F.inline("errors"))
        .withColumn("rmsle", F.sqrt("msle"))
    )


def backtest_linear(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Refit the linear model on each fold and return the model and baseline MSLE, using two passes for all folds.

    Both metrics are null for a fold with no training rows or no validation rows.
    """
    training_sets = build_training_sets(df, [fold.train_end for fold in folds])
    validation_filters = [fold.is_validation() for fold in folds]
    fold_indices = F.array(
        *(
            F.when(condition, index)
            for index, condition in enumerate(validation_filters)
        )
    )
    validation_df = df.filter(reduce(or_, validation_filters)).withColumn(
        MODEL_NO, F.explode(fold_indices)
    )
    errors_df = compute_errors_by_model(
        validation_df.dropna(subset=MODEL_NO),
        [fit_linear(training_set) for training_set in training_sets],
    )

    fold_sizes = [
        (index, fold.number, training_sets[index].n_rows)
        for index, fold in enumerate(folds)
    ]
    return (
        create_small_dataframe(
            df.sparkSession, fold_sizes, f"{MODEL_NO} int, fold_no int, n_train bigint"
        )
        .join(errors_df, MODEL_NO, "left")
        .drop(MODEL_NO)
        .fillna({"n_valid": 0})
        .withColumns(
            {
                name: F.when(F.col("n_train") > 0, F.col(name))
                for name in ("msle", "naive_msle")
            }
        )
    )


def compute_errors_by_model(df: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Score each row with the model at its ``model_no``; return the row count, MSLE and baseline MSLE per model."""
    return (
        add_selected_model_prediction(df, models, F.col(MODEL_NO))
        .groupBy(MODEL_NO)
        .agg(
            F.count("*").alias("n_valid"),
            msle(F.col(DEMAND), F.col(PREDICTED)).alias("msle"),
            msle(F.col(DEMAND), F.col(LAG_ONE_WEEK)).alias("naive_msle"),
        )
    )
