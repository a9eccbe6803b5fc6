"""Forecast error metrics. Demand cannot be negative, so negative actuals and predictions are clipped to 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip_negative(value: Column) -> Column:
    """Clip negative values to 0, preserving nulls."""
    return F.when(value < 0, 0).otherwise(value)


def log_demand(demand: Column) -> Column:
    """Return ``ln(1 + demand)``, so that errors are relative and large orders do not dominate."""
    return F.log1p(clip_negative(demand))


def log_error(actual: Column, predicted: Column) -> Column:
    """Return the signed error on the log scale, positive when the prediction is too high."""
    return log_demand(predicted) - log_demand(actual)


def msle(actual: Column, predicted: Column) -> Column:
    """Return the mean squared log error, aggregated over rows where both values are non-null."""
    return F.avg(log_error(actual, predicted) ** 2)


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return the aggregates ``msle``, ``rmsle``, ``mae``, ``rmse`` and ``bias`` (predicted minus actual)."""
    error = clip_negative(predicted) - clip_negative(actual)
    msle_col = msle(actual, predicted)
    return [
        msle_col.alias("msle"),
        F.sqrt(msle_col).alias("rmsle"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error**2)).alias("rmse"),
        F.avg(error).alias("bias"),
    ]


def msle_and_bias(actual: Column, predicted: Column) -> list[Column]:
    """Return the aggregates ``msle``, used for model selection, and ``bias``, used to detect under-forecasting."""
    msle_col, *_, bias_col = error_metrics(actual, predicted)
    return [msle_col, bias_col]
