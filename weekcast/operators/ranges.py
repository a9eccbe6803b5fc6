"""Prediction intervals calibrated on past forecast errors, for safety stock planning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.columns import ACTUAL, HORIZON, ORIGIN, PREDICTED, WEEK
from weekcast.functions.metrics import clip_negative, log_demand, log_error
from weekcast.sources.workspace import (
    broadcast_if_small,
    checkpoint,
    prepare_lookup_table,
)

SIZE_BAND = "size_band"

# Larger than any possible log error for 64-bit demand.
ERROR_SENTINEL = 1000.0


def compute_size_band(bands_per_decade: int) -> Column:
    """Bucket the forecast on a log scale, with ``bands_per_decade`` bands per factor of ten."""
    return F.floor(F.log10(1 + clip_negative(F.col(PREDICTED))) * bands_per_decade)


def add_prediction_intervals(
    forecasts: DataFrame,
    outcomes: DataFrame,
    coverage: float = 0.8,
    by: Sequence[str] = (HORIZON,),
    bands_per_decade: int = 2,
    error_decimals: int = 3,
) -> DataFrame:
    """Add interval bounds ``y_low`` and ``y_high``, calibrated to the given ``coverage`` on comparable ``outcomes``.

    ``outcomes`` are forecasts with their ``y_true``. An outcome is comparable if it matches on the ``by`` columns, is
    in the same size band (small and large series have different error distributions) and was known at forecast time:
    its week is on or before the forecast's ``origin_week``. The bounds are null if there are too few comparable
    outcomes to support the requested coverage.

    Log errors are rounded to ``error_decimals`` to limit their cardinality per group; 3 gives a resolution of about
    0.1% of demand.
    """
    if not 0 < coverage < 1:
        raise ValueError("coverage must lie between 0 and 1")
    group_keys = [*by, SIZE_BAND]
    size_band = compute_size_band(bands_per_decade)
    banded_forecasts = checkpoint(forecasts.withColumn(SIZE_BAND, size_band))
    log_residual = F.round(-log_error(F.col(ACTUAL), F.col(PREDICTED)), error_decimals)
    quantile_levels = F.array(F.lit((1 - coverage) / 2), F.lit((1 + coverage) / 2))
    groups = checkpoint(banded_forecasts.select(*group_keys, ORIGIN).distinct())
    # The next error may exceed any seen so far. A sentinel in each tail widens the interval for small groups.
    sentinel_rows = groups.select(
        "*",
        F.explode(F.lit([-ERROR_SENTINEL, ERROR_SENTINEL])).alias("surprise"),
        F.lit(1).alias("count"),
    )
    residual_quantiles = (
        outcomes.withColumn(SIZE_BAND, size_band)
        .groupBy(*group_keys, WEEK, log_residual.alias("surprise"))
        .count()
        .join(broadcast_if_small(groups, groups.count()), group_keys)
        .filter(F.col(WEEK) <= F.col(ORIGIN))
        .drop(WEEK)
        .unionByName(sentinel_rows)
        .groupBy(*group_keys, ORIGIN)
        .agg(
            F.percentile("surprise", quantile_levels, F.col("count")).alias("spread"),
            F.sum("count").alias("n"),
        )
        .filter(F.col("n") - 2 >= round(2 / (1 - coverage), 6))
    )

    def compute_bound(index: int) -> Column:
        return clip_negative(
            F.expm1(log_demand(F.col(PREDICTED)) + F.col("spread")[index])
        )

    joined = banded_forecasts.join(
        prepare_lookup_table(residual_quantiles), [*group_keys, ORIGIN], "left"
    )
    return joined.select(
        *forecasts.columns,
        compute_bound(0).alias("y_low"),
        compute_bound(1).alias("y_high")
    )
