"""Parity check between the legacy and current forecasts, for use before cutover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.columns import DEMAND, HORIZON, PREDICTED, SERIES_KEYS, WEEK
from weekcast.concurrency import run_together
from weekcast.models.linear import fit_linear
from weekcast.models.training import build_training_set
from weekcast.operators.cleaning import aggregate_daily_demand, parse_valid_lines
from weekcast.operators.features import build_feature_table
from weekcast.operators.holidays import COUNTRY, days_off, holidays_per_week
from weekcast.operators.legacy import LEGACY_WEEK, build_legacy_features
from weekcast.plans.forecast import linear_forecast
from weekcast.settings import DEFAULTS, Settings
from weekcast.sources.workspace import checkpoint, materialize


def build_legacy_forecast(
    daily: DataFrame, holidays: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the legacy forecast rows with their features and ``y_pred``, including duplicates."""
    history, future = build_legacy_features(daily, holidays, settings)
    return (
        fit_linear(build_training_set(history, settings.use_product_number))
        .predict(future)
        .drop(DEMAND)
    )


def compare_with_legacy(
    raw_orders: DataFrame, holiday_pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join both forecasts into one row per series and horizon, with their ``difference`` (current minus legacy).

    The join uses horizon because the legacy dates are misaligned. ``legacy_rows`` counts the legacy rows per key, and
    ``legacy_y_pred`` is their mean prediction. A series present in only one forecast has nulls for the other.
    """
    daily = materialize(
        aggregate_daily_demand(
            parse_valid_lines(raw_orders, spellings=settings.date_spellings)
        ),
        "daily-demand",
    )
    holidays = checkpoint(days_off(holiday_pages, settings.country))

    def run_current() -> DataFrame:
        return linear_forecast(
            build_feature_table(
                daily, holidays_per_week(holidays).drop(COUNTRY), settings
            ),
            settings,
        )

    def run_legacy() -> DataFrame:
        return (
            build_legacy_forecast(daily, holidays, settings)
            .groupBy(*SERIES_KEYS, HORIZON, F.col(WEEK).alias(LEGACY_WEEK))
            .agg(
                F.avg(PREDICTED).alias("legacy_y_pred"),
                F.count("*").alias("legacy_rows"),
            )
        )

    current, legacy = run_together(
        raw_orders.sparkSession,
        lambda run_forecast: run_forecast(),
        [run_current, run_legacy],
    )
    return (
        current.join(legacy, [*SERIES_KEYS, HORIZON], "full")
        .fillna({"legacy_rows": 0})
        .withColumn("difference", F.col(PREDICTED) - F.col("legacy_y_pred"))
    )
