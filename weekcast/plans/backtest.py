"""Backtest the forecast pipeline from historical origin weeks to measure how error grows with the horizon."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.columns import (
    ACTUAL,
    DEMAND,
    HORIZON,
    ORIGIN,
    PREDICTED,
    SERIES_KEYS,
    SERIES_WEEK_KEYS,
    WEEK,
)
from weekcast.concurrency import run_together
from weekcast.functions.metrics import msle
from weekcast.operators.cleaning import (
    filter_date_range,
    aggregate_daily_demand,
    parse_valid_lines,
)
from weekcast.operators.features import build_feature_table
from weekcast.operators.holidays import holiday_calendar
from weekcast.operators.panel import aggregate_weekly_demand
from weekcast.operators.splits import get_latest_week
from weekcast.plans.forecast import linear_forecast
from weekcast.settings import DEFAULTS, Settings
from weekcast.sources.workspace import checkpoint, materialize


def backtest_forecasts(
    raw_orders: DataFrame,
    holiday_pages: DataFrame,
    weeks_back: Sequence[int] = (4, 8),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute MSLE per origin and horizon for the model and a naive baseline that repeats the origin week's demand.

    ``weeks_back`` gives each origin's offset from the latest order week. To avoid leakage, its series, features and
    model use only order lines up to that origin.
    """
    daily = materialize(
        aggregate_daily_demand(
            parse_valid_lines(raw_orders, spellings=settings.date_spellings)
        ),
        "daily-demand",
    )
    calendar = checkpoint(holiday_calendar(holiday_pages, settings.country))
    weekly = aggregate_weekly_demand(daily, first_year=None)
    # The fallback date is arbitrary: with no orders, the report is empty for any origin.
    latest_week = get_latest_week(weekly) or date(settings.first_year, 1, 1)
    origins = [latest_week - timedelta(weeks=weeks) for weeks in weeks_back]

    def forecast_from_origin(origin: date) -> DataFrame:
        history = filter_date_range(daily, end=origin + timedelta(days=1))
        forecast = linear_forecast(
            build_feature_table(history, calendar, settings), settings
        )
        return forecast.filter(F.col(HORIZON) > 0).withColumn(ORIGIN, F.lit(origin))

    forecasts = reduce(
        DataFrame.unionByName,
        run_together(raw_orders.sparkSession, forecast_from_origin, origins),
    )
    recent_demand = aggregate_weekly_demand(
        filter_date_range(daily, start=min(origins) - timedelta(days=6)),
        first_year=None,
    )
    actuals = recent_demand.select(*SERIES_WEEK_KEYS, F.col(DEMAND).alias(ACTUAL))
    naive_baseline = recent_demand.select(
        *SERIES_KEYS, F.col(WEEK).alias(ORIGIN), F.col(DEMAND).alias("y_naive")
    )
    return (
        forecasts.join(actuals, list(SERIES_WEEK_KEYS), "left")
        .join(naive_baseline, [*SERIES_KEYS, ORIGIN], "left")
        .fillna(0, [ACTUAL, "y_naive"])
        .groupBy(ORIGIN, HORIZON)
        .agg(
            F.count("*").alias("n_series"),
            msle(F.col(ACTUAL), F.col(PREDICTED)).alias("msle"),
            msle(F.col(ACTUAL), F.col("y_naive")).alias("naive_msle"),
        )
    )
