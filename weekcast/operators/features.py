"""Feature engineering: lags, prior-year statistics, cyclical calendar encodings, the category trend and holidays.

Each week's features are computed from earlier weeks only, so history and future rows follow the same rules.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.columns import (
    CATEGORY,
    DAY,
    DEMAND,
    IS_FUTURE,
    LAG_ONE_WEEK,
    LAG_TWO_WEEKS,
    LAG_YEAR,
    MONTH_STAT_FEATURES,
    PRODUCT,
    SERIES_KEYS,
    SERIES_WEEK_KEYS,
    STAT_FEATURES,
    WEEK,
)
from weekcast.functions.calendar import (
    add_weeks,
    cycle_positions,
    cyclical_encoding,
    week_end,
)
from weekcast.operators.holidays import add_holidays, years_without_holidays
from weekcast.operators.levels import SERIES_LEVEL, AggregationLevel
from weekcast.operators.panel import (
    build_demand_runs,
    fill_missing_weeks,
    latest_time_subquery,
    series_window,
    aggregate_weekly_demand,
)
from weekcast.operators.smoothing import (
    TRAILING_MEAN,
    add_ewma,
    add_trailing_mean,
    compute_category_trend,
)
from weekcast.operators.statistics import median_and_range, owner_statistics
from weekcast.settings import DEFAULTS, Settings
from weekcast.sources.sizing import (
    repartition_by_keys,
    small_splits,
    spread,
    estimate_partitions_from_files,
)
from weekcast.sources.workspace import broadcast_if_small, checkpoint, materialize

log = logging.getLogger(__name__)

# Lag features that can fall inside the forecast horizon, mapped to their offset in weeks.
SHORT_LAGS = {LAG_ONE_WEEK: 1, LAG_TWO_WEEKS: 2}


class FeatureTable(NamedTuple):
    """Feature rows and their forecast origin: the last observed week, or None if the table is empty."""

    rows: DataFrame
    origin: date | None


def add_demand_lags(
    panel: DataFrame,
    season_weeks: int = DEFAULTS.season_weeks,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add seasonal, one-week and two-week demand lags. Lags that precede the start of the series are null."""
    lags = {LAG_YEAR: season_weeks, **SHORT_LAGS}
    return panel.withColumns(
        {
            name: F.lag(DEMAND, weeks).over(series_window(keys)).cast("double")
            for name, weeks in lags.items()
        }
    )


def build_panel_with_statistics(
    daily: DataFrame,
    settings: Settings = DEFAULTS,
    future_weeks: int = 0,
    level: AggregationLevel = SERIES_LEVEL,
) -> DataFrame:
    """Build the weekly panel with the median and clipped range of each product's daily demand, lagged one season.

    The statistics are null if the product had no orders that week or the series had not started. Daily rows are
    partitioned by product once and the statistics are carried through the weekly aggregation, avoiding another shuffle
    or join. Above product level they are joined instead, so no single task receives all of an owner's daily rows.
    """
    week = week_end(F.col(DAY))
    if PRODUCT in level.owner:
        statistics = dict(
            zip(
                STAT_FEATURES,
                median_and_range([week], settings.clip_sigmas, level),
                strict=True,
            )
        )
        daily_with_stats = repartition_by_keys(daily, *level.owner).withColumns(
            statistics
        )
        weekly = aggregate_weekly_demand(
            daily_with_stats, settings.first_year, STAT_FEATURES, level, gathered=True
        )
    else:
        statistics = owner_statistics(
            daily, week, STAT_FEATURES, level, settings.clip_sigmas
        )
        weekly = aggregate_weekly_demand(daily, settings.first_year, level=level)
        weekly = weekly.join(
            statistics.withColumnRenamed("period", WEEK), [*level.owner, WEEK]
        )
    runs = build_demand_runs(
        weekly,
        settings.min_history,
        week_end(latest_time_subquery(daily, DAY, level.value)),
        level,
    )
    panel = fill_missing_weeks(runs, future_weeks, STAT_FEATURES, level.keys)
    if set(level.owner) != set(level.keys):
        # Share statistics across a product's series to cover weeks in which it sold only under another category.
        owner_week_window = Window.partitionBy(*level.owner, WEEK)
        panel = panel.withColumns(
            {name: F.max(name).over(owner_week_window) for name in STAT_FEATURES}
        )
    return lag_statistics(panel, settings.season_weeks, level.keys)


def lag_statistics(
    panel: DataFrame,
    season_weeks: int = DEFAULTS.season_weeks,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Replace each statistics column with its value one season earlier in the same series."""
    return panel.withColumns(
        {
            name: F.lag(name, season_weeks).over(series_window(keys))
            for name in STAT_FEATURES
        }
    )


def add_month_statistics(
    panel: DataFrame, daily: DataFrame, settings: Settings, level: AggregationLevel
) -> DataFrame:
    """Add monthly statistics from one season earlier, or null if the series had not started. Requires lag columns."""
    statistics = owner_statistics(
        daily, F.trunc(DAY, "month"), MONTH_STAT_FEATURES, level, settings.clip_sigmas
    )
    with_period = panel.withColumn(
        "period", F.trunc(add_weeks(F.col(WEEK), -settings.season_weeks), "month")
    )
    # Using the month as the first join key leaves the output sorted by time. Once it is materialized, scans of the
    # training weeks can skip the holdout's data pages, and vice versa.
    join_keys = ["period", *level.owner]
    n_partitions = (
        estimate_partitions_from_files(daily) if PRODUCT in level.owner else None
    )
    joined = (
        spread(with_period, n_partitions, *join_keys)
        .join(spread(statistics, n_partitions, *join_keys), join_keys, "left")
        .drop("period")
    )
    return joined.withColumns(
        {
            name: F.when(F.isnotnull(LAG_YEAR), F.col(name))
            for name in MONTH_STAT_FEATURES
        }
    )


def infer_cycle_periods(
    weeks: DataFrame, cycles: Sequence[str] = ("year", "weekofyear")
) -> dict[str, int | None]:
    """Infer each cycle's period as the maximum cycle position found in ``weeks``."""
    positions = cycle_positions(F.col(WEEK))
    return (
        weeks.agg(*(F.max(positions[cycle]).alias(cycle) for cycle in cycles))
        .first()
        .asDict()
    )


def add_cyclic_features(df: DataFrame, periods: Mapping[str, int | None]) -> DataFrame:
    """Add ``sin_<cycle>`` and ``cos_<cycle>`` encodings of the week for each cycle in ``periods``."""
    positions = cycle_positions(F.col(WEEK))
    columns = {}
    for cycle, period in periods.items():
        columns[f"sin_{cycle}"], columns[f"cos_{cycle}"] = cyclical_encoding(
            positions[cycle], F.lit(period)
        )
    return df.withColumns(columns)


def build_features(
    daily: DataFrame, calendar: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the model's features for every panel row and forecast week (``is_future``), filling nulls with 0.

    ``daily`` is daily demand and ``calendar`` has ``n_holidays`` per week.
    """
    return build_feature_table(daily, calendar, settings).rows


def build_feature_table(
    daily: DataFrame,
    calendar: DataFrame,
    settings: Settings = DEFAULTS,
    level: AggregationLevel = SERIES_LEVEL,
) -> FeatureTable:
    """Build the feature table and its forecast origin for any aggregation level whose keys include the category.

    Series-level features are computed once and materialized. Category-level features are computed on the much smaller
    category-week aggregate and joined back.
    """
    panel = build_panel_with_statistics(
        daily, settings, settings.horizon_weeks, level
    ).drop("is_filled")
    panel = add_recent_level(
        add_demand_lags(panel, settings.season_weeks, level.keys), settings, level.keys
    )
    if settings.month_stats:
        panel = add_month_statistics(panel, daily, settings, level)
    with small_splits(daily.sparkSession):
        series_features = materialize(panel, "series-features")

    trend = checkpoint(
        add_holidays(
            compute_category_trend(series_features, by=(WEEK, IS_FUTURE)), calendar
        )
    )
    observed_week = F.when(~F.col(IS_FUTURE), F.col(WEEK))
    periods = F.struct(
        *(
            F.max(position).alias(cycle)
            for cycle, position in cycle_positions(observed_week).items()
        )
    )
    n_rows, origin, periods, missing_years = trend.agg(
        F.count("*"), F.max(observed_week), periods, years_without_holidays()
    ).first()
    if missing_years:
        log.warning(
            "no holidays are known for the weeks of %s; check the country and its pages",
            missing_years,
        )
    category_features = broadcast_if_small(
        add_cyclic_features(trend.drop(IS_FUTURE), periods.asDict()), n_rows
    )
    features = series_features.join(category_features, [CATEGORY, WEEK])
    return FeatureTable(
        features.select(
            *level.keys, WEEK, IS_FUTURE, DEMAND, *settings.features
        ).fillna(0),
        origin,
    )


def add_recent_level(
    panel: DataFrame, settings: Settings, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add the per-series input to the category trend: a trailing mean, or an EWMA lagged by one week."""
    if not settings.ewma_trend:
        return add_trailing_mean(panel, settings.trend_weeks, keys)
    lagged_ewma = F.lag(F.when(F.isnotnull(DEMAND), F.col("ewma"))).over(
        series_window(keys)
    )
    return add_ewma(panel, settings.trend_weeks, keys).select(
        *panel.columns, lagged_ewma.alias(TRAILING_MEAN)
    )


def get_history_rows(features: DataFrame) -> DataFrame:
    """Return the feature rows with observed demand."""
    return features.filter(~F.col(IS_FUTURE))


def deduplicate_features(features: DataFrame) -> DataFrame:
    """Deduplicate by series and week. Older feature tables repeat a row once for each holiday in its week."""
    return features.dropDuplicates(list(SERIES_WEEK_KEYS))
