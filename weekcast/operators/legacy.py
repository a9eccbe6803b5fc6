"""Features as defined by the legacy single-machine forecast, for reconciliation with its reports.

These differences from the current features are preserved intentionally:

* Weeks use the legacy week label, and a row's date comes from applying that labelling twice.
* History and horizon are built separately. Horizon lags cannot access the history, and each has its own cycle periods.
* The trend is a centred mean that crosses product boundaries and includes the target week (target leakage).
* A row is repeated once for each holiday in its week, and demand wraps around on 32-bit overflow.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.columns import (
    CATEGORY,
    DAY,
    DEMAND,
    N_HOLIDAYS,
    N_LINES,
    PRODUCT,
    QUANTITY,
    SERIES_KEYS,
    STAT_FEATURES,
    TREND,
    WEEK,
)
from weekcast.concurrency import run_together
from weekcast.functions.calendar import legacy_week_end, week_end
from weekcast.operators.cleaning import filter_date_range
from weekcast.operators.features import (
    add_cyclic_features,
    add_demand_lags,
    infer_cycle_periods,
    lag_statistics,
)
from weekcast.operators.holidays import HOLIDAY_DATE, PAGE_YEAR, add_holidays
from weekcast.operators.panel import (
    build_demand_runs,
    fill_missing_weeks,
    build_forecast_horizon,
)
from weekcast.operators.smoothing import (
    CENTRED_MEAN,
    add_centred_mean_across_category,
    compute_category_trend,
)
from weekcast.operators.statistics import product_statistics
from weekcast.settings import DEFAULTS, Settings
from weekcast.sources.sizing import small_splits, spread, estimate_partitions_from_files
from weekcast.sources.workspace import checkpoint, prepare_lookup_table, materialize

LEGACY_WEEK = "legacy_week"


def aggregate_legacy_weekly_demand(
    lines: DataFrame, first_year: int = DEFAULTS.first_year
) -> DataFrame:
    """Aggregate demand by series and legacy week. ``n_misplaced`` counts order lines assigned to the wrong week."""
    legacy_week = legacy_week_end(F.col(DAY))
    n_misplaced = F.when(
        F.col(LEGACY_WEEK) != week_end(F.col(DAY)), F.col(N_LINES)
    ).otherwise(0)
    return (
        filter_date_range(lines, start=date(first_year, 1, 1))
        .withColumn(LEGACY_WEEK, legacy_week)
        .groupBy(*SERIES_KEYS, LEGACY_WEEK)
        .agg(F.sum(QUANTITY).alias(DEMAND), F.sum(n_misplaced).alias("n_misplaced"))
    )


def compute_legacy_category_trend(
    panel: DataFrame, size: int = DEFAULTS.trend_weeks, by: str = WEEK
) -> DataFrame:
    """Compute the category trend from a centred mean over each category's rows, ordered by product and week."""
    with small_splits(panel.sparkSession):
        smoothed = add_centred_mean_across_category(panel, size)
        return checkpoint(
            compute_category_trend(smoothed, CENTRED_MEAN, by=(by,)).select(
                CATEGORY, by, TREND
            )
        )


def build_legacy_features(
    daily: DataFrame, holidays: DataFrame, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Build the legacy history and horizon feature tables from materialized daily demand."""
    weekly = aggregate_legacy_weekly_demand(
        daily, settings.first_year
    ).withColumnRenamed(LEGACY_WEEK, WEEK)
    with small_splits(daily.sparkSession):
        runs = materialize(
            build_demand_runs(weekly, settings.min_history), "legacy-runs"
        )
    week_keys = _build_legacy_week_key(DAY)
    n_partitions = estimate_partitions_from_files(daily)
    daily = spread(daily, n_partitions, PRODUCT)
    runs = spread(runs, n_partitions, PRODUCT)
    statistics = product_statistics(
        daily.withColumns(week_keys), list(week_keys), settings.clip_sigmas
    )
    statistics = statistics.drop("n_rows").toDF(PRODUCT, *week_keys, *STAT_FEATURES)
    with small_splits(daily.sparkSession):
        statistics = materialize(statistics, "legacy-statistics")
    panels = [
        fill_missing_weeks(runs).select(*SERIES_KEYS, WEEK, DEMAND),
        build_forecast_horizon(runs, settings.horizon_weeks),
    ]
    history, horizon = run_together(
        daily.sparkSession,
        lambda panel: _add_features(panel, statistics, holidays, settings),
        panels,
    )
    return (
        history.withColumn(DEMAND, F.shiftright(F.shiftleft(DEMAND, 32), 32)),
        horizon,
    )


def _add_features(
    panel: DataFrame, statistics: DataFrame, holidays: DataFrame, settings: Settings
) -> DataFrame:
    panel = panel.fillna({DEMAND: 0}).withColumn(
        "relabelled", legacy_week_end(F.col(WEEK))
    )
    trend = compute_legacy_category_trend(
        panel, settings.trend_weeks, by="relabelled"
    ).withColumnRenamed("relabelled", WEEK)
    category_features = add_holidays(
        add_cyclic_features(trend, infer_cycle_periods(trend)),
        _get_holiday_rows(holidays, trend),
    )

    week_keys = _build_legacy_week_key(WEEK)
    join_keys = [*week_keys, PRODUCT]
    n_partitions = estimate_partitions_from_files(statistics)
    joined = spread(panel.withColumns(week_keys), n_partitions, *join_keys).join(
        spread(statistics, n_partitions, *join_keys), join_keys, "left"
    )
    return (
        spread(joined, n_partitions, *SERIES_KEYS)
        .transform(lag_statistics, settings.season_weeks)
        .transform(add_demand_lags, settings.season_weeks)
        .drop(WEEK, *week_keys)
        .withColumnRenamed("relabelled", WEEK)
        .join(prepare_lookup_table(category_features), [CATEGORY, WEEK])
        .fillna(0)
    )


def _get_holiday_rows(holidays: DataFrame, weeks: DataFrame) -> DataFrame:
    """Return one row per holiday, not per week, from the holiday pages for the years that ``weeks`` spans."""
    first_year, last_year = weeks.agg(F.min(F.year(WEEK)), F.max(F.year(WEEK))).first()
    holidays_per_week = F.count("*").over(
        Window.partitionBy(*_build_legacy_week_key(HOLIDAY_DATE).values())
    )
    return holidays.filter(F.col(PAGE_YEAR).between(first_year, last_year)).select(
        legacy_week_end(F.col(HOLIDAY_DATE)).alias(WEEK),
        holidays_per_week.alias(N_HOLIDAYS),
    )


def _build_legacy_week_key(date_column: str) -> dict[str, Column]:
    """Build the legacy week key, which pairs the ISO week number with the calendar year."""
    return {"iso_week": F.weekofyear(date_column), "cal_year": F.year(date_column)}
