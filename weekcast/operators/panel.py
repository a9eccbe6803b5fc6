"""Weekly demand aggregation and the gap-filled panel, in which all series end on the same Sunday.

A panel is mostly zeros, so it is first run-length encoded as *runs*: one row per week with orders, holding the number
of weeks until the next. Products are filtered, and many reports computed, before any zero rows are generated.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weekcast.columns import (
    DAY,
    DEMAND,
    HORIZON,
    IS_FUTURE,
    N_LINES,
    PRODUCT,
    SERIES_KEYS,
    WEEK,
)
from weekcast.functions.calendar import (
    add_weeks,
    week_end,
    weeks_between,
    week_sequence,
)
from weekcast.operators.cleaning import filter_date_range
from weekcast.operators.levels import SERIES_LEVEL, AggregationLevel
from weekcast.settings import DEFAULTS, Settings
from weekcast.sources.sizing import (
    repartition_by_keys,
    repartition_for_aggregation,
    estimate_partitions_from_files,
)
from weekcast.sources.workspace import checkpoint

RUN_LENGTH = "run_length"
LAST_WEEK = "last_week"


def series_window(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    """Return a per-series window ordered by week. Partitions hold at most one row per week, regardless of volume."""
    return Window.partitionBy(*keys).orderBy(WEEK)


def aggregate_weekly_demand(
    lines: DataFrame,
    first_year: int | None = DEFAULTS.first_year,
    extra_columns: Sequence[str] = (),
    level: AggregationLevel = SERIES_LEVEL,
    gathered: bool = False,
) -> DataFrame:
    """Aggregate demand and order line counts by the level's keys and week, from ``first_year`` onwards.

    ``extra_columns`` are passed through and must be constant within a series and week. Set ``gathered`` to skip
    repartitioning when the input is already partitioned by the series or owner keys.
    """
    if first_year is not None:
        lines = filter_date_range(lines, start=date(first_year, 1, 1))
    lines = lines.withColumn(WEEK, week_end(F.col(DAY)))
    if PRODUCT in level.keys and not gathered:
        # Few lines share a product and week, so map-side aggregation would hold much of a file in memory.
        lines = repartition_for_aggregation(
            lines, estimate_partitions_from_files(lines), *level.keys, WEEK
        )
    return lines.groupBy(*level.keys, WEEK).agg(
        F.sum(level.value).alias(DEMAND),
        F.sum(N_LINES).alias(N_LINES),
        *(F.max(name).alias(name) for name in extra_columns),
    )


def latest_time_subquery(
    totals: DataFrame, time_column: str = WEEK, total_column: str = DEMAND
) -> Column:
    """Return the latest time in an aggregated table as a scalar subquery."""
    # Referencing the total column makes the subquery's shuffle identical to the table's own, so Spark reuses the
    # exchange instead of scanning the order lines a second time.
    return totals.agg(
        F.max(F.when(F.col(total_column).isNotNull(), F.col(time_column)))
    ).scalar()


def build_demand_runs(
    weekly: DataFrame,
    min_history: int = DEFAULTS.min_history,
    last_week: Column | None = None,
    level: AggregationLevel = SERIES_LEVEL,
) -> DataFrame:
    """Build the run-length encoded panel, partitioned by the level's owner keys (product by default).

    Each week with orders gets a ``run_length``, counting that week and the empty weeks after it, and the panel's
    ``last_week``, which defaults to the latest week overall. A product is kept if its runs, summed across its
    categories, cover more than ``min_history`` weeks.
    """
    next_run_start = F.coalesce(
        F.lead(WEEK).over(series_window(level.keys)), add_weeks(F.col(LAST_WEEK), 1)
    )
    return (
        repartition_by_keys(weekly, *level.owner)
        .withColumn(
            LAST_WEEK, latest_time_subquery(weekly) if last_week is None else last_week
        )
        .withColumn(RUN_LENGTH, weeks_between(F.col(WEEK), next_run_start))
        .withColumn("history", F.sum(RUN_LENGTH).over(Window.partitionBy(*level.owner)))
        .filter(F.col("history") > min_history)
        .drop("history")
    )


def fill_missing_weeks(
    runs: DataFrame,
    future_weeks: int = 0,
    extra_columns: Sequence[str] = (),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Expand runs to one row per series and week, without a shuffle.

    Weeks without orders get zero demand and are flagged ``is_filled``. Each series is extended by ``future_weeks``
    rows with null demand, flagged ``is_future``. ``extra_columns`` are null in all generated rows.
    """
    step = F.col("step")
    last_step = (
        F.col(RUN_LENGTH) - 1 + F.when(_is_last_run(), future_weeks).otherwise(0)
    )
    is_future = step >= F.col(RUN_LENGTH)
    return runs.withColumn("step", F.explode(F.sequence(F.lit(0), last_step))).select(
        *keys,
        add_weeks(F.col(WEEK), step).alias(WEEK),
        F.when(step == 0, F.col(DEMAND)).when(~is_future, 0).alias(DEMAND),
        ((step > 0) & ~is_future).alias("is_filled"),
        is_future.alias(IS_FUTURE),
        *(F.when(step == 0, F.col(name)).alias(name) for name in extra_columns),
    )


def get_panel_weeks(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per week of the panel for ``lines``. Only the first and last week of each series are shuffled."""
    spans = checkpoint(
        filter_date_range(lines, start=date(settings.first_year, 1, 1))
        .groupBy(*SERIES_KEYS)
        .agg(week_end(F.min(DAY)).alias(WEEK), week_end(F.max(DAY)).alias(LAST_WEEK))
    )
    eligible_runs = build_demand_runs(
        spans, settings.min_history, last_week=spans.agg(F.max(LAST_WEEK)).scalar()
    )
    bounds = eligible_runs.agg(
        F.min(WEEK).alias(WEEK), F.max(LAST_WEEK).alias(LAST_WEEK)
    )
    return bounds.select(
        F.explode(week_sequence(F.col(WEEK), F.col(LAST_WEEK))).alias(WEEK)
    )


def build_forecast_horizon(
    runs: DataFrame, horizon_weeks: int = DEFAULTS.horizon_weeks
) -> DataFrame:
    """Return each series' last observed week and demand (``horizon`` 0), plus its forecast weeks with null demand."""
    horizon = F.col(HORIZON)
    last_demand = F.when(F.col(RUN_LENGTH) == 1, F.col(DEMAND)).otherwise(0)
    return (
        runs.filter(_is_last_run())
        .withColumn(HORIZON, F.explode(F.sequence(F.lit(0), F.lit(horizon_weeks))))
        .select(
            *SERIES_KEYS,
            add_weeks(F.col(LAST_WEEK), horizon).alias(WEEK),
            horizon,
            F.when(horizon == 0, last_demand).alias(DEMAND),
        )
    )


def _is_last_run() -> Column:
    return add_weeks(F.col(WEEK), F.col(RUN_LENGTH)) > F.col(LAST_WEEK)
