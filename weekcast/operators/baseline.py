"""Errors of the naive baseline every model must beat: predict the previous period's demand, or 0 for the first period.

Errors are computed directly from runs, where a run is a period with orders plus the empty periods that follow it. Only
a run's first two periods can have a non-zero error, so the panel's zero-demand rows are counted but never materialised.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.columns import (
    CATEGORY,
    DAILY_KEYS,
    DAY,
    DEMAND,
    LAG_ONE_WEEK,
    LAG_YEAR,
    PRODUCT,
    QUANTITY,
    WAREHOUSE,
    WEEK,
)
from weekcast.functions.calendar import period_number, weeks_between
from weekcast.functions.metrics import error_metrics, log_demand, log_error
from weekcast.operators.cleaning import filter_date_range
from weekcast.operators.features import add_demand_lags
from weekcast.operators.panel import (
    LAST_WEEK,
    RUN_LENGTH,
    latest_time_subquery,
    series_window,
)
from weekcast.operators.smoothing import TRAILING_MEAN, add_ewma, add_trailing_mean
from weekcast.settings import DEFAULTS, Settings
from weekcast.sources.sizing import repartition_by_keys, small_splits
from weekcast.sources.workspace import checkpoint

GRAINS = ("day", "week", "month")


def compute_baseline_errors(
    runs: DataFrame, holdout_days: int = DEFAULTS.holdout_days
) -> DataFrame:
    """Return the last-week baseline's row count, MSLE and RMSLE for ``all`` panel rows and for the ``holdout``."""
    weeks_before_holdout = F.greatest(
        weeks_between(F.col(WEEK), F.col(LAST_WEEK)) - holdout_days // 7, F.lit(0)
    )
    run_cols = F.col(DEMAND), F.col("previous"), F.col(RUN_LENGTH)
    scopes = [
        F.struct(
            F.lit("all").alias("scope"),
            *_build_run_error_aggregates(*run_cols, skip=F.lit(0)),
        ),
        F.struct(
            F.lit("holdout").alias("scope"),
            *_build_run_error_aggregates(*run_cols, skip=weeks_before_holdout),
        ),
    ]
    errors = (
        _add_previous_week_demand(runs)
        .agg(F.array(*scopes).alias("scopes"))
        .select(F.inline("scopes"))
    )
    return errors.withColumn("rmsle", F.sqrt("msle"))


def summarise_baseline(runs: DataFrame) -> DataFrame:
    """Return one row with the panel's product count, row count and overall last-week baseline MSLE."""
    error_aggs = _build_run_error_aggregates(
        F.col(DEMAND), F.col("previous"), F.col(RUN_LENGTH), skip=F.lit(0)
    )
    return _add_previous_week_demand(runs).agg(
        F.count_distinct(PRODUCT).alias("n_products"), *error_aggs
    )


def compare_baselines(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute holdout errors for five training-free baselines in one pass. A rule with too little history predicts 0.

    The last-week baseline is not always the strongest: a mean or zero forecast may outperform it on sparse demand.
    """
    rules = {
        "zero": F.lit(0.0),
        "last_week": F.col(LAG_ONE_WEEK),
        "last_year": F.col(LAG_YEAR),
        "trailing_mean": F.col(TRAILING_MEAN),
        "ewma": F.lag("ewma").over(series_window()),
    }
    # All series end on the same week, so the holdout is the last N rows of each series.
    in_holdout = (
        F.lead(WEEK, settings.holdout_days // 7 + 1).over(series_window()).isNull()
    )

    def build_rule_metrics(rule: str) -> Column:
        metrics = error_metrics(F.col(DEMAND), F.coalesce(rule, F.lit(0.0)))
        return F.struct(
            F.lit(rule).alias("rule"), F.count("*").alias("n_rows"), *metrics
        )

    return (
        add_ewma(panel, settings.trend_weeks)
        .transform(add_demand_lags, settings.season_weeks)
        .transform(add_trailing_mean, settings.trend_weeks)
        .withColumns({**rules, "in_holdout": in_holdout})
        .filter("in_holdout")
        .agg(F.array(*map(build_rule_metrics, rules)).alias("rules"))
        .select(F.inline("rules"))
    )


def compute_errors_by_level(
    order_lines: DataFrame, first_year: int = DEFAULTS.first_year
) -> DataFrame:
    """Compute demand sparsity (``zero_share``) and baseline error (``msle``) for each entity and time grain.

    Each series spans from its first period to the latest period in the data. All levels share one scan, and an entity's
    three grains share one sort of its daily rows. The nine-row result is computed eagerly.
    """
    # Few order lines share a day and its keys, so map-side aggregation would hold nearly a whole file in memory.
    order_lines = repartition_by_keys(
        filter_date_range(order_lines, start=date(first_year, 1, 1)), *DAILY_KEYS
    )
    daily = order_lines.groupBy(*DAILY_KEYS).agg(F.sum(QUANTITY).alias(DEMAND))
    # Products already have few rows per day; without aggregation, a category would have a row for each of its products.
    category_daily = order_lines.groupBy(CATEGORY, DAY).agg(
        F.sum(QUANTITY).alias(DEMAND)
    )
    last_day = latest_time_subquery(category_daily, DAY)

    def compute_entity_errors(
        days: DataFrame, keys: Sequence[str], entity_filters: Mapping[str, Column]
    ) -> DataFrame:
        runs = _add_runs_per_grain(days.withColumn("last_day", last_day), keys)
        levels = [
            _summarise_runs(entity, cond, grain)
            for entity, cond in entity_filters.items()
            for grain in GRAINS
        ]
        return runs.agg(F.array(*levels).alias("levels")).select(F.inline("levels"))

    # Each row counts at both the product-warehouse and product levels. Explode after the shuffle to shuffle it once.
    by_warehouse = F.col("by_warehouse")
    product_daily = (
        repartition_by_keys(daily, PRODUCT)
        .withColumn("by_warehouse", F.explode(F.lit([True, False])))
        .withColumn(WAREHOUSE, F.when(by_warehouse, F.col(WAREHOUSE)))
    )
    product_filters = {"product_warehouse": by_warehouse, "product": ~by_warehouse}
    product_errors = compute_entity_errors(
        product_daily, ("by_warehouse", PRODUCT, WAREHOUSE), product_filters
    )
    category_errors = compute_entity_errors(
        category_daily, (CATEGORY,), {"category": F.lit(True)}
    )
    with small_splits(order_lines.sparkSession):
        return checkpoint(product_errors.union(category_errors))


def _add_runs_per_grain(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each grain, add run length, demand and previous demand to each period's last row. Other rows get length 0."""
    # Lead with a hash: Spark sorts fastest on the first key's leading bytes, and product codes share a common prefix.
    window = Window.partitionBy("key_hash", *keys).orderBy(DAY)
    cumulative_demand = F.col("so_far")

    def get_previous_run_value(value: Column) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(
            F.last(value, ignorenulls=True).over(preceding_window), F.lit(0)
        )

    length_cols = {}
    demand_cols = {}
    prev_demand_cols = {}
    for grain in GRAINS:
        period, next_period, last_period = (
            period_number(F.col(day), grain) for day in (DAY, "next_day", "last_day")
        )
        length = F.col(f"{grain}_length")
        demand = F.col(f"{grain}_demand")
        length_cols[f"{grain}_length"] = (
            F.coalesce(next_period, last_period + 1) - period
        )
        demand_cols[f"{grain}_demand"] = cumulative_demand - get_previous_run_value(
            F.when(length > 0, cumulative_demand)
        )
        prev_demand_cols[f"{grain}_previous"] = get_previous_run_value(
            F.when(length == 1, demand).when(length > 1, 0)
        )
    running_total = F.sum(DEMAND).over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        days.withColumn("key_hash", F.hash(*keys))
        .withColumns({"so_far": running_total, "next_day": F.lead(DAY).over(window)})
        .withColumns(length_cols)
        .withColumns(demand_cols)
        .withColumns(prev_demand_cols)
    )


def _summarise_runs(entity: str, entity_filter: Column, grain: str) -> Column:
    demand = F.col(f"{grain}_demand")
    prev_demand = F.col(f"{grain}_previous")
    length = F.when(entity_filter, F.col(f"{grain}_length")).otherwise(0)
    n_rows, msle = _build_run_error_aggregates(
        demand, prev_demand, length, skip=F.lit(0)
    )
    zero_share = F.try_divide(
        F.sum(length) - F.count_if((length > 0) & (demand != 0)), F.sum(length)
    )
    level_cols = F.lit(entity).alias("entity"), F.lit(grain).alias("grain")
    return F.struct(*level_cols, n_rows, zero_share.alias("zero_share"), msle)


def _add_previous_week_demand(runs: DataFrame) -> DataFrame:
    is_consecutive_week = F.lag(RUN_LENGTH).over(series_window()) == 1
    return runs.withColumn(
        "previous",
        F.when(is_consecutive_week, F.lag(DEMAND).over(series_window())).otherwise(0),
    )


def _build_run_error_aggregates(
    demand: Column, prev_demand: Column, length: Column, skip: Column
) -> list[Column]:
    """Build the ``n_rows`` and ``msle`` aggregate expressions, excluding the first ``skip`` periods of each run."""
    first_sq_error = F.when(
        (skip < 1) & (length >= 1), log_error(demand, prev_demand) ** 2
    ).otherwise(0)
    second_sq_error = F.when(
        (skip < 2) & (length >= 2), log_demand(demand) ** 2
    ).otherwise(0)
    n_rows = F.coalesce(F.sum(F.greatest(length - skip, F.lit(0))), F.lit(0))
    return [
        n_rows.alias("n_rows"),
        F.try_divide(F.sum(first_sq_error + second_sq_error), n_rows).alias("msle"),
    ]
