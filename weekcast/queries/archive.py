"""Queries on archived forecasts: accuracy, product timelines and warehouse allocation."""

from pyspark.sql import DataFrame, SparkSession

from weekcast.columns import HORIZON, ORIGIN, PREDICTED, SERIES_WEEK_KEYS
from weekcast.operators import allocation, archive, patterns, ranges
from weekcast.operators.panel import build_demand_runs, aggregate_weekly_demand
from weekcast.plans.incremental import split_into_time_batches, upsert_forecasts
from weekcast.queries.inputs import read_daily, read_lines, read_raw, read_runs
from weekcast.settings import DEFAULTS
from weekcast.sources.stored_table import read_stored_table, overwrite_stored_table
from weekcast.sources.tables import read_table
from weekcast.sources.workspace import materialize, create_work_dir


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate archived forecasts against actual demand, by model family and horizon."""
    return archive.compute_accuracy_by_horizon(
        read_table(spark, data_dir, "forecast_archive"), read_raw(spark, data_dir)
    )


def worst_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the highest forecast error in each category."""
    return archive.find_worst_series(
        read_table(spark, data_dir, "forecast_archive"), read_raw(spark, data_dir)
    )


def accuracy_by_demand_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics of the latest forecasts for smooth, erratic, intermittent and lumpy series."""
    latest_forecasts = archive.get_latest_forecasts(
        read_table(spark, data_dir, "forecast_archive")
    )
    daily = materialize(read_daily(spark, data_dir), "daily-demand")
    with_actuals = archive.join_weekly_actuals(
        latest_forecasts, aggregate_weekly_demand(daily, first_year=None)
    )
    return patterns.compute_accuracy_by_pattern(
        with_actuals,
        patterns.classify_demand_patterns(
            build_demand_runs(aggregate_weekly_demand(daily), 0)
        ),
    )


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecasts with 80% prediction intervals, based on past errors by horizon and size band."""
    runs = read_table(spark, data_dir, "forecast_archive")
    latest_forecasts = archive.add_horizon(archive.get_latest_forecasts(runs)).select(
        *SERIES_WEEK_KEYS, ORIGIN, HORIZON, PREDICTED
    )
    return ranges.add_prediction_intervals(
        latest_forecasts, archive.get_archived_outcomes(runs, read_raw(spark, data_dir))
    ).drop(ORIGIN)


def upsert_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archived runs in three batches and return the latest prediction per series and week."""
    location = create_work_dir(spark, "standing-forecasts")
    for batch in split_into_time_batches(
        read_table(spark, data_dir, "forecast_archive"), archive.ISSUED_AT, count=3
    ):
        upsert_forecasts(batch, location)
    return read_stored_table(spark, location)


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a dashboard table of each product's actual demand followed by its forecast."""
    latest_forecasts = archive.get_latest_forecasts(
        read_table(spark, data_dir, "forecast_archive")
    )
    timeline = archive.build_demand_timeline(
        read_runs(spark, data_dir), latest_forecasts
    )
    return overwrite_stored_table(
        timeline, create_work_dir(spark, "timeline"), f"{DEFAULTS.table_prefix}timeline"
    )


def warehouse_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse's share of a product's 2016 demand, by ISO week number."""
    return allocation.warehouse_weights(_read_share_quantities(spark, data_dir))


def disaggregate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the latest product forecasts to warehouses by their 2016 demand shares."""
    latest_forecasts = archive.get_latest_forecasts(
        read_table(spark, data_dir, "forecast_archive")
    )
    return allocation.allocate(
        latest_forecasts, _read_share_quantities(spark, data_dir)
    )


def allocation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 2016 warehouse shares against subsequent demand."""
    return allocation.allocation_errors(
        read_lines(spark, data_dir, DEFAULTS.share_start)
    )


def _read_share_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation.share_quantities(
        read_lines(spark, data_dir, DEFAULTS.share_start, DEFAULTS.share_end)
    )
