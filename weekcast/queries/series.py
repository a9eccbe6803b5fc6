"""Queries that build weekly demand series and evaluate the naive (previous-week) baseline forecast."""

from pyspark.sql import DataFrame, SparkSession

from weekcast.columns import IS_FUTURE
from weekcast.models.clustering import add_clusters, compute_month_profiles
from weekcast.operators import baseline, panel, patterns
from weekcast.operators.legacy import aggregate_legacy_weekly_demand
from weekcast.queries.inputs import read_lines, read_panel, read_runs
from weekcast.sources.shipments import aggregate_daily_shipments
from weekcast.sources.tables import read_table

FIRST_SHIPMENT_YEAR = 1996


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by series and week, omitting weeks without orders."""
    return panel.aggregate_weekly_demand(read_lines(spark, data_dir))


def weekly_demand_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by the week labels of legacy reports and count the lines assigned to the wrong week."""
    return aggregate_legacy_weekly_demand(read_lines(spark, data_dir))


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly series for products with more than three years of history."""
    return panel.fill_missing_weeks(read_runs(spark, data_dir)).drop(IS_FUTURE)


def future_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last observed week and the forecast horizon weeks for each series."""
    return panel.build_forecast_horizon(read_runs(spark, data_dir))


def naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive baseline's error over the full panel and over its last year."""
    return baseline.compute_baseline_errors(read_runs(spark, data_dir))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for five baseline forecasts, the best of which is the benchmark for models."""
    return baseline.compare_baselines(read_panel(spark, data_dir))


def shipments_naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive baseline on a weekly panel built from shipment records, whose series are very sparse."""
    daily_df = aggregate_daily_shipments(
        read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "part")
    )
    return baseline.summarise_baseline(
        panel.build_demand_runs(
            panel.aggregate_weekly_demand(daily_df, FIRST_SHIPMENT_YEAR, gathered=True)
        )
    )


def aggregation_level_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sparsity and baseline error by day, week or month and by product-warehouse, product or category."""
    return baseline.compute_errors_by_level(read_lines(spark, data_dir))


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each series' demand as smooth, erratic, intermittent or lumpy, regardless of history length."""
    return patterns.classify_demand_patterns(read_runs(spark, data_dir, min_history=0))


def seasonal_product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into four clusters by monthly seasonality profile."""
    return add_clusters(
        compute_month_profiles(read_panel(spark, data_dir)), "month_profile"
    )
