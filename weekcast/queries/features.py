"""Queries for individual model features and the full feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.columns import DEMAND, SERIES_WEEK_KEYS, STAT_FEATURES
from weekcast.operators import features, smoothing
from weekcast.operators.legacy import compute_legacy_category_trend
from weekcast.operators.panel import (
    build_demand_runs,
    fill_missing_weeks,
    get_panel_weeks,
    aggregate_weekly_demand,
)
from weekcast.plans.forecast import features_from_orders
from weekcast.queries.inputs import (
    read_daily,
    read_lines,
    read_pages,
    read_panel,
    read_raw,
)
from weekcast.sources.feature_csv import read_feature_csv, write_feature_csv
from weekcast.sources.tables import read_table
from weekcast.sources.workspace import checkpoint, materialize, create_work_dir


def demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with one-year, one-week and two-week demand lags."""
    return features.add_demand_lags(read_panel(spark, data_dir))


def seasonal_stat_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and clipped range of the product's daily demand, lagged 52 weeks, for each panel row."""
    return features.build_panel_with_statistics(read_daily(spark, data_dir)).select(
        *SERIES_WEEK_KEYS, *STAT_FEATURES
    )


def cyclic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the year, week number and month of each panel week as sine and cosine features."""
    weeks = checkpoint(get_panel_weeks(read_lines(spark, data_dir)))
    return features.add_cyclic_features(
        weeks, features.infer_cycle_periods(weeks, ("year", "weekofyear", "month"))
    )


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-week moving averages per series: centred for visualisation, trailing for modelling."""
    return smoothing.add_trailing_mean(
        smoothing.add_centred_mean(read_panel(spark, data_dir))
    )


def demand_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted moving average of each series, with span 7."""
    return smoothing.add_ewma(read_panel(spark, data_dir)).drop(DEMAND)


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's trailing average demand per series, excluding the current week."""
    return smoothing.compute_category_trend(
        smoothing.add_trailing_mean(read_panel(spark, data_dir))
    )


def category_trend_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category trend of legacy feature tables: a centred moving average partitioned only by category."""
    weekly = materialize(
        aggregate_weekly_demand(read_lines(spark, data_dir)), "weekly-demand"
    )
    return compute_legacy_category_trend(
        fill_missing_weeks(build_demand_runs(weekly)).select(*SERIES_WEEK_KEYS, DEMAND)
    )


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for historical and future weeks, write it as CSV and return it."""
    feature_table = features_from_orders(
        read_raw(spark, data_dir), read_pages(spark, data_dir)
    ).rows
    write_feature_csv(feature_table, f"{create_work_dir(spark, 'feature-table')}/csv")
    return feature_table


def features_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved feature table as CSV, read it back without a schema and cast it to the original types."""
    saved_features = read_table(spark, data_dir, "saved_features")
    location = f"{create_work_dir(spark, 'saved-features')}/csv"
    write_feature_csv(saved_features, location)
    return read_feature_csv(spark, location).select(
        *(F.col(field.name).cast(field.dataType) for field in saved_features.schema)
    )
