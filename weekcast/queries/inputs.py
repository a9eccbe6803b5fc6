"""Input readers and preprocessing shared across queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekcast.columns import DEMAND, SERIES_WEEK_KEYS
from weekcast.operators.cleaning import aggregate_daily_demand, parse_valid_lines
from weekcast.operators.features import deduplicate_features
from weekcast.operators.panel import (
    build_demand_runs,
    fill_missing_weeks,
    aggregate_weekly_demand,
)
from weekcast.settings import DEFAULTS
from weekcast.sources.tables import read_table


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order lines."""
    return read_table(spark, data_dir, "order_lines")


def read_lines(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read valid order lines, optionally filtered from ``start`` (inclusive) to ``end`` (exclusive)."""
    return parse_valid_lines(read_raw(spark, data_dir), start, end)


def read_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid order lines and aggregate them to daily demand."""
    return aggregate_daily_demand(read_lines(spark, data_dir))


def read_runs(
    spark: SparkSession, data_dir: str, min_history: int = DEFAULTS.min_history
) -> DataFrame:
    """Return the weekly panel in compact form, as demand runs."""
    return build_demand_runs(
        aggregate_weekly_demand(read_lines(spark, data_dir)), min_history
    )


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly panel with missing weeks filled."""
    return fill_missing_weeks(read_runs(spark, data_dir)).select(
        *SERIES_WEEK_KEYS, DEMAND
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored holiday pages."""
    return read_table(spark, data_dir, "holiday_pages")


def read_saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved feature table, deduplicated to one row per series and week."""
    return deduplicate_features(read_table(spark, data_dir, "saved_features"))
