"""Queries that clean, audit and profile order lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.columns import DAY
from weekcast.functions.calendar import calendar_fields
from weekcast.operators import audit, omissions, profiling, statistics
from weekcast.operators.cleaning import classify_lines
from weekcast.queries.inputs import read_daily, read_lines, read_raw

log = logging.getLogger(__name__)


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw order line with its parsed values and, if invalid, the rejection reason."""
    return classify_lines(read_raw(spark, data_dir))


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by product, warehouse, category and day, and add calendar fields."""
    return read_daily(spark, data_dir).withColumns(calendar_fields(F.col(DAY)))


def order_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an export's invalid and duplicate lines and its distinct products, warehouses and categories."""
    return audit.build_audit_report(read_raw(spark, data_dir))


def audit_null_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with a missing or unparseable date."""
    return audit.find_lines_without_date(read_raw(spark, data_dir))


def audit_parenthesised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with a parenthesised quantity, along with the parsed value."""
    return audit.find_parenthesised_lines(read_raw(spark, data_dir))


def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate lines by product, warehouse, category and day, excluding the first occurrence."""
    return audit.find_duplicate_lines(read_raw(spark, data_dir))


def sample_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducibly sample one row each from all lines, lines without a date and parenthesised lines."""
    return audit.sample_lines(read_raw(spark, data_dir))


def count_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily demand rows by weekday to show the drop in volume at weekends."""
    return profiling.count_by_calendar_fields(read_daily(spark, data_dir), "weekday_no")


def count_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily demand rows by year, month and ISO week to show periods with sparse coverage."""
    return profiling.count_by_calendar_fields(
        read_daily(spark, data_dir), "cal_year", "cal_month", "iso_week"
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the date range and gaps in each product's order history."""
    return profiling.compute_product_coverage(read_lines(spark, data_dir))


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand for the three most frequently ordered products."""
    daily_df = read_daily(spark, data_dir)
    return profiling.select_demand(
        daily_df, products=profiling.get_most_ordered_products(daily_df, 3)
    )


def preview_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of daily demand in key order."""
    return profiling.preview_daily_rows(read_lines(spark, data_dir))


def period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and clipped range of each product's daily demand per week and per month."""
    return statistics.period_statistics(read_daily(spark, data_dir))


def category_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics and clipped bounds of daily demand per category and week."""
    return statistics.category_week_statistics(read_daily(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's distinct product count per month, per year and overall."""
    return profiling.estimate_distinct_products(read_lines(spark, data_dir))


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of daily demand per category and year."""
    return profiling.estimate_quantiles(read_daily(spark, data_dir))


def recover_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily demand recovered from lines rejected only because of their date format."""
    recovered = omissions.recover_dates(read_raw(spark, data_dir))
    log.info("%d lines still have no day", recovered.n_without_day)
    return recovered.daily


def unforecast_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products excluded from forecasting, with the reason and their share of last year's demand."""
    return omissions.find_products_without_forecast(read_raw(spark, data_dir))
