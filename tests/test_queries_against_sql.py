"""Compare every query expressible in SQL with its reference SQL on the provided, edge-case and empty datasets."""

import pytest

from tests.support import assert_same_rows, run_sql
from weekcast.queries import (
    archive,
    archive_sql,
    deliveries,
    deliveries_sql,
    features,
    features_sql,
    holidays,
    holidays_sql,
    orders,
    orders_sql,
    preparation,
    preparation_sql,
    searches,
    searches_sql,
    series,
    series_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    orders.clean_order_lines: orders_sql.CLEAN_ORDER_LINES,
    orders.daily_demand: orders_sql.DAILY_DEMAND,
    orders.order_audit_report: orders_sql.ORDER_AUDIT_REPORT,
    orders.audit_null_dates: orders_sql.AUDIT_NULL_DATES,
    orders.audit_parenthesised: orders_sql.AUDIT_PARENTHESISED,
    orders.audit_duplicates: orders_sql.AUDIT_DUPLICATES,
    orders.count_by_weekday: orders_sql.COUNT_BY_WEEKDAY,
    orders.count_by_calendar: orders_sql.COUNT_BY_CALENDAR,
    orders.series_coverage: orders_sql.SERIES_COVERAGE,
    orders.select_series: orders_sql.SELECT_SERIES,
    orders.preview_daily_demand: orders_sql.PREVIEW_DAILY_DEMAND,
    orders.period_stats: orders_sql.PERIOD_STATS,
    orders.category_week_stats: orders_sql.CATEGORY_WEEK_STATS,
    orders.recover_order_dates: orders_sql.RECOVERED_DAILY_DEMAND,
    orders.unforecast_products: orders_sql.PRODUCTS_WITHOUT_FORECAST,
    series.weekly_demand: series_sql.WEEKLY_DEMAND,
    series.weekly_demand_legacy: series_sql.WEEKLY_DEMAND_LEGACY,
    series.weekly_panel: series_sql.WEEKLY_PANEL,
    series.future_horizon: series_sql.FUTURE_HORIZON,
    series.naive_baseline: series_sql.NAIVE_BASELINE,
    series.baseline_comparison: series_sql.RULE_ERRORS,
    series.demand_patterns: series_sql.DEMAND_PATTERNS,
    series.shipments_naive_baseline: series_sql.SHIPMENTS_NAIVE_BASELINE,
    series.aggregation_level_errors: series_sql.AGGREGATION_LEVEL_ERRORS,
    features.demand_lags: features_sql.DEMAND_LAGS,
    features.seasonal_stat_lags: features_sql.SEASONAL_STAT_LAGS,
    features.cyclic_features: features_sql.CYCLIC_FEATURES,
    features.moving_average: features_sql.MOVING_AVERAGE,
    features.demand_ewma: features_sql.DEMAND_EWMA,
    features.category_trend: features_sql.CATEGORY_TREND,
    features.category_trend_legacy: features_sql.CATEGORY_TREND_LEGACY,
    features.build_feature_table: features_sql.FEATURE_TABLE,
    features.features_csv_roundtrip: features_sql.SAVED_FEATURES,
    holidays.extract_holidays: holidays_sql.EXTRACTED_HOLIDAYS,
    holidays.missing_holiday_pages: holidays_sql.MISSING_HOLIDAY_PAGES,
    holidays.holidays_per_week: holidays_sql.HOLIDAYS_PER_WEEK,
    holidays.holiday_week_demand: holidays_sql.HOLIDAY_WEEK_DEMAND,
    deliveries.load_order_files: deliveries_sql.CURRENT_RECORDS,
    deliveries.late_order_report: deliveries_sql.LATE_ORDER_REPORT,
    deliveries.merge_daily_demand: deliveries_sql.DAILY_DEMAND_WITH_DELIVERIES,
    deliveries.refresh_weekly_panel: deliveries_sql.WEEKLY_PANEL_CHANGES,
    archive.forecast_accuracy: archive_sql.FORECAST_ACCURACY,
    archive.worst_forecast_series: archive_sql.WORST_FORECAST_SERIES,
    archive.accuracy_by_demand_pattern: archive_sql.ACCURACY_BY_PATTERN,
    archive.forecast_ranges: archive_sql.FORECAST_RANGES,
    archive.upsert_latest_forecasts: archive_sql.STANDING_FORECASTS,
    archive.history_with_forecast: archive_sql.HISTORY_WITH_FORECAST,
    archive.warehouse_weights: archive_sql.WAREHOUSE_WEIGHTS,
    archive.disaggregate_forecast: archive_sql.DISAGGREGATED_FORECAST,
    archive.allocation_backtest: archive_sql.ALLOCATION_BACKTEST,
    preparation.holdout_split: preparation_sql.HOLDOUT_SPLIT,
    preparation.rolling_origin_folds: preparation_sql.ROLLING_ORIGIN_FOLDS,
    preparation.model_matrix: preparation_sql.MODEL_MATRIX,
    preparation.standardize_features: preparation_sql.STANDARDISED_FEATURES,
    preparation.feature_correlations: preparation_sql.FEATURE_CORRELATIONS,
    searches.validation_report: searches_sql.VALIDATION_REPORT,
    searches.model_leaderboard: searches_sql.MODEL_LEADERBOARD,
    streams.stream_order_files: streams_sql.DELIVERY_LOG,
    streams.stream_weekly_demand: series_sql.WEEKLY_DEMAND,
    streams.stream_order_audit: streams_sql.ORDER_QUALITY,
    streams.stream_series_lags: streams_sql.NEXT_WEEK_LAGS,
    streams.stream_forecast_error: streams_sql.FORECAST_ERRORS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("data", ["given_data", "awkward_data", "empty_data"])
def test_query_matches_reference_sql(spark, request, data, query):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))
