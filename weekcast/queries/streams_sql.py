"""DuckDB queries for the expected output of the streaming jobs once all input has been processed."""

from weekcast.queries.inputs_sql import build_statement

DELIVERY_LOG = build_statement("""
    SELECT file_id, file_name, count(status) AS n_records, count(*) FILTER (status = 'malformed') AS n_malformed,
        count(*) FILTER (status = 'valid') AS n_valid,
        coalesce(sum(quantity) FILTER (status = 'valid'), 0)::BIGINT AS valid_quantity, f.is_current
    FROM flagged_files f LEFT JOIN file_records USING (file_id) GROUP BY ALL""")

ORDER_QUALITY = build_statement("""
    SELECT coalesce(warehouse, '') AS warehouse, count(*) AS n_lines, count(*) - count(order_day) AS n_no_date,
        count(*) - count(quantity) AS n_bad_quantity, count(*) FILTER (contains(order_demand, '(')) AS n_parenthesised,
        count(*) FILTER (status = 'valid') AS n_valid,
        n_valid - count(DISTINCT (product_code, product_category, order_day)) FILTER (status = 'valid') AS n_duplicates
    FROM typed_lines GROUP BY 1""")

NEXT_WEEK_LAGS = build_statement("""
    SELECT product_code, product_category, next_week,
        coalesce(sum(order_demand) FILTER (week_end = next_week - 364), 0)::DOUBLE AS y_lag_pre_year,
        coalesce(sum(order_demand) FILTER (week_end = next_week - 7), 0)::DOUBLE AS y_lag_pre_oneweek,
        coalesce(sum(order_demand) FILTER (week_end = next_week - 14), 0)::DOUBLE AS y_lag_pre_twoweek,
        CASE WHEN min(week_end) <= next_week - 49
            THEN coalesce(sum(order_demand) FILTER (week_end >= next_week - 49), 0) / 7 END AS sma_trailing
    FROM (SELECT *, max(week_end) OVER () + 7 AS next_week FROM weekly_rows)
    GROUP BY product_code, product_category, next_week""")

FORECAST_ERRORS = build_statement(
    """
    SELECT product_code, product_category, week_end, y_true, y_pred,
        ln(1 + y_pred) - ln(1 + greatest(y_true, 0)) AS log_error
    FROM standing_rows JOIN actual_rows USING (product_code, product_category, week_end)"""
)
