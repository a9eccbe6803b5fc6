"""Reference DuckDB SQL for the queries on archived forecasts and warehouse shares."""

from weekcast.queries.inputs_sql import error_metrics_sql, msle_sql, build_statement

_SERIES_WEEK = "product_code, product_category, week_end"
_OBSERVED_FILTER = "week_end <= (SELECT max(week_end) FROM valid_lines)"
_HORIZON = "((week_end - origin_week) // 7)::INT AS horizon"
_SIZE_BAND = "floor(2 * log10(1 + greatest(y_pred, 0))) AS size_band"

_WEEK_SHARES = """
    SELECT *, quantity / nullif(sum(quantity) OVER (PARTITION BY product_code, iso_week), 0) AS weight
    FROM (
        SELECT product_code, week(order_day)::INT AS iso_week, warehouse, sum(quantity)::BIGINT AS quantity
        FROM valid_lines WHERE year(order_day) = 2016 GROUP BY ALL
    )"""

# CTEs that allocate the "total" column of a CTE named "totals" across warehouses.
_ALLOCATION = {
    "week_shares": _WEEK_SHARES,
    "year_shares": """
        SELECT product_code, warehouse,
            sum(quantity) / nullif(sum(sum(quantity)) OVER (PARTITION BY product_code), 0) AS weight
        FROM week_shares GROUP BY product_code, warehouse""",
    "allocated": """
        SELECT t.product_code, week_end, coalesce(w.warehouse, y.warehouse) AS warehouse,
            CASE WHEN w.weight IS NOT NULL THEN 'week' WHEN y.weight IS NOT NULL THEN 'year' ELSE 'none' END AS basis,
            coalesce(w.weight, y.weight, 1) AS weight, total * coalesce(w.weight, y.weight, 1) AS y_pred
        FROM totals t
            LEFT JOIN week_shares w
                ON w.product_code = t.product_code AND iso_week = week(week_end) AND w.weight IS NOT NULL
            LEFT JOIN year_shares y
                ON y.product_code = t.product_code AND w.weight IS NULL AND y.weight IS NOT NULL""",
}

FORECAST_ACCURACY = build_statement(
    f"""
    SELECT *, sqrt(msle) AS rmsle FROM (
        SELECT model_family, {_HORIZON},
            count(y_pred) AS n_scored, count(*) - count(y_pred) AS n_missing,
            {msle_sql("y_true", "y_pred")} FILTER (y_pred IS NOT NULL) AS msle,
            avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias
        FROM compared GROUP BY ALL)""",
    compared=f"""
        SELECT *, CASE WHEN y_pred IS NOT NULL THEN greatest(y_pred, 0) - greatest(y_true, 0) END AS miss
        FROM (SELECT DISTINCT * FROM forecast_archive) LEFT JOIN actual_rows USING ({_SERIES_WEEK})
        WHERE {_OBSERVED_FILTER}""",
)

WORST_FORECAST_SERIES = build_statement(
    """
    SELECT product_category,
        (row_number() OVER (PARTITION BY product_category ORDER BY msle DESC, product_code))::INT AS place,
        product_code, n_weeks, msle
    FROM errors QUALIFY place <= 10""",
    errors=f"""
        SELECT product_code, product_category, count(*) AS n_weeks, round({msle_sql("y_true", "y_pred")}, 9) AS msle
        FROM standing_rows LEFT JOIN actual_rows USING ({_SERIES_WEEK}) WHERE {_OBSERVED_FILTER} GROUP BY ALL""",
)

ACCURACY_BY_PATTERN = build_statement(f"""
    SELECT coalesce(p.pattern, 'no_demand') AS pattern, count(*) AS n_scored, {error_metrics_sql("y_true", "y_pred")}
    FROM standing_rows
        LEFT JOIN actual_rows USING ({_SERIES_WEEK})
        LEFT JOIN named_patterns p USING (product_code, product_category)
    WHERE {_OBSERVED_FILTER} GROUP BY 1""")

FORECAST_RANGES = build_statement(
    f"""
    SELECT {_SERIES_WEEK}, horizon, y_pred,
        CASE WHEN low IS NOT NULL THEN greatest((1 + y_pred) * exp(low) - 1, 0) END AS y_low,
        CASE WHEN high IS NOT NULL THEN greatest((1 + y_pred) * exp(high) - 1, 0) END AS y_high
    FROM (SELECT *, {_HORIZON}, {_SIZE_BAND} FROM standing_rows)
        LEFT JOIN spreads USING (horizon, size_band, origin_week)""",
    surprises=f"""
        SELECT {_HORIZON}, {_SIZE_BAND}, week_end,
            round(ln(1 + greatest(y_true, 0)) - ln(1 + greatest(y_pred, 0)), 3) AS surprise
        FROM (SELECT DISTINCT * FROM forecast_archive) LEFT JOIN actual_rows USING ({_SERIES_WEEK})
        WHERE y_pred IS NOT NULL AND {_OBSERVED_FILTER}""",
    spreads="""
        SELECT horizon, size_band, origin_week,
            quantile_cont(surprise, 0.1) AS low, quantile_cont(surprise, 0.9) AS high
        FROM (
            SELECT horizon, size_band, origin_week, unnest(list(surprise) || [-1000, 1000]) AS surprise
            FROM surprises JOIN (SELECT DISTINCT origin_week FROM forecast_archive) ON week_end <= origin_week
            GROUP BY horizon, size_band, origin_week HAVING count(*) >= 10
        ) GROUP BY ALL""",
)

STANDING_FORECASTS = build_statement("SELECT * FROM standing_rows")

HISTORY_WITH_FORECAST = build_statement("""
    SELECT product_code, week_end, 'actual' AS kind, sum(order_demand)::DOUBLE AS demand FROM panel_rows GROUP BY ALL
    UNION ALL SELECT product_code, week_end, 'forecast', sum(y_pred) FROM standing_rows
    WHERE week_end > ALL (SELECT DISTINCT week_end FROM panel_rows) GROUP BY ALL""")

WAREHOUSE_WEIGHTS = build_statement(_WEEK_SHARES)

DISAGGREGATED_FORECAST = build_statement(
    "SELECT * FROM allocated",
    totals="SELECT product_code, week_end, sum(y_pred) AS total FROM standing_rows GROUP BY ALL",
    **_ALLOCATION,
)

ALLOCATION_BACKTEST = build_statement(
    """
    SELECT warehouse, sum(coalesce(actual, 0))::BIGINT AS actual_quantity,
        sum(coalesce(y_pred, 0)) AS allocated_quantity,
        sum(abs(coalesce(y_pred, 0) - coalesce(actual, 0))) AS abs_error
    FROM allocated FULL JOIN later USING (product_code, week_end, warehouse) GROUP BY ALL""",
    later="""
        SELECT product_code, week_end, warehouse, sum(quantity) AS actual
        FROM valid_lines WHERE year(order_day) >= 2017 GROUP BY ALL""",
    totals="SELECT product_code, week_end, sum(actual) AS total FROM later GROUP BY ALL",
    **_ALLOCATION,
)
