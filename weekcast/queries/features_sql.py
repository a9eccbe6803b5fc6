"""Reference DuckDB SQL for the feature queries."""

from weekcast.queries.inputs_sql import SERIES_WINDOW, build_statement

_CYCLE_POSITIONS = {
    "year": "(year(week_end) % 10)",
    "weekofyear": "week(week_end)",
    "month": "month(week_end)",
}


def _cyclic_feature_sql(trig_function: str, cycle: str) -> str:
    position = _CYCLE_POSITIONS[cycle]
    return f"round({trig_function}(2 * pi() * {position} / (SELECT nullif(max({position}), 0) FROM panel_rows)), 12) + 0.0"


def _seven_row_mean_sql(
    frame_start: str, frame_end: str, order: str = SERIES_WINDOW
) -> str:
    window = f"({order} ROWS BETWEEN {frame_start} AND {frame_end})"
    return f"CASE WHEN count(order_demand) OVER {window} = 7 THEN avg(order_demand) OVER {window} END"


_TRAILING_MEAN = _seven_row_mean_sql("7 PRECEDING", "1 PRECEDING")

DEMAND_LAGS = build_statement(f"""
    SELECT product_code, product_category, week_end, order_demand,
        (lag(order_demand, 52) OVER w)::DOUBLE AS y_lag_pre_year,
        (lag(order_demand, 1) OVER w)::DOUBLE AS y_lag_pre_oneweek,
        (lag(order_demand, 2) OVER w)::DOUBLE AS y_lag_pre_twoweek
    FROM panel_rows WINDOW w AS ({SERIES_WINDOW})""")

SEASONAL_STAT_LAGS = build_statement(
    f"""
    SELECT product_code, product_category, week_end, lag(middle, 52) OVER w AS lag_median_pre_weekofyear,
        lag(low, 52) OVER w AS lag_min_pre_weekofyear, lag(high, 52) OVER w AS lag_max_pre_weekofyear
    FROM panel_rows LEFT JOIN product_week_stats USING (product_code, week_end) WINDOW w AS ({SERIES_WINDOW})"""
)

CYCLIC_FEATURES = build_statement(f"""
    SELECT week_end, {", ".join(f"{_cyclic_feature_sql(f, cycle)} AS {f}_{cycle}" for cycle in _CYCLE_POSITIONS for f in ("sin", "cos"))}
    FROM (SELECT DISTINCT week_end FROM panel_rows)""")

MOVING_AVERAGE = build_statement(f"""
    SELECT product_code, product_category, week_end, order_demand,
        {_seven_row_mean_sql("3 PRECEDING", "3 FOLLOWING")} AS sma_centred, {_TRAILING_MEAN} AS sma_trailing
    FROM panel_rows""")

DEMAND_EWMA = build_statement("""
    SELECT product_code, product_category, p.week_end,
        sum(earlier.order_demand * pow(0.75, (p.week_end - earlier.week_end) // 7))
            / sum(pow(0.75, (p.week_end - earlier.week_end) // 7)) AS ewma
    FROM panel_rows p JOIN panel_rows earlier USING (product_code, product_category)
    WHERE earlier.week_end <= p.week_end GROUP BY ALL""")

CATEGORY_TREND = build_statement(f"""
    SELECT product_category, week_end, count(mean) AS n_series, avg(mean) AS y_avg_sma
    FROM (SELECT *, {_TRAILING_MEAN} AS mean FROM panel_rows) GROUP BY ALL""")

_CATEGORY_WINDOW = "PARTITION BY product_category ORDER BY product_code, week_end"

CATEGORY_TREND_LEGACY = build_statement(f"""
    SELECT product_category, week_end, avg(mean) AS y_avg_sma
    FROM (SELECT *, {_seven_row_mean_sql("3 PRECEDING", "3 FOLLOWING", _CATEGORY_WINDOW)} AS mean FROM panel_rows)
    GROUP BY ALL""")

FEATURE_TABLE = build_statement(
    f"""
    SELECT product_code, product_category, week_end, is_future, coalesce(t.order_demand, 0) AS order_demand,
        coalesce(lag(t.order_demand, 52) OVER w, 0)::DOUBLE AS y_lag_pre_year,
        coalesce(lag(t.order_demand, 1) OVER w, 0)::DOUBLE AS y_lag_pre_oneweek,
        coalesce(lag(t.order_demand, 2) OVER w, 0)::DOUBLE AS y_lag_pre_twoweek,
        coalesce(lag(middle, 52) OVER w, 0) AS lag_median_pre_weekofyear,
        coalesce(lag(low, 52) OVER w, 0) AS lag_min_pre_weekofyear,
        coalesce(lag(high, 52) OVER w, 0) AS lag_max_pre_weekofyear,
        coalesce({_cyclic_feature_sql("sin", "year")}, 0) AS sin_year,
        coalesce({_cyclic_feature_sql("cos", "year")}, 0) AS cos_year,
        {_cyclic_feature_sql("sin", "weekofyear")} AS sin_weekofyear,
        {_cyclic_feature_sql("cos", "weekofyear")} AS cos_weekofyear,
        coalesce(avg(mean) OVER (PARTITION BY product_category, week_end), 0) AS y_avg_sma,
        coalesce(n_holidays, 0) AS n_holidays
    FROM (SELECT *, {_TRAILING_MEAN} AS mean FROM with_future) t
        LEFT JOIN product_week_stats USING (product_code, week_end)
        LEFT JOIN home_holiday_weeks USING (week_end)
    WINDOW w AS ({SERIES_WINDOW})""",
    with_future="""
        SELECT product_code, product_category, week_end, false AS is_future, order_demand FROM panel_rows
        UNION ALL SELECT product_code, product_category, max(week_end) + unnest([7, 14, 21, 28]), true, NULL
        FROM panel_rows GROUP BY product_code, product_category""",
)

SAVED_FEATURES = build_statement("SELECT * FROM saved_features")
