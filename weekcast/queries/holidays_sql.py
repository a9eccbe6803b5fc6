"""DuckDB SQL for the holiday queries. Supports only well-formed, double-quoted HTML and the most common entities."""

from weekcast.queries.inputs_sql import build_statement

EXTRACTED_HOLIDAYS = build_statement("SELECT * FROM holiday_rows")

MISSING_HOLIDAY_PAGES = build_statement("""
    SELECT country, page_year, count(*) AS n_attempts, last(http_status ORDER BY fetch_id) AS last_status
    FROM holiday_pages GROUP BY ALL HAVING count(*) FILTER (http_status = 200) = 0""")

HOLIDAYS_PER_WEEK = build_statement("SELECT * FROM holiday_weeks")

HOLIDAY_WEEK_DEMAND = build_statement(
    """
    SELECT m.*, m.mean_demand / nullif(ordinary.mean_demand, 0) AS demand_ratio
    FROM means m
        LEFT JOIN means ordinary ON ordinary.product_category = m.product_category AND ordinary.n_holidays = 0""",
    means="""
        SELECT product_category, coalesce(n_holidays, 0) AS n_holidays, count(*) AS n_rows,
            avg(order_demand) AS mean_demand
        FROM panel_rows LEFT JOIN home_holiday_weeks USING (week_end) GROUP BY ALL""",
)
