"""Shared DuckDB CTEs used to build the reference SQL for each query.

They use explicit, unoptimised row-level logic so that they validate the Spark jobs independently.
"""

import re


def parse_day_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a date."""
    pattern = "[1-9][0-9]{3}(/[0-9]{1,2}/|-[0-9]{1,2}-)[0-9]{1,2}"
    trimmed = f"trim({expr}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast(replace({trimmed}, '/', '-') AS DATE) END"


def parse_quantity_sql(expr: str) -> str:
    """Return SQL that parses a string expression as an integer quantity, ignoring parentheses."""
    cleaned = f"trim(regexp_replace({expr}, '[()]', '', 'g'), ' ')"
    return f"CASE WHEN regexp_full_match({cleaned}, '[+-]?[0-9]+') THEN try_cast({cleaned} AS BIGINT) END"


def week_end_sql(date_expr: str) -> str:
    """Return SQL for the Sunday on or after a date."""
    return f"({date_expr} + (7 - isodow({date_expr}))::INT)"


def msle_sql(actual: str, predicted: str) -> str:
    """Return SQL for the mean squared log error of non-null values."""
    return f"avg(pow(ln(1 + greatest({actual}, 0)::DOUBLE) - ln(1 + greatest({predicted}, 0)::DOUBLE), 2))"


def error_metrics_sql(actual: str, predicted: str) -> str:
    """Return SQL for MSLE, RMSLE, MAE, RMSE and bias. Negative and null values are treated as 0."""
    msle = msle_sql(actual, predicted)
    error = f"(greatest({predicted}, 0)::DOUBLE - greatest({actual}, 0))"
    return f"""{msle} AS msle, sqrt({msle}) AS rmsle,
        avg(abs({error})) AS mae, sqrt(avg(pow({error}, 2))) AS rmse, avg({error}) AS bias"""


def _cell_text_sql(position: int) -> str:
    expr = rf"regexp_replace(cells[{position}], '<[^>]*>|\n', '', 'g')"
    for entity, code_point in (
        ("&lt;", 60),
        ("&gt;", 62),
        ("&#39;", 39),
        ("&nbsp;", 160),
        ("&amp;", 38),
    ):
        expr = f"replace({expr}, '{entity}', chr({code_point}))"
    return expr


def _csv_fields_sql(line: str) -> str:
    return f"""list_transform(regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def _csv_field_sql(name: str) -> str:
    return f"CASE WHEN well_formed THEN nullif(fields[list_position(header, '{name}')], '') END"


def _weekly_demand_sql(lines_table: str) -> str:
    return f"""
        SELECT product_code, product_category, week_end, sum(quantity)::BIGINT AS order_demand, count(*) AS n_lines
        FROM {lines_table} WHERE year(order_day) >= 2012 GROUP BY ALL"""


def _panel_of(weekly_table: str) -> str:
    return f"""
        SELECT product_code, product_category, week_end,
            coalesce(w.order_demand, 0) AS order_demand, w.order_demand IS NULL AS is_filled
        FROM (
            SELECT product_code, product_category,
                unnest(generate_series(min(week_end), (SELECT max(week_end) FROM {weekly_table}), INTERVAL 7 DAY))::DATE
                    AS week_end
            FROM {weekly_table} GROUP BY product_code, product_category
        ) LEFT JOIN {weekly_table} w USING (product_code, product_category, week_end)
        QUALIFY count(*) OVER (PARTITION BY product_code) > 156"""


SERIES_WINDOW = "PARTITION BY product_code, product_category ORDER BY week_end"

CLIPPED_MIN = "greatest(min(quantity), avg(quantity) - 2 * stddev_samp(quantity))"
CLIPPED_MAX = "least(max(quantity), avg(quantity) + 2 * stddev_samp(quantity))"

_STATUS_CASES = """
    WHEN coalesce(product_code, '') = '' OR coalesce(warehouse, '') = '' OR coalesce(product_category, '') = ''
        THEN 'missing_key'
    WHEN order_day IS NULL THEN 'bad_date' WHEN quantity IS NULL THEN 'bad_quantity' ELSE 'valid'"""

# Listed in dependency order: each CTE may reference the ones before it.
SUBQUERIES = {
    "typed_lines": f"""
        SELECT *, CASE {_STATUS_CASES} END AS status
        FROM (
            SELECT *, {parse_day_sql("order_date")} AS order_day, {parse_quantity_sql("order_demand")} AS quantity FROM order_lines
        )""",
    "valid_lines": f"""
        SELECT product_code, warehouse, product_category, order_day, quantity, {week_end_sql("order_day")} AS week_end
        FROM typed_lines WHERE status = 'valid'""",
    "daily_rows": """
        SELECT product_code, warehouse, product_category, order_day, week_end,
            sum(quantity)::BIGINT AS quantity, count(*) AS n_lines
        FROM valid_lines GROUP BY ALL""",
    "weekly_rows": _weekly_demand_sql("valid_lines"),
    "panel_rows": _panel_of("weekly_rows"),
    "pattern_rows": """
        SELECT product_code, product_category,
            ((SELECT max(week_end) FROM weekly_rows) - min(week_end)) // 7 + 1 AS n_weeks,
            count(size) AS n_demand_weeks, round(var_pop(size) / pow(avg(size), 2), 9) AS size_variation
        FROM (SELECT *, CASE WHEN order_demand > 0 THEN order_demand END AS size FROM weekly_rows)
        GROUP BY product_code, product_category""",
    "named_patterns": """
        SELECT *, n_weeks / nullif(n_demand_weeks, 0) AS mean_interval,
            CASE WHEN n_demand_weeks = 0 THEN 'no_demand'
                WHEN mean_interval < 1.32 THEN if(size_variation < 0.49, 'smooth', 'erratic')
                ELSE if(size_variation < 0.49, 'intermittent', 'lumpy') END AS pattern
        FROM pattern_rows""",
    "product_week_stats": f"""
        SELECT product_code, week_end, median(quantity::DOUBLE) AS middle, {CLIPPED_MIN} AS low, {CLIPPED_MAX} AS high
        FROM daily_rows GROUP BY ALL""",
    "flagged_files": """
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1 AS is_current
        FROM order_files""",
    "file_lines": rf"""
        SELECT file_id, received_at, is_current, {_csv_fields_sql("lines[1]")} AS header, unnest(lines[2:]) AS line
        FROM (SELECT *, regexp_split_to_array(ltrim(csv_text, chr(65279)), '\r?\n') AS lines FROM flagged_files)""",
    "file_records": f"""
        SELECT *, CASE WHEN NOT well_formed THEN 'malformed' {_STATUS_CASES} END AS status
        FROM (
            SELECT file_id, received_at, is_current, well_formed,
                {_csv_field_sql("Product_Code")} AS product_code,
                {_csv_field_sql("Warehouse")} AS warehouse,
                {_csv_field_sql("Product_Category")} AS product_category,
                {parse_day_sql(_csv_field_sql("Date"))} AS order_day,
                {parse_quantity_sql(_csv_field_sql("Order_Demand"))} AS quantity
            FROM (
                SELECT *, len(fields) = len(header) AND list_has_all(
                    header, ['Product_Code', 'Warehouse', 'Product_Category', 'Date', 'Order_Demand']) AS well_formed
                FROM (SELECT *, {_csv_fields_sql("line")} AS fields FROM file_lines WHERE line <> '')
            )
        )""",
    "delivered_lines": f"""
        SELECT *, {week_end_sql("order_day")} AS week_end FROM file_records WHERE is_current AND status = 'valid'""",
    "all_lines": "FROM valid_lines UNION ALL BY NAME FROM delivered_lines",
    "new_weekly_rows": _weekly_demand_sql("all_lines"),
    "new_panel_rows": _panel_of("new_weekly_rows"),
    "holiday_markup": r"""
        SELECT country, page_year, unnest(regexp_extract_all(
            regexp_extract(html, '(?s)<table[^>]* class="([^"]* )?table( [^"]*)?".*?</table>'),
            '(?s)<tr\b.*?</tr>')) AS tr
        FROM (
            FROM holiday_pages WHERE http_status = 200
            QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY country, page_year)
        )""",
    "holiday_rows": rf"""
        SELECT country, page_year, epoch_ms(millis)::DATE AS holiday_date,
            {_cell_text_sql(2)} AS holiday_name, {_cell_text_sql(3)} AS holiday_type, {_cell_text_sql(4)} AS details,
            coalesce(regexp_matches(holiday_type, 'National holiday|Bank Holiday'), false) AS is_day_off
        FROM (
            SELECT *, try_cast(regexp_extract(tr, '^<tr[^>]* data-date="(-?[0-9]+)"', 1) AS BIGINT) AS millis,
                regexp_extract_all(tr, '(?s)<td\b.*?</td>') AS cells
            FROM holiday_markup
        ) WHERE millis IS NOT NULL""",
    "holiday_weeks": f"""
        SELECT country, {week_end_sql("holiday_date")} AS week_end, count(*) AS n_holidays
        FROM holiday_rows WHERE is_day_off GROUP BY ALL""",
    "home_holiday_weeks": "SELECT week_end, n_holidays FROM holiday_weeks WHERE country = 'norway'",
    "standing_rows": """
        SELECT product_code, product_category, week_end, issued_at, model_family, origin_week,
            greatest(y_pred, 0) AS y_pred
        FROM forecast_archive a WHERE a.y_pred IS NOT NULL AND week_end > origin_week
        QUALIFY row_number() OVER (
            PARTITION BY product_code, product_category, week_end ORDER BY issued_at DESC) = 1""",
    "actual_rows": """
        SELECT product_code, product_category, week_end, sum(quantity)::BIGINT AS y_true
        FROM valid_lines GROUP BY ALL""",
    "feature_rows": """
        SELECT *, max(week_end) OVER () - week_end AS age, age <= 365 AS is_test
        FROM (SELECT DISTINCT * FROM saved_features)""",
}


def build_statement(select: str, **extra_ctes: str) -> str:
    """Build a full statement by prefixing ``select`` with the shared and extra CTEs it transitively references."""
    ctes, search_text = [], select
    for name, subquery in reversed({**SUBQUERIES, **extra_ctes}.items()):
        if re.search(rf"\b{name}\b", search_text):
            ctes.insert(0, f"{name} AS ({subquery}\n)")
            search_text += f"\n{subquery}"
    return "WITH " + ",\n".join(ctes) + f"\n{select}" if ctes else select
