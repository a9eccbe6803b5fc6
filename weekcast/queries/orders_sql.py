"""DuckDB SQL for the order line queries."""

from weekcast.queries.inputs_sql import CLIPPED_MAX, CLIPPED_MIN, build_statement

_RAW_COLUMNS = "product_code, warehouse, product_category, order_date, order_demand"
_DAILY_KEYS = "product_code, warehouse, product_category, order_day"

CLEAN_ORDER_LINES = build_statement(
    f"""
    SELECT {_RAW_COLUMNS}, order_day, quantity,
        CASE WHEN regexp_full_match(digits, '[0-9]{{1,9}}') THEN digits::INT END AS product_number, status
    FROM (SELECT *, trim(split_part(product_code, '_', 2), ' ') AS digits FROM typed_lines)"""
)

DAILY_DEMAND = build_statement(f"""
    SELECT {_DAILY_KEYS}, quantity, n_lines, year(order_day)::INT AS cal_year, month(order_day)::INT AS cal_month,
        (isodow(order_day) - 1)::INT AS weekday_no, isoyear(order_day)::INT AS iso_year,
        week(order_day)::INT AS iso_week
    FROM daily_rows""")

ORDER_AUDIT_REPORT = build_statement(f"""
    SELECT count(*) AS n_lines,
        count(*) FILTER (status = 'missing_key') AS n_missing_key,
        count(*) - count(order_day) AS n_no_date,
        count(*) - count(quantity) AS n_bad_quantity,
        count(*) FILTER (contains(order_demand, '(')) AS n_parenthesised,
        count(*) - count(DISTINCT ({_DAILY_KEYS})) AS n_duplicates,
        (SELECT count(*) FROM valid_lines) AS n_valid,
        (SELECT count(*) FROM daily_rows) AS n_daily_rows,
        (SELECT count(DISTINCT product_code) FROM valid_lines) AS n_products,
        (SELECT count(DISTINCT warehouse) FROM valid_lines) AS n_warehouses,
        (SELECT count(DISTINCT product_category) FROM valid_lines) AS n_categories,
        (SELECT min(order_day) FROM valid_lines) AS first_day,
        (SELECT max(order_day) FROM valid_lines) AS last_day,
        (SELECT sum(quantity)::BIGINT FROM valid_lines) AS total_quantity
    FROM typed_lines""")

AUDIT_NULL_DATES = build_statement(f"""
    SELECT {_RAW_COLUMNS}, CASE WHEN trim(coalesce(order_date, ''), ' ') = '' THEN 'missing' ELSE 'unreadable' END AS reason
    FROM typed_lines WHERE order_day IS NULL""")

AUDIT_PARENTHESISED = build_statement(
    f"SELECT {_RAW_COLUMNS}, quantity FROM typed_lines WHERE contains(order_demand, '(')"
)

AUDIT_DUPLICATES = build_statement(f"""
    SELECT {_DAILY_KEYS}, row_number() OVER (PARTITION BY {_DAILY_KEYS} ORDER BY order_demand NULLS FIRST) AS copy_no, order_demand
    FROM typed_lines QUALIFY copy_no > 1""")

COUNT_BY_WEEKDAY = build_statement(
    """
    SELECT (isodow(order_day) - 1)::INT AS weekday_no, count(*) AS n_rows FROM daily_rows GROUP BY ALL"""
)

COUNT_BY_CALENDAR = build_statement("""
    SELECT year(order_day)::INT AS cal_year, month(order_day)::INT AS cal_month, week(order_day)::INT AS iso_week,
        count(*) AS n_rows
    FROM daily_rows GROUP BY ALL""")

SERIES_COVERAGE = build_statement("""
    SELECT product_code, min(order_day) AS first_day, max(order_day) AS last_day,
        count(DISTINCT week_end)::INT AS active_weeks, ((max(week_end) - min(week_end)) // 7 + 1)::INT AS span_weeks,
        greatest(max(step) // 7 - 1, 0)::INT AS longest_gap_weeks
    FROM (SELECT *, week_end - lag(week_end) OVER (PARTITION BY product_code ORDER BY week_end) AS step
        FROM valid_lines)
    GROUP BY ALL""")

SELECT_SERIES = build_statement(
    f"""
    SELECT {_DAILY_KEYS}, quantity FROM daily_rows
    WHERE product_code IN (SELECT product_code FROM daily_rows GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 3)"""
)

PREVIEW_DAILY_DEMAND = build_statement(f"""
    SELECT (row_number() OVER (ORDER BY {_DAILY_KEYS}))::INT AS row_no, {_DAILY_KEYS}, quantity
    FROM daily_rows QUALIFY row_no <= 5""")

PERIOD_STATS = build_statement(
    f"""
    SELECT product_code, period_kind, period_year::INT AS period_year, period_no::INT AS period_no, count(*) AS n_rows,
        median(quantity::DOUBLE) AS median_demand, {CLIPPED_MIN} AS min_demand, {CLIPPED_MAX} AS max_demand
    FROM in_periods GROUP BY ALL""",
    in_periods="""
        SELECT *, 'weekofyear' AS period_kind, isoyear(order_day) AS period_year, week(order_day) AS period_no
        FROM daily_rows
        UNION ALL SELECT *, 'month', year(order_day), month(order_day) FROM daily_rows""",
)

CATEGORY_WEEK_STATS = build_statement(f"""
    SELECT product_category, week_end, count(*) AS n_rows, avg(quantity) AS mean_demand,
        median(quantity::DOUBLE) AS median_demand, stddev_samp(quantity) AS std_demand,
        min(quantity) AS min_demand, max(quantity) AS max_demand,
        {CLIPPED_MIN} AS clipped_min, {CLIPPED_MAX} AS clipped_max
    FROM daily_rows GROUP BY ALL""")

_YEAR = "([1-9][0-9]{3})"
_NUMBER = "([0-9][0-9]?)"
_TIME_PATTERN = "(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_DATE_FORMATS = [
    *((f"{_YEAR}{sep}{_NUMBER}{sep}{_NUMBER}", r"\1-\2-\3") for sep in "/-"),
    (f"{_YEAR}([0-9][0-9])([0-9][0-9])", r"\1-\2-\3"),
    *(
        (f"{_NUMBER}[{sep}]{_NUMBER}[{sep}]{_YEAR}", replacement)
        for replacement in (r"\3-\1-\2", r"\3-\2-\1")
        for sep in "/.-"
    ),
]
_FALLBACK_DATE_CASES = ", ".join(
    f"""CASE WHEN regexp_full_match(spelt, '{pattern}{_TIME_PATTERN}')
        THEN try_cast(regexp_replace(spelt, '^{pattern}.*', '{replacement}') AS DATE) END"""
    for pattern, replacement in _DATE_FORMATS
)

RECOVERED_DAILY_DEMAND = build_statement(
    """
    SELECT product_code, warehouse, product_category, order_day, n_recovered, recovered_quantity,
        recovered_quantity + coalesce(quantity, 0) AS quantity
    FROM reread LEFT JOIN daily_rows USING (product_code, warehouse, product_category, order_day)
    WHERE order_day IS NOT NULL""",
    reread=f"""
        SELECT product_code, warehouse, product_category, coalesce({_FALLBACK_DATE_CASES}) AS order_day,
            count(*) AS n_recovered, sum(quantity)::BIGINT AS recovered_quantity
        FROM (SELECT * EXCLUDE (order_day), trim(order_date, ' ') AS spelt FROM typed_lines)
        WHERE status = 'bad_date' AND quantity IS NOT NULL GROUP BY ALL""",
)

PRODUCTS_WITHOUT_FORECAST = build_statement(
    """
    SELECT product_code,
        CASE WHEN product_code NOT IN (SELECT product_code FROM valid_lines) THEN 'no_valid_line'
            WHEN weeks IS NULL THEN 'before_2012' ELSE 'short_history' END AS reason,
        coalesce(weeks, 0)::INT AS n_weeks, coalesce(recent, 0)::BIGINT AS recent_quantity,
        coalesce(recent, 0) / (SELECT nullif(sum(recent), 0) FROM per_product) AS recent_share
    FROM (SELECT product_code FROM order_lines WHERE product_code <> '' EXCEPT SELECT product_code FROM panel_rows)
        LEFT JOIN per_product USING (product_code)""",
    per_product="""
        SELECT product_code, sum(weeks) AS weeks, sum(recent) AS recent
        FROM (
            SELECT product_code, max(age) // 7 + 1 AS weeks, sum(order_demand) FILTER (age <= 365) AS recent
            FROM (SELECT *, max(week_end) OVER () - week_end AS age FROM weekly_rows)
            GROUP BY product_code, product_category
        ) GROUP BY product_code""",
)
