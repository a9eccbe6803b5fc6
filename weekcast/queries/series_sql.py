"""DuckDB SQL for the weekly series queries."""

from weekcast.queries.inputs_sql import (
    SERIES_WINDOW,
    error_metrics_sql,
    msle_sql,
    build_statement,
    week_end_sql,
)

WEEKLY_DEMAND = build_statement("SELECT * FROM weekly_rows")

WEEKLY_DEMAND_LEGACY = build_statement(
    """
    SELECT product_code, product_category, legacy_week, sum(quantity)::BIGINT AS order_demand,
        count(*) FILTER (legacy_week <> week_end) AS n_misplaced
    FROM labelled GROUP BY ALL""",
    labelled="""
        SELECT *, make_date(year(order_day), 1, 1) AS new_year,
            new_year + ((8 - isodow(new_year)) % 7 + 7 * week(order_day) - 1)::INT AS legacy_week
        FROM valid_lines WHERE year(order_day) >= 2012""",
)

WEEKLY_PANEL = build_statement("SELECT * FROM panel_rows")

FUTURE_HORIZON = build_statement("""
    SELECT product_code, product_category, week_end + 7 * horizon AS week_end, horizon,
        CASE WHEN horizon = 0 THEN order_demand END AS order_demand
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS horizon FROM panel_rows
        WHERE week_end = (SELECT max(week_end) FROM panel_rows))""")

NAIVE_BASELINE = build_statement(
    f"""
    SELECT *, sqrt(msle) AS rmsle FROM (
        SELECT 'all' AS scope, count(*) AS n_rows, {msle_sql("order_demand", "previous")} AS msle FROM predicted
        UNION ALL SELECT 'holdout', count(*), {msle_sql("order_demand", "previous")} FROM predicted WHERE age <= 365)""",
    predicted=f"""
        SELECT *, lag(order_demand, 1, 0) OVER ({SERIES_WINDOW}) AS previous, max(week_end) OVER () - week_end AS age
        FROM panel_rows""",
)

_RULES = {
    "zero": "0",
    "last_week": "sum(demand) FILTER (weeks_back = 1)",
    "last_year": "sum(demand) FILTER (weeks_back = 52)",
    "trailing_mean": "CASE WHEN max(weeks_back) >= 7 THEN avg(demand) FILTER (weeks_back BETWEEN 1 AND 7) END",
    "ewma": "sum(demand * weight) / sum(weight)",
}

RULE_ERRORS = build_statement(
    " UNION ALL ".join(
        f"SELECT '{rule}' AS rule, count(*) AS n_rows, {error_metrics_sql('actual', rule)} FROM predicted"
        for rule in _RULES
    ),
    looking_back="""
        SELECT product_code, product_category, p.week_end, p.order_demand AS actual, earlier.order_demand AS demand,
            (p.week_end - earlier.week_end) // 7 AS weeks_back, pow(0.75, nullif(weeks_back, 0)) AS weight
        FROM panel_rows p JOIN panel_rows earlier USING (product_code, product_category)
        WHERE p.week_end >= (SELECT max(week_end) - 365 FROM panel_rows) AND earlier.week_end <= p.week_end""",
    predicted=f"""
        SELECT actual, {", ".join(f"{expr} AS {rule}" for rule, expr in _RULES.items())}
        FROM looking_back GROUP BY product_code, product_category, week_end, actual""",
)

DEMAND_PATTERNS = build_statement("SELECT * FROM named_patterns")

SHIPMENTS_NAIVE_BASELINE = build_statement(
    f"""
    SELECT count(DISTINCT product) AS n_products, count(*) AS n_rows, {msle_sql("demand", "previous")} AS msle
    FROM (SELECT *, lag(demand, 1, 0) OVER (PARTITION BY product ORDER BY week_end) AS previous FROM filled)""",
    shipped=f"""
        SELECT l_partkey AS product, {week_end_sql("l_shipdate::DATE")} AS week_end, sum(trunc(l_quantity)::BIGINT) AS total
        FROM lineitem JOIN part ON l_partkey = p_partkey
        WHERE p_type <> '' AND year(l_shipdate) >= 1996 AND try_cast(trunc(l_quantity) AS BIGINT) IS NOT NULL
        GROUP BY ALL""",
    filled="""
        SELECT product, week_end, coalesce(total, 0) AS demand
        FROM (
            SELECT product,
                unnest(generate_series(min(week_end), (SELECT max(week_end) FROM shipped), INTERVAL 7 DAY))::DATE
                    AS week_end
            FROM shipped GROUP BY product
        ) LEFT JOIN shipped USING (product, week_end)
        QUALIFY count(*) OVER (PARTITION BY product) > 156""",
)


def _build_aggregation_error_sql(entity: str, keys: str, grain: str) -> str:
    totals_sql = f"""
        SELECT {keys}, date_trunc('{grain}', order_day)::DATE AS period, sum(quantity) AS total
        FROM valid_lines WHERE year(order_day) >= 2012 GROUP BY ALL"""
    return f"""
        SELECT '{entity}' AS entity, '{grain}' AS grain, count(*) AS n_rows, avg((demand = 0)::INT) AS zero_share,
            {msle_sql("demand", "previous")} AS msle
        FROM (
            WITH totals AS ({totals_sql})
            SELECT coalesce(total, 0) AS demand,
                coalesce(lag(total) OVER (PARTITION BY {keys} ORDER BY period), 0) AS previous
            FROM (
                SELECT {keys},
                    unnest(generate_series(min(period), (SELECT max(period) FROM totals), INTERVAL 1 {grain}))::DATE
                        AS period
                FROM totals GROUP BY {keys}
            ) LEFT JOIN totals USING ({keys}, period)
        )"""


_ENTITY_KEYS = {
    "product_warehouse": "product_code, warehouse",
    "product": "product_code",
    "category": "product_category",
}

AGGREGATION_LEVEL_ERRORS = build_statement(
    " UNION ALL ".join(
        _build_aggregation_error_sql(entity, keys, grain)
        for entity, keys in _ENTITY_KEYS.items()
        for grain in ("day", "week", "month")
    )
)
