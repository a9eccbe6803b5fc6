"""Reference DuckDB SQL for the queries on delivered order files."""

from weekcast.queries.inputs_sql import build_statement

CURRENT_RECORDS = build_statement("""
    SELECT file_id, product_code, warehouse, product_category, order_day, quantity, status
    FROM file_records WHERE is_current""")

LATE_ORDER_REPORT = build_statement(
    """
    SELECT warehouse, week_end, count(*) AS n_lines, sum(d.quantity)::BIGINT AS quantity,
        count(*) FILTER (delay > 7) AS n_late, coalesce(sum(d.quantity) FILTER (delay > 7), 0)::BIGINT AS late_quantity,
        max(delay)::INT AS max_delay_days
    FROM (SELECT *, received_at::DATE - week_end AS delay FROM delivered_lines) d GROUP BY ALL"""
)

DAILY_DEMAND_WITH_DELIVERIES = build_statement("""
    SELECT product_code, warehouse, product_category, order_day, sum(quantity)::BIGINT AS quantity, count(*) AS n_lines
    FROM all_lines GROUP BY ALL""")

WEEKLY_PANEL_CHANGES = build_statement("""
    SELECT product_code, product_category, week_end,
        CASE WHEN o.order_demand IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
        o.order_demand AS old_demand, n.order_demand AS new_demand
    FROM new_panel_rows n LEFT JOIN panel_rows o USING (product_code, product_category, week_end)
    WHERE o.order_demand IS DISTINCT FROM n.order_demand""")
