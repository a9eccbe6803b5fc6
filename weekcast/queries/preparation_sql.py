"""DuckDB SQL for the feature preparation queries."""

from itertools import combinations

from weekcast.columns import DEMAND, FEATURES
from weekcast.queries.inputs_sql import build_statement

HOLDOUT_SPLIT = build_statement("""
    SELECT product_code, product_category, week_end, order_demand,
        CASE WHEN age <= 365 THEN 'test' WHEN age <= 730 THEN 'validation' ELSE 'train' END AS split_name
    FROM feature_rows""")

ROLLING_ORIGIN_FOLDS = build_statement(
    """
    SELECT fold_no, valid_end - 28 AS train_end, valid_end - 27 AS valid_start, valid_end,
        count(*) FILTER (week_end <= valid_end - 28) AS n_train, count(*) FILTER (week_end > valid_end - 28) AS n_valid,
        coalesce(sum(order_demand) FILTER (week_end <= valid_end - 28), 0)::BIGINT AS train_demand,
        coalesce(sum(order_demand) FILTER (week_end > valid_end - 28), 0)::BIGINT AS valid_demand
    FROM folds LEFT JOIN feature_rows ON week_end <= valid_end GROUP BY fold_no, valid_end""",
    folds="""
        SELECT k::INT AS fold_no, (SELECT max(week_end) FROM saved_features) - 28 * k::INT AS valid_end
        FROM range(10) t(k)""",
)

MODEL_MATRIX = build_statement(
    f"""
    SELECT product_code, product_category, week_end, is_test, order_demand AS y_true,
        [{", ".join(FEATURES)}]::DOUBLE[]
            || list_transform(known[2:], lambda c: (c = product_category)::DOUBLE)
            || [CASE WHEN regexp_full_match(digits, '[0-9]{{1,9}}') THEN digits::DOUBLE ELSE 0 END] AS inputs
    FROM described""",
    described="""
        SELECT *, trim(split_part(product_code, '_', 2), ' ') AS digits,
            (SELECT coalesce(list_sort(list(DISTINCT product_category)), [])
                FROM feature_rows WHERE NOT is_test) AS known
        FROM feature_rows""",
)


def _standardise_sql(name: str) -> str:
    min_value, max_value, mean, std = (
        f"{agg}({name}) FILTER (NOT is_test) OVER ()"
        for agg in ("min", "max", "avg", "stddev_pop")
    )
    return f"CASE WHEN {min_value} < {max_value} THEN ({name} - {mean}) / {std} ELSE 0 END AS {name}"


STANDARDISED_FEATURES = build_statement(f"""
    SELECT product_code, product_category, week_end, is_test, {", ".join(map(_standardise_sql, FEATURES))}
    FROM feature_rows""")

FEATURE_CORRELATIONS = build_statement(" UNION ALL ".join(f"""
        SELECT '{a}' AS column_a, '{b}' AS column_b,
            CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
        FROM feature_rows""" for a, b in combinations(sorted((DEMAND, *FEATURES)), 2)))
