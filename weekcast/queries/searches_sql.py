"""DuckDB SQL for the hyperparameter search reports."""

from weekcast.queries.inputs_sql import build_statement

_BEST_CANDIDATES = """
    SELECT search_id, model_family, candidate_no, first(params ORDER BY fold_no) AS params,
        list(abs(test_score) ORDER BY fold_no) AS fold_errors,
        round(avg(abs(test_score)), 9) AS mean_error, round(avg(fit_seconds), 3) AS mean_fit_seconds
    FROM (SELECT DISTINCT *, count(DISTINCT fold_no) OVER (PARTITION BY search_id) AS n_folds FROM search_trials)
    GROUP BY search_id, model_family, candidate_no HAVING count(test_score) = max(n_folds)
    QUALIFY row_number() OVER (PARTITION BY search_id, model_family ORDER BY mean_error, candidate_no) = 1"""

VALIDATION_REPORT = build_statement(_BEST_CANDIDATES)

MODEL_LEADERBOARD = build_statement(
    """
    SELECT search_id, model_family, place, mean_error, mean_fit_seconds, coalesce(place = 1, false) AS is_winner
    FROM (SELECT DISTINCT search_id, model_family FROM search_trials)
        LEFT JOIN placed USING (search_id, model_family)""",
    placed=f"""
        SELECT *, (row_number() OVER (PARTITION BY search_id ORDER BY mean_error, model_family))::INT AS place
        FROM ({_BEST_CANDIDATES})""",
)
