"""DuckDB reference queries for the jobs in ``searches``."""

from pitchcast.plans.shared_sql import (
    F1,
    HOLDOUT_COUNTS_CTE,
    LATEST_MODEL_VERSION,
    EVALUATION_METRICS,
    render_per_name,
    format_fixed_point,
)

_HYPERPARAMETER_COLUMNS = "n_estimators, max_depth, min_samples_split, learning_rate"

_CV_SCORES_CTES = f"""{HOLDOUT_COUNTS_CTE},
folds AS (
    SELECT trial_id, {render_per_name(f"max({F1}) FILTER (holdout = 'fold@') AS f1_fold@", "012")},
           (f1_fold0 + f1_fold1 + f1_fold2) / 3 AS mean_f1
    FROM counts GROUP BY trial_id
),
validated AS (FROM folds JOIN search_trials USING (trial_id) WHERE mean_f1 IS NOT NULL)"""

_FAMILY_RANK_WINDOW = "PARTITION BY search_id, family ORDER BY round(mean_f1, 9) DESC"

CV_RESULTS = f"""
WITH {_CV_SCORES_CTES}
SELECT trial_id, search_id, family, {_HYPERPARAMETER_COLUMNS}, f1_fold0, f1_fold1, f1_fold2, mean_f1,
       (rank() OVER ({_FAMILY_RANK_WINDOW}))::INT AS f1_rank,
       row_number() OVER ({_FAMILY_RANK_WINDOW}, trial_id) = 1 AS is_best
FROM validated
"""

FAMILY_LEADERBOARD = f"""
WITH {_CV_SCORES_CTES},
best AS (
    SELECT search_id, family, trial_id, {_HYPERPARAMETER_COLUMNS}, mean_f1 AS best_cv_f1, {EVALUATION_METRICS}
    FROM validated JOIN counts USING (trial_id) WHERE holdout = 'test'
    QUALIFY row_number() OVER ({_FAMILY_RANK_WINDOW}, trial_id) = 1
)
SELECT *, f1_score > 0 AND row_number() OVER by_test = 1 AS is_winner
FROM best WINDOW by_test AS (PARTITION BY search_id ORDER BY f1_score DESC, family DESC)
"""

PENDING_SEARCH_FITS = f"""
WITH grid AS (
    SELECT n::INT AS setting_no, if(n < 12, 'RandomForest', 'GradientBoosting') AS family,
           [100, 200][n % 2 + 1] AS n_estimators,
           if(n < 12, [8, 12, NULL][n // 4 + 1], [3, 5][n // 2 % 2 + 1]) AS max_depth,
           if(n < 12, [2, 5][n // 2 % 2 + 1], NULL) AS min_samples_split,
           if(n < 12, NULL, [0.05, 0.1][n // 4 - 2])::DOUBLE AS learning_rate
    FROM range(20) AS numbers(n)
),
wanted AS (
    SELECT *, unnest(['fold0', 'fold1', 'fold2']) AS holdout FROM (
        SELECT *, unnest((SELECT list(DISTINCT search_id) FROM search_trials)) AS search_id
        FROM grid
    )
),
begun AS (
    SELECT wanted.*, trial_id FROM wanted LEFT JOIN search_trials AS trials ON {render_per_name(
        "wanted.@ IS NOT DISTINCT FROM trials.@",
        ("search_id", "family", *_HYPERPARAMETER_COLUMNS.split(", ")),
        " AND ",
    )}
)
SELECT search_id, setting_no, holdout, family, {_HYPERPARAMETER_COLUMNS}, trial_id IS NOT NULL AS was_begun
FROM begun ANTI JOIN trial_predictions USING (trial_id, holdout)
"""

LOG_SEARCH_RUNS = f"""
WITH board AS ({FAMILY_LEADERBOARD}),
runs AS (
    SELECT *, 'Search_' || family AS run_name,
           ['best_cv_f1', 'accuracy', 'precision', 'recall', 'f1_score'] AS metric_keys,
           [best_cv_f1, accuracy, precision_score, recall_score, f1_score] AS metric_values
    FROM board
    UNION ALL
    SELECT *, 'Best_Model_' || family, ['best_f1_score'], [f1_score] FROM board WHERE is_winner
)
SELECT search_id, run_name, unnest(metric_keys) AS log_key, 'metric' AS kind,
       unnest(metric_values) AS log_value
FROM runs
UNION ALL
SELECT search_id, run_name,
       unnest(['n_estimators', 'max_depth',
               if(family = 'RandomForest', 'min_samples_split', 'learning_rate')]),
       'param',
       unnest([n_estimators, max_depth,
               if(family = 'RandomForest', min_samples_split, learning_rate)])
FROM runs
"""

REGISTER_WINNERS = f"""
SELECT coalesce({LATEST_MODEL_VERSION}, 0) + row_number() OVER (ORDER BY search_id) AS model_version,
       family, search_id, trial_id, f1_score,
       'Register best model: ' || family || ', F1='
           || {format_fixed_point("f1_score", 4)} AS commit_message
FROM ({FAMILY_LEADERBOARD}) WHERE is_winner
UNION ALL
SELECT model_version, family, NULL, NULL, NULL, NULL FROM model_versions
"""
