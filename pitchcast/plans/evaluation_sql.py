"""DuckDB reference queries for the jobs in ``evaluation``."""

from pitchcast.plans.shared_sql import (
    CLASS_METRICS,
    HOLDOUT_COUNTS_CTE,
    EVALUATION_METRICS,
    confusion_counts,
    render_per_name,
    format_fixed_point,
    safe_divide,
)

_SCORE_NAMES = ("precision_score", "recall_score", "f1_score")

CONFUSION_COUNTS = """
SELECT trial_id, holdout, actual, predicted, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY trial_id, holdout, actual) AS share_of_actual
FROM trial_predictions GROUP BY trial_id, holdout, actual, predicted
"""

HOLDOUT_METRICS = (
    f"WITH {HOLDOUT_COUNTS_CTE} SELECT *, {EVALUATION_METRICS} FROM counts"
)

CLASS_REPORT = f"""
WITH tested AS (FROM trial_predictions WHERE holdout = 'test'),
tallies AS (
    SELECT trial_id, class, count(*) FILTER (actual = class AND predicted = class) AS hits,
           count(*) FILTER (predicted = class) AS guesses,
           count(*) FILTER (actual = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM tested) GROUP BY ALL
),
per_class AS (
    SELECT trial_id, class::VARCHAR AS row_name, {safe_divide("hits", "guesses")} AS precision_score,
           {safe_divide("hits", "support")} AS recall_score,
           {safe_divide("2 * hits", "guesses + support")} AS f1_score, support
    FROM tallies WHERE guesses + support > 0
)
FROM per_class
UNION ALL
SELECT trial_id, 'accuracy', NULL, NULL, avg((actual = predicted)::INT), count(*)
FROM tested GROUP BY trial_id
UNION ALL
SELECT trial_id, 'macro avg', {render_per_name("avg(@)", _SCORE_NAMES)}, sum(support)::BIGINT
FROM per_class GROUP BY trial_id
UNION ALL
SELECT trial_id, 'weighted avg', {render_per_name("sum(@ * support) / sum(support)", _SCORE_NAMES)},
       sum(support)::BIGINT
FROM per_class GROUP BY trial_id
"""

CLASS_REPORT_TEXT = f"""
SELECT trial_id,
       '              precision    recall  f1-score   support' || chr(10) || chr(10) || string_agg(
           if(row_name = 'accuracy', chr(10), '') || printf(
               '%12s %10s%10s%10s%10d', row_name,
               {render_per_name(f"coalesce({format_fixed_point('@', 2)}, '')", _SCORE_NAMES)}, support
           ) || chr(10),
           '' ORDER BY row_name
       ) AS report_text
FROM ({CLASS_REPORT}) GROUP BY trial_id
"""

THRESHOLD_METRICS = f"""
WITH counts AS (
    SELECT trial_id, cutoff_percent,
           {confusion_counts("actual", "(probability > cutoff_percent / 100)::INT")}
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS cutoff_percent FROM trial_predictions)
    WHERE holdout = 'test' AND NOT isnan(probability) GROUP BY ALL
)
SELECT *, {CLASS_METRICS} FROM counts
"""
