"""DuckDB SQL equivalents of the final outputs of the ``reports`` streaming jobs."""

from pitchcast.plans.shared_sql import (
    ENCODER_CLASSES_CTE,
    F1,
    HOLDOUT_COUNTS_CTE,
    MESSAGES_CTES,
    LATEST_MODEL_VERSION,
    REQUESTS_CTES,
    scored,
    to_utc,
)

STREAM_VIOLATION_COUNTS = f"""
WITH {REQUESTS_CTES}
SELECT requested_at::DATE AS request_day, feature, count(*) AS n_requests,
       count(*) FILTER (is_default) AS n_defaulted,
       count(reason) FILTER (NOT is_default) AS n_violations
FROM requests JOIN inputs USING (id) GROUP BY ALL
"""

STREAM_HOURLY_VERDICTS = f"""
WITH RECURSIVE {REQUESTS_CTES}, {scored()}
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (violations <> []) AS n_rejected,
       count(*) FILTER (prediction = 1) AS n_likely,
       count(*) FILTER (unseen <> []) AS n_with_unseen, avg(probability) AS mean_probability
FROM requests LEFT JOIN (FROM scores SEMI JOIN valid USING (id)) USING (id) GROUP BY hour_start
"""

STREAM_UNSEEN_VALUES = f"""
WITH {MESSAGES_CTES}, {ENCODER_CLASSES_CTE}
SELECT feature, text AS unseen_value, count(*) AS n_messages,
       {to_utc("min(sent_at)")} AS first_at, {to_utc("max(sent_at)")} AS last_at
FROM members JOIN classes USING (feature)
WHERE model_version = {LATEST_MODEL_VERSION} AND text IS NOT NULL AND NOT list_contains(classes, text)
GROUP BY feature, text
"""

STREAM_HOLDOUT_METRICS = f"""
WITH {HOLDOUT_COUNTS_CTE}
SELECT trial_id, holdout, search_id, family, tp, fp, fn, tn, {F1} AS f1_score
FROM counts LEFT JOIN search_trials USING (trial_id)
"""
