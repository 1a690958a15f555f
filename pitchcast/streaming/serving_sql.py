"""DuckDB SQL equivalents of the final outputs of the ``serving`` streaming jobs."""

from pitchcast.plans.shared_sql import (
    IS_LATEST_PER_CUSTOMER,
    MESSAGES_CTES,
    VIOLATION_REASON,
    REQUESTS_CTES,
    VERDICT,
    scored,
)

SCORE_MESSAGES_STREAM = f"""
WITH RECURSIVE {MESSAGES_CTES},
inputs AS (
    SELECT message_id AS id, form_fields.*,
        CASE WHEN kind <> 'text' THEN if(json_kind = 'NULL', default_value::DOUBLE, number) END
            AS number,
        CASE WHEN kind = 'text' THEN if(json_kind = 'NULL', default_value, text) END AS text
    FROM members JOIN form_fields USING (feature)
),
checked AS (
    SELECT id, coalesce(list(feature ORDER BY feature_no)
        FILTER (number IS NULL AND text IS NULL OR {VIOLATION_REASON} IS NOT NULL), []) AS violations
    FROM inputs GROUP BY id
),
{scored()}
SELECT message_id,
       CASE WHEN violations IS NULL THEN 'malformed'
            WHEN violations = [] THEN 'scored'
            ELSE 'invalid' END AS status,
       violations, model_version, probability, prediction, {VERDICT}
FROM messages LEFT JOIN checked ON checked.id = message_id
LEFT JOIN scores ON scores.id = if(violations = [], message_id, NULL)
"""

STREAM_LATEST_CUSTOMER_SCORE = f"""
WITH RECURSIVE {REQUESTS_CTES}, {scored()}
SELECT customer_id, request_id, requested_at, probability, prediction,
       count(*) OVER (PARTITION BY customer_id) AS n_requests
FROM valid JOIN scores USING (id) WHERE customer_id IS NOT NULL QUALIFY {IS_LATEST_PER_CUSTOMER}
"""
