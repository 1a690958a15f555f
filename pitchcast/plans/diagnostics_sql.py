"""DuckDB reference query for ``diagnostics.input_drift``."""

from pitchcast.plans.shared_sql import unpivot_features, to_utc

INPUT_DRIFT = f"""
WITH requests AS (
    SELECT DISTINCT *, date_trunc('month', {to_utc("requested_at")})::DATE AS month_start
    FROM score_requests
),
series AS (SELECT DISTINCT month_start, feature FROM requests, form_fields),
sides AS (
    SELECT id AS month_start, feature, number, text, 0 AS is_lead
    FROM ({unpivot_features("requests", "month_start")})
    UNION ALL
    SELECT month_start, feature, number, text, 1
    FROM ({unpivot_features("leads", "lead_id")}) JOIN series USING (feature)
),
counts AS (
    SELECT month_start, feature, number, text, sum(is_lead) AS known, sum(1 - is_lead) AS asked
    FROM sides WHERE number IS NOT NULL OR text IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT *, abs(
        if(text IS NULL, sum(known) OVER up_to, known) / nullif(sum(known) OVER whole, 0)
        - if(text IS NULL, sum(asked) OVER up_to, asked) / nullif(sum(asked) OVER whole, 0)
    ) AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY month_start, feature),
           up_to AS (PARTITION BY month_start, feature ORDER BY number)
)
SELECT month_start, feature, coalesce(sum(known), 0)::BIGINT AS n_leads,
       coalesce(sum(asked), 0)::BIGINT AS n_requests,
       if(count(text) > 0, sum(gap) / 2, max(gap)) AS distance
FROM series LEFT JOIN gaps USING (month_start, feature) GROUP BY ALL
"""
