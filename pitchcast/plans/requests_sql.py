"""DuckDB SQL reference queries for the jobs in ``requests``."""

from pitchcast.plans.shared_sql import (
    REQUESTS_CTES,
    build_encoding_ctes,
    render_per_feature,
)

QUARANTINE_REQUESTS = f"""
WITH {REQUESTS_CTES}
SELECT id AS request_id, feature, reason, number AS number_value, text AS text_value,
       (count(*) OVER (PARTITION BY id))::INT AS n_violations
FROM inputs WHERE reason IS NOT NULL
"""

ENCODE_REQUESTS = f"""
WITH {REQUESTS_CTES}, {build_encoding_ctes()}
SELECT id AS request_id,
       {render_per_feature(
           "max(input_value) FILTER (feature = '@') AS @",
           "(max(input_value) FILTER (feature = '@'))::INT AS @",
       )},
       count_if(is_default)::INT AS n_defaults,
       coalesce(list(feature ORDER BY feature_no) FILTER (is_unseen), []) AS unseen
FROM coded GROUP BY id
"""

REQUEST_INPUT_SUMMARY = f"""
WITH {REQUESTS_CTES}, {build_encoding_ctes()}
SELECT request_id, feature, feature_index, input_value,
       CASE WHEN is_unseen THEN 'unseen' WHEN is_default THEN 'default' ELSE 'given' END AS origin
FROM valid JOIN coded USING (id) WHERE feature_index >= 0
"""

UNSEEN_VALUES = f"""
WITH {REQUESTS_CTES}, {build_encoding_ctes()}
SELECT feature, text AS unseen_value, count(*) AS n_requests,
       count(DISTINCT customer_id) AS n_customers,
       min(requested_at) AS first_at, max(requested_at) AS last_at,
       list_contains(choices, text) AS on_form, classes AS known_classes
FROM requests JOIN coded USING (id) WHERE is_unseen GROUP BY ALL
"""
