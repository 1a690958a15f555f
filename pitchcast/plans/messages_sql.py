"""DuckDB SQL reference queries for the jobs in ``messages``."""

from pitchcast.plans.shared_sql import (
    MESSAGES_CTES,
    LATEST_MODEL_VERSION,
    render_per_feature,
)

ALIGN_MESSAGE_FEATURES = f"""
WITH {MESSAGES_CTES}
SELECT message_id, {render_per_feature(
    "max(number) FILTER (feature = '@') AS @", "max(text) FILTER (feature = '@') AS @"
)}
FROM members GROUP BY message_id
"""

FEATURE_ORDER_CHECK = f"""
WITH {MESSAGES_CTES},
compared AS (
    SELECT message_id, json_keys(payload) AS sent,
           (SELECT feature_names FROM model_versions WHERE model_version = {LATEST_MODEL_VERSION}) AS expected
    FROM objects
)
SELECT message_id,
       list_filter(expected, lambda name: name NOT IN sent) AS missing_features,
       list_sort(
           list_filter(sent, lambda name: name NOT IN expected AND name <> 'customer_id')
       ) AS extra_keys,
       list_filter(sent, lambda name: name IN expected)
           = list_filter(expected, lambda name: name IN sent) AS in_order,
       in_order AND missing_features = [] AND extra_keys = [] AS is_match
FROM compared
"""
