"""DuckDB SQL reference queries for the jobs in ``scoring``."""

from pitchcast.plans.shared_sql import (
    IS_LATEST_PER_CUSTOMER,
    LATEST_MODEL_VERSION,
    REQUESTS_CTES,
    VERDICT,
    scored,
    to_utc,
)

_POINT_IN_TIME_CTES = f"""{REQUESTS_CTES}, {scored("true")},
live AS (
    SELECT *, (
        SELECT max(model_version) FROM model_versions WHERE {to_utc("registered_at")} <= requested_at
    ) AS model_version
    FROM valid
),
replayed AS (FROM live LEFT JOIN scores USING (id, model_version))"""

SCORE_REQUESTS_BATCH = f"""
WITH RECURSIVE {REQUESTS_CTES}, {scored()}
SELECT request_id, customer_id, violations, model_version, unseen, probability, prediction,
       {VERDICT}, printf('%.1f%%', 100 * probability) AS percent_text
FROM requests LEFT JOIN (FROM scores SEMI JOIN valid USING (id)) USING (id)
"""

SCORE_WITH_VERSION_AT_TIME = f"""
WITH RECURSIVE {_POINT_IN_TIME_CTES}
SELECT request_id, model_version, family, probability, prediction FROM replayed
"""

TOP_PROSPECTS = f"""
WITH RECURSIVE {REQUESTS_CTES}, {scored()},
latest AS (FROM valid WHERE customer_id IS NOT NULL QUALIFY {IS_LATEST_PER_CUSTOMER})
SELECT product_pitched,
       (row_number() OVER (
           PARTITION BY product_pitched ORDER BY round(probability, 9) DESC, customer_id
       ))::INT AS place,
       customer_id, request_id, probability
FROM latest JOIN scores USING (id) QUALIFY place <= 100
"""

BEST_PRODUCT_PER_REQUEST = f"""
WITH RECURSIVE {REQUESTS_CTES},
products AS (SELECT choices FROM form_fields WHERE feature = 'product_pitched'),
pitches AS (
    SELECT * REPLACE (
        {{'request_id': id, 'product': product}} AS id,
        if(feature = 'product_pitched', product, text) AS text
    )
    FROM (SELECT *, unnest((FROM products)) AS product FROM inputs)
),
{scored(inputs="pitches")},
offers AS (
    SELECT id.request_id, id.product, probability, prediction,
           (-round(probability, 9), list_position((FROM products), id.product)) AS preference
    FROM scores
)
SELECT request_id, product_pitched,
       max(probability) FILTER (product = product_pitched) AS probability,
       arg_min(product, preference) AS best_product,
       arg_min(probability, preference) AS best_probability, sum(prediction)::INT AS n_likely
FROM valid JOIN offers USING (request_id) GROUP BY request_id, product_pitched
"""

REFRESH_CUSTOMER_SCORES = f"""
WITH RECURSIVE {_POINT_IN_TIME_CTES},
release AS (SELECT {to_utc("registered_at")} FROM model_versions WHERE model_version = {LATEST_MODEL_VERSION})
SELECT customer_id, request_id, requested_at, model_version, probability, prediction,
       CASE WHEN max(requested_at) OVER (PARTITION BY customer_id) < (FROM release) THEN 'kept'
            WHEN min(requested_at) OVER (PARTITION BY customer_id) < (FROM release) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM replayed WHERE customer_id IS NOT NULL AND model_version IS NOT NULL
QUALIFY {IS_LATEST_PER_CUSTOMER}
"""
