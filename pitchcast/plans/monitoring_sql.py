"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``monitoring``."""

from pitchcast.plans.shared_sql import (
    F1,
    IS_LATEST_PER_CUSTOMER,
    LABELLED_LEADS_CTES,
    REQUESTS_CTES,
    EVALUATION_METRICS,
    confusion_counts,
    scored,
)

_CONFUSION_COUNTS = confusion_counts("prod_taken", "prediction")
_LATEST_TWO_VERSIONS = (
    "(SELECT model_version FROM model_versions ORDER BY 1 DESC LIMIT 2)"
)
_LATEST_BOOSTING_VERSION = (
    "(SELECT max(model_version) FROM model_versions WHERE family <> 'RandomForest')"
)

EVALUATE_MODEL_VERSIONS = f"""
WITH RECURSIVE {LABELLED_LEADS_CTES}, {scored("true")},
counts AS (
    SELECT model_version, family, {_CONFUSION_COUNTS}, count(*) FILTER (unseen <> []) AS n_with_unseen
    FROM labelled JOIN scores USING (id) RIGHT JOIN model_versions USING (model_version, family)
    GROUP BY ALL
)
SELECT model_version, family, tp, fp, fn, tn, {EVALUATION_METRICS}, n_with_unseen,
       f1_score > 0 AND row_number() OVER (ORDER BY f1_score DESC, model_version) = 1 AS is_best
FROM counts
"""

SEGMENT_METRICS = f"""
WITH RECURSIVE {LABELLED_LEADS_CTES}, {scored()},
counts AS (
    SELECT feature, coalesce(text, '(missing)') AS segment, {_CONFUSION_COUNTS}
    FROM labelled JOIN scores USING (id) JOIN given USING (id) JOIN form_fields USING (feature)
    WHERE kind = 'text' GROUP BY ALL
)
SELECT *, {EVALUATION_METRICS} FROM counts
"""

TREE_COUNT_EFFECT = f"""
WITH RECURSIVE {LABELLED_LEADS_CTES}, {scored(f"model_version = {_LATEST_BOOSTING_VERSION}")},
staged AS (
    SELECT id, tree_no + 1 AS n_trees,
           sum(leaf_value) OVER (PARTITION BY id ORDER BY tree_no) AS total,
           1 / (1 + exp(-base_score - tree_weight * total)) AS probability,
           (probability > 0.5)::INT AS prediction
    FROM leaves JOIN model_versions USING (model_version)
)
SELECT n_trees, {_CONFUSION_COUNTS}, {F1} AS f1_score,
       avg(-ln(if(prod_taken = 1, probability, 1 - probability))) AS log_loss
FROM labelled JOIN staged USING (id) GROUP BY n_trees
"""

VERSION_DISAGREEMENT = f"""
WITH RECURSIVE {REQUESTS_CTES}, {scored(f"model_version IN {_LATEST_TWO_VERSIONS}")}
SELECT product_pitched, older.prediction AS old_prediction, newer.prediction AS new_prediction,
       count(*) AS n_requests,
       avg(older.probability) AS old_mean, avg(newer.probability) AS new_mean
FROM valid JOIN scores AS older USING (id) JOIN scores AS newer USING (id)
WHERE older.model_version < newer.model_version GROUP BY ALL
"""

SERVED_SCORE_OUTCOMES = f"""
WITH RECURSIVE {REQUESTS_CTES}, {scored()},
latest AS (FROM valid QUALIFY {IS_LATEST_PER_CUSTOMER}),
outcomes AS (SELECT customer_id, max(prod_taken) AS bought FROM leads GROUP BY customer_id)
SELECT least(floor(10 * probability), 9)::INT AS band, count(*) AS n_customers,
       sum(bought)::BIGINT AS n_buyers, avg(probability) AS mean_probability,
       avg(bought) AS purchase_rate
FROM latest JOIN scores USING (id) JOIN outcomes USING (customer_id)
WHERE bought IS NOT NULL GROUP BY band
"""
