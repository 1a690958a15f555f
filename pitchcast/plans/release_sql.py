"""DuckDB SQL reference queries for the jobs in ``release`` that do not train a model."""

from pitchcast.plans.preparation_sql import PREPARED_COLUMNS
from pitchcast.plans.shared_sql import (
    ENCODER_CLASSES_CTE,
    LATEST_UPLOADS_CTE,
    LATEST_MODEL_VERSION,
    UPLOADS_CTES,
    fitted,
)

PREPARE_REGISTERED_DATASET_WITHOUT_SPLIT = f"""
WITH {UPLOADS_CTES}, {LATEST_UPLOADS_CTE},
pool AS (
    FROM sound JOIN latest_uploads USING (upload_id) JOIN headers USING (upload_id)
    WHERE list_contains(names, 'prod_taken')
),
{fitted("pool")}
SELECT upload_id, line_no, {PREPARED_COLUMNS} FROM pool
"""

DEPLOY_LATEST_MODEL = f"""
WITH {ENCODER_CLASSES_CTE},
features AS (
    SELECT model_version, family, unnest(feature_names) AS feature,
           unnest(range(len(feature_names)))::INT AS feature_index
    FROM model_versions WHERE model_version = {LATEST_MODEL_VERSION}
),
trees AS (FROM model_trees WHERE model_version = {LATEST_MODEL_VERSION}),
splits AS (
    SELECT feature_index, count(*) AS n_splits
    FROM (SELECT unnest(nodes, max_depth := 2) FROM trees) GROUP BY feature_index
)
SELECT feature_index, feature, model_version, family, (SELECT count(*)::INT FROM trees) AS n_trees,
       classes AS known_classes, coalesce(n_splits, 0) AS n_splits
FROM features LEFT JOIN classes USING (model_version, feature)
LEFT JOIN splits USING (feature_index)
"""
