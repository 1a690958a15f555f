"""DuckDB SQL reference queries for the jobs in ``preparation``, excluding the random split."""

from pitchcast.plans.shared_sql import (
    ENCODER_CLASSES_CTE,
    LATEST_MODEL_VERSION,
    NAN_TO_NULL,
    fitted,
    render_per_feature,
)

_IMPUTED_LABEL = "coalesce(prod_taken, (FROM majority)) AS prod_taken"
_IMPUTED_NUMERIC = (
    f"coalesce({NAN_TO_NULL}, (SELECT median FROM medians WHERE feature = '@')) AS @"
)
_IMPUTED_TEXT = (
    "coalesce(@, (SELECT class_value FROM encoders WHERE feature = '@' AND is_mode))"
)
_ENCODED_TEXT = f"(SELECT code FROM encoders WHERE feature = '@' AND class_value = {_IMPUTED_TEXT}) AS @"

# The imputed label and the imputed, encoded features. Requires the table's ``fitted`` CTEs.
PREPARED_COLUMNS = (
    f"{_IMPUTED_LABEL}, {render_per_feature(_IMPUTED_NUMERIC, _ENCODED_TEXT)}"
)

PREPARE_DATASET_WITHOUT_SPLIT = f"""
WITH {fitted("leads")} SELECT lead_id, {PREPARED_COLUMNS} FROM leads
"""

FILL_MISSING = f"""
WITH {fitted("leads")}
SELECT lead_id, {_IMPUTED_LABEL}, {render_per_feature(_IMPUTED_NUMERIC, f"{_IMPUTED_TEXT} AS @")},
       (leads.prod_taken IS NULL)::INT + {render_per_feature(
           f"({NAN_TO_NULL} IS NULL)::INT", "(@ IS NULL)::INT", " + "
       )} AS n_filled
FROM leads
"""

FIT_ENCODERS = f"""
WITH {fitted("leads")}
SELECT feature, class_value, code, (
    n_rows + is_mode::INT * ((SELECT count(*) FROM leads) - sum(n_rows) OVER (PARTITION BY feature))
)::BIGINT AS n_rows
FROM encoders
"""

ENCODER_CHANGES = f"""
WITH {ENCODER_CLASSES_CTE}, {fitted("leads")},
old AS (
    SELECT feature, unnest(classes) AS class_value, unnest(range(len(classes)))::INT AS old_code
    FROM classes WHERE model_version = {LATEST_MODEL_VERSION}
)
SELECT feature, class_value, old_code, code AS new_code,
       CASE WHEN old_code IS NULL THEN 'added'
            WHEN code IS NULL THEN 'removed'
            WHEN code = old_code THEN 'same'
            ELSE 'moved' END AS change_kind,
       coalesce(n_rows, 0) AS n_leads
FROM encoders FULL JOIN old USING (feature, class_value)
"""
