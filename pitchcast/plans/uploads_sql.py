"""DuckDB reference queries for the jobs in ``uploads``."""

from pitchcast.operators.records import RECORD_COLUMNS
from pitchcast.plans.shared_sql import (
    LATEST_UPLOADS_CTE,
    UPLOADS_CTES,
    render_per_name,
    unpivot_features,
    to_utc,
)
from pitchcast.schema import FEATURES

REGISTER_DATASET_WITHOUT_HASH = """
WITH contents AS (
    SELECT upload_id, list(line_text ORDER BY line_no) AS content, count(*) AS n_lines,
           sum(strlen(line_text) + 1)::BIGINT AS n_bytes
    FROM upload_lines GROUP BY upload_id
),
compared AS (
    SELECT *, content IS DISTINCT FROM lag(content)
        OVER (PARTITION BY file_path ORDER BY uploaded_at, upload_id) AS is_new
    FROM uploads JOIN contents USING (upload_id)
),
numbered AS (
    SELECT upload_id, n_lines, n_bytes, if(is_new, 'registered', 'unchanged') AS status,
        sum(is_new::INT) OVER (PARTITION BY file_path ORDER BY uploaded_at, upload_id) AS version
    FROM compared
)
SELECT upload_id, file_path, coalesce(status, 'rejected') AS status,
       version::INT AS dataset_version,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_bytes, 0) AS n_bytes
FROM uploads LEFT JOIN numbered USING (upload_id)
"""

MERGE_CURRENT_DATASET = f"""
WITH {LATEST_UPLOADS_CTE}
SELECT file_path, line_no, upload_id, {to_utc("uploaded_at")} AS uploaded_at, line_text
FROM latest_uploads JOIN upload_lines USING (upload_id)
"""

READ_RAW_CSV = f"""
WITH {UPLOADS_CTES}
SELECT upload_id, line_no, status, {render_per_name("if(status = 'ok', @, NULL) AS @", RECORD_COLUMNS)}
FROM records
"""

CHECK_UPLOADS = f"""
WITH {UPLOADS_CTES},
checked AS (
    SELECT upload_id, names, count(status) AS n_records,
           count(*) FILTER (status <> 'ok') AS n_malformed,
           list_filter(
               [{render_per_name("'@'", FEATURES)}], lambda name: NOT list_contains(coalesce(names, []), name)
           ) AS missing_features
    FROM uploads LEFT JOIN headers USING (upload_id) LEFT JOIN records USING (upload_id)
    GROUP BY upload_id, names
)
SELECT upload_id,
       CASE WHEN names IS NULL THEN 'absent'
            WHEN n_records = 0 THEN 'empty'
            WHEN NOT list_contains(names, 'prod_taken') THEN 'no_label'
            WHEN missing_features <> [] THEN 'missing_features'
            ELSE 'ok' END AS status,
       n_records, n_malformed, missing_features
FROM checked
"""

SPLIT_CHECKS_PER_UPLOAD = f"""
WITH {UPLOADS_CTES},
labelled AS (
    SELECT upload_id, line_no,
           coalesce(prod_taken, (avg(prod_taken) OVER (PARTITION BY upload_id) > 0.5)::INT) AS label
    FROM sound
),
counts AS (
    SELECT upload_id, count(line_no) AS n_records, count(*) FILTER (label = 1) AS n_buyers,
           count(DISTINCT label) AS n_labels, (n_records + 4) // 5 AS n_test
    FROM uploads LEFT JOIN labelled USING (upload_id) GROUP BY upload_id
)
SELECT upload_id, n_records, n_buyers, n_records - n_test AS n_train, n_test,
       CASE WHEN n_labels = 0 THEN 'no_labels'
            WHEN 1 IN (n_buyers, n_records - n_buyers) THEN 'rare_label'
            WHEN least(n_train, n_test) < n_labels THEN 'too_small'
            ELSE 'ok' END AS status
FROM counts
"""

FILL_VALUES_PER_UPLOAD = f"""
WITH {UPLOADS_CTES},
observed AS (
    SELECT *, count(text) OVER (PARTITION BY id, feature, text) AS frequency
    FROM ({unpivot_features("sound", "upload_id")})
)
SELECT id AS upload_id, feature, count(number) + count(text) AS n_values,
       count(*) - n_values AS n_missing, median(number) AS fill_number,
       first(text ORDER BY frequency DESC, text) AS fill_text
FROM observed GROUP BY id, feature
"""
