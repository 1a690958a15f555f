"""DuckDB reference queries for the jobs in ``inference``."""

from pitchcast.plans.shared_sql import UPLOADS_CTES

_TYPED_COLUMNS_CTE = f"""{UPLOADS_CTES},
usable AS (FROM cells WHERE NOT is_overlong),
typed AS (
    SELECT upload_id, column_no::INT AS column_no, column_name,
           count(*) - count(cell) AS n_missing, median(number) AS median,
           CASE WHEN n_missing = 0 AND bool_and(regexp_full_match(cell, ' *[+-]?[0-9]{{1,18}} *'))
                    THEN 'integer'
                WHEN count(number) = count(cell) THEN 'double'
                WHEN n_missing = 0
                    AND bool_and(cell IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false'))
                    THEN 'boolean'
                ELSE 'text' END AS inferred_type,
           column_name IN ('', 'customer_id') OR column_name LIKE 'Unnamed%' AS is_dropped
    FROM usable GROUP BY upload_id, column_no, column_name
)"""

INFER_CSV_TYPES = f"""
WITH {_TYPED_COLUMNS_CTE}
SELECT upload_id, column_no, column_name, inferred_type, n_missing,
       CASE WHEN is_dropped THEN 'drop'
            WHEN column_name = 'prod_taken' THEN 'label'
            WHEN inferred_type IN ('integer', 'double') THEN 'median'
            WHEN inferred_type = 'boolean' THEN 'keep'
            ELSE 'encode' END AS treatment
FROM typed
"""

MISSING_MARKER_COUNTS = f"""
WITH {UPLOADS_CTES}
SELECT column_name, raw_cell AS marker, count(*) AS n_cells, count(DISTINCT upload_id) AS n_uploads
FROM cells WHERE NOT is_overlong AND cell IS NULL AND raw_cell IS NOT NULL GROUP BY ALL
"""

PREPARE_BY_INFERRED_TYPES = f"""
WITH {_TYPED_COLUMNS_CTE},
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY upload_id, column_name ORDER BY cell NULLS LAST) - 1
               AS code,
           count(cell) OVER (PARTITION BY upload_id, column_name, cell) AS frequency
    FROM usable
)
SELECT upload_id, line_no, column_name,
       CASE WHEN inferred_type = 'boolean' THEN (lower(cell) = 'true')::DOUBLE
            WHEN inferred_type <> 'text' THEN coalesce(number, median)
            WHEN cell IS NOT NULL THEN code
            ELSE first(code)
                OVER (PARTITION BY upload_id, column_name ORDER BY frequency DESC, cell)
       END AS coded_value,
       cell IS NULL AS was_missing
FROM ranked JOIN typed USING (upload_id, column_name) WHERE NOT is_dropped
"""
