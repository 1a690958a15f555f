"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``profiles``."""

from pitchcast.plans.shared_sql import (
    IS_NAN,
    NAN_TO_NULL,
    VIOLATION_REASON,
    render_per_name,
    fitted,
    unpivot_features,
    safe_divide,
)
from pitchcast.schema import LABEL, NUMERIC_FEATURES, TEXT_FEATURES

_NUMERIC_MISSING_COUNTS = f"""
SELECT '@' AS column_name, 'numeric' AS kind, count(*) AS n_rows, count(*) - count(@) AS n_null,
       count(*) FILTER ({IS_NAN}) AS n_nan
FROM leads"""
_TEXT_MISSING_COUNTS = "SELECT '@', 'text', count(*), count(*) - count(@), 0 FROM leads"

MISSING_PROFILE = f"""
SELECT *, {safe_divide("n_null + n_nan", "n_rows")} AS missing_share FROM (
    {render_per_name(_NUMERIC_MISSING_COUNTS, (LABEL, *NUMERIC_FEATURES), " UNION ALL ")}
    UNION ALL {render_per_name(_TEXT_MISSING_COUNTS, TEXT_FEATURES, " UNION ALL ")}
)
"""

NUMERIC_MEDIANS = render_per_name(
    "SELECT '@' AS column_name, count(number) AS n_values, median(number) AS median_value "
    f"FROM (SELECT {NAN_TO_NULL}::DOUBLE AS number FROM leads)",
    (LABEL, *NUMERIC_FEATURES),
    " UNION ALL ",
)

TEXT_MODES = f"""
WITH {fitted("leads")}
SELECT feature, max(class_value) FILTER (is_mode) AS mode_value,
       coalesce(max(n_rows), 0) AS mode_count, coalesce(sum(n_rows), 0)::BIGINT AS n_values,
       count(class_value) AS n_distinct
FROM (SELECT unnest([{render_per_name("'@'", TEXT_FEATURES)}]) AS feature) LEFT JOIN encoders USING (feature)
GROUP BY feature
"""

LEADS_OUTSIDE_FORM = f"""
WITH findings AS (
    SELECT feature,
           CASE WHEN number IS NULL AND text IS NULL THEN 'missing'
                ELSE coalesce({VIOLATION_REASON}, 'allowed') END AS finding
    FROM ({unpivot_features("leads", "lead_id")}) JOIN form_fields USING (feature)
)
SELECT feature, {render_per_name(
    "count(*) FILTER (finding = '@') AS n_@",
    ("missing", "below", "above", "fraction", "unlisted", "allowed"),
)}
FROM form_fields LEFT JOIN findings USING (feature) GROUP BY feature
"""
