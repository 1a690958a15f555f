"""DuckDB SQL equivalents of the final outputs of the ``ingest`` streaming jobs."""

from pitchcast.plans.shared_sql import UPLOADS_CTES, render_per_name, fitted
from pitchcast.schema import FEATURES

STREAM_UPLOAD_INGEST = f"""
WITH {UPLOADS_CTES}
SELECT upload_id,
       count(*) FILTER (status = 'ok') AS n_sound,
       count(*) FILTER (status <> 'ok') AS n_malformed,
       count(*) FILTER (status = 'ok' AND prod_taken = 1) AS n_buyers,
       count(*) FILTER (status = 'ok' AND prod_taken IS NULL) AS n_unlabelled,
       {render_per_name("count(*) FILTER (status = 'ok' AND @ IS NULL)", FEATURES, " + ")} AS n_missing_cells
FROM headers LEFT JOIN records USING (upload_id) GROUP BY upload_id
"""

STREAM_ENCODER_REFRESH = f"WITH {fitted('leads')} FROM encoders"
