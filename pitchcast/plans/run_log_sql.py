"""DuckDB SQL reference queries for the jobs in ``run_log``."""

from pitchcast.models.grid import PARAMETER_COLUMNS
from pitchcast.plans.shared_sql import render_per_name, to_number, to_utc

_LOG_CTE = f"log AS (SELECT *, {to_number('log_value')} AS number FROM run_logs)"


def _latest_logged_value(kind: str, key: str) -> str:
    return f"""first(number ORDER BY logged_at DESC, number DESC)
        FILTER (kind = '{kind}' AND log_key = '{key}' AND number IS NOT NULL)"""


RUN_OVERVIEW = f"""
WITH {_LOG_CTE}
SELECT experiment, run_id, run_name,
       {to_utc("min(logged_at)")} AS started_at, {to_utc("max(logged_at)")} AS ended_at,
       {render_per_name(_latest_logged_value("param", "@") + " AS @", PARAMETER_COLUMNS)},
       {_latest_logged_value("metric", "accuracy")} AS accuracy,
       {render_per_name(_latest_logged_value("metric", "@") + " AS @_score", ("precision", "recall"))},
       {render_per_name(_latest_logged_value("metric", "@") + " AS @", ("f1_score", "best_cv_f1"))}
FROM log GROUP BY experiment, run_id, run_name
"""

BEST_RUN_PER_EXPERIMENT = f"""
WITH {_LOG_CTE},
runs AS (
    SELECT experiment, run_id, min(logged_at) AS started_at, {_latest_logged_value("metric", "f1_score")} AS f1
    FROM log GROUP BY experiment, run_id
)
SELECT experiment, count(*) AS n_runs, count(f1) AS n_scored,
       first(run_id ORDER BY f1 DESC, started_at, run_id) FILTER (f1 > 0) AS best_run_id,
       max(f1) FILTER (f1 > 0) AS best_f1_score
FROM runs GROUP BY experiment
"""
