"""DuckDB SQL equivalents of the ``monitoring`` queries."""

from epiloom.plans.common_sql import FACTS_CTE, RUN_LOG_CTE

DENIED_ACCESS_COUNTS = f"""
WITH {RUN_LOG_CTE}
SELECT user_id, started_at::DATE AS day, count(*) AS n_denied, count(DISTINCT run_id) AS n_runs,
    min(started_at) AS first_at, max(started_at) AS last_at
FROM _run_log WHERE status = 'denied' GROUP BY ALL
"""

STAGE_PERFORMANCE = f"""
WITH {RUN_LOG_CTE}
SELECT stage, date_trunc('week', started_at)::DATE AS week_start, count(*) AS n_events,
    count(*) FILTER (status = 'failed') AS n_failed,
    quantile_cont(elapsed_s, 0.5) FILTER (timed) AS median_s,
    quantile_cont(elapsed_s, 0.95) FILTER (timed) AS p95_s,
    sum(n_rows) FILTER (timed) / sum(elapsed_s) FILTER (timed AND n_rows IS NOT NULL) AS rows_per_s
FROM (SELECT *, status = 'ok' AND elapsed_s > 0 AS timed FROM _run_log) GROUP BY 1, 2
"""

UNFINISHED_RUNS = f"""
WITH {RUN_LOG_CTE},
loads AS (SELECT * FROM _run_log WHERE stage = 'load' AND status = 'ok'),
stops AS (
    SELECT run_id, stage AS last_stage, status AS last_status, user_id, source, started_at AS stopped_at,
        count(*) FILTER (status = 'failed') OVER (PARTITION BY run_id) AS n_failed
    FROM _run_log ANTI JOIN loads USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY started_at DESC, event_id DESC) = 1)
SELECT *, (SELECT min(started_at) FROM loads WHERE loads.source = stops.source AND started_at > stopped_at)
    AS recovered_at
FROM stops
"""

ODD_SIZED_LOADS = f"""
WITH {RUN_LOG_CTE}
SELECT event_id, run_id, source, started_at, n_rows,
    quantile_cont(n_rows::DOUBLE, 0.5) OVER (PARTITION BY source, date_trunc('week', started_at)) AS usual_rows,
    CASE WHEN n_rows::DOUBLE * 3 < usual_rows THEN 'too_small'
        WHEN n_rows::DOUBLE > usual_rows * 3 THEN 'too_large' END AS finding
FROM _run_log WHERE stage = 'load' AND status = 'ok' QUALIFY finding IS NOT NULL
"""

LINEAGE_AUDIT = f"""
WITH {FACTS_CTE}
SELECT commit_dt, user_id, source, count(*) AS n_rows, count(DISTINCT location_key) AS n_locations,
    count(*) FILTER (updated_at > created_at) AS n_revised, user_id IN ('user_123', 'admin') AS permitted
FROM _stored_facts GROUP BY commit_dt, user_id, source
"""
