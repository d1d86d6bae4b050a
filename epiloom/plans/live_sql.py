"""DuckDB reference SQL for the results of the ``live`` queries once all input is processed."""

from epiloom.plans.common_sql import (
    ACCESS_LOG_CTE,
    APPLICABLE_CHANGES_CTE,
    CHANGES_CTE,
    CITIES_CTE,
    FACTS_CTE,
    FEED_CTE,
    MATCHED_CTE,
    IS_LATEST_CHANGE,
    REPORT_INDICATORS_SQL,
    RUN_LOG_CTE,
    day,
)

STREAM_FEED_INGEST = f"WITH {FEED_CTE} SELECT * FROM file_facts"

STREAM_UPSERT_FACTS = f"""
WITH {APPLICABLE_CHANGES_CTE}
SELECT location_key, date, latitude, longitude, indicator, value, changed_at, change_id
FROM applicable QUALIFY {IS_LATEST_CHANGE} AND op = 'upsert'
"""

STREAM_DENIED_ALERTS = f"""
WITH {ACCESS_LOG_CTE}
SELECT principal, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, count(*) AS n_denied,
    count(key_name) AS n_key_events, min(event_time) AS first_at, max(event_time) AS last_at
FROM _access_log WHERE outcome = 'denied' GROUP BY 1, 2 HAVING count(*) >= 5
"""

STREAM_QUALITY_MONITOR = f"""
WITH {CHANGES_CTE}
SELECT source, received_at::DATE AS day, count(*) AS n_changes,
    count(*) FILTER (location_key IS NULL) AS n_no_key, count(*) FILTER ({day("date")} IS NULL) AS n_bad_date,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS n_late,
    count(*) FILTER (op = 'upsert' AND value IS NULL) AS n_no_value,
    count(*) FILTER (op = 'upsert' AND value < 0) AS n_negative
FROM _fact_changes GROUP BY 1, 2
"""

STREAM_COUNTRY_TOTALS = f"""
WITH {MATCHED_CTE}
SELECT country, day AS date, indicator, count(*) AS n_facts, sum(value) AS total
FROM (SELECT *, {day("date")} AS day FROM counted) WHERE country IS NOT NULL AND day IS NOT NULL GROUP BY ALL
"""

STREAM_CORRECTED_REPORTS = f"""
WITH {APPLICABLE_CHANGES_CTE}, {FACTS_CTE}, {CITIES_CTE},
winners AS (SELECT * FROM applicable QUALIFY {IS_LATEST_CHANGE}),
corrected AS (
    SELECT latitude, longitude, indicator, value
    FROM _stored_facts ANTI JOIN winners USING (location_key, date, indicator)
    UNION ALL SELECT latitude, longitude, indicator, value FROM winners WHERE op = 'upsert')
SELECT country, indicator, count(*) AS n_facts, sum(value) AS total, avg(value) AS mean
FROM corrected JOIN cities ON latitude = lat AND longitude = lng
WHERE value > 0 AND indicator IN ({REPORT_INDICATORS_SQL}) AND country IS NOT NULL GROUP BY ALL
"""

STREAM_RUN_STATUS = f"""
WITH {RUN_LOG_CTE},
runs AS (
    SELECT run_id, bool_or(stage = 'load' AND status = 'ok') AS loaded,
        last(stage ORDER BY started_at, event_id) AS last_stage,
        last(status ORDER BY started_at, event_id) AS last_status,
        count(*) AS n_events, min(started_at) AS started_at, coalesce(sum(elapsed_s), 0) AS busy_s
    FROM _run_log GROUP BY run_id)
SELECT run_id,
    CASE WHEN loaded THEN 'loaded' WHEN last_status IN ('failed', 'denied') THEN last_status
        ELSE 'running' END AS state,
    * EXCLUDE (run_id, loaded)
FROM runs
"""
