"""DuckDB SQL equivalents of the ``maintenance`` queries."""

from epiloom.plans.common_sql import APPLICABLE_CHANGES_CTE, FACTS_CTE, IS_LATEST_CHANGE

MERGE_UPSERT = f"""
WITH {FACTS_CTE}, {APPLICABLE_CHANGES_CTE},
winners AS (SELECT * FROM applicable WHERE op = 'upsert' QUALIFY {IS_LATEST_CHANGE}),
stored AS (SELECT location_key, date, indicator, min(created_at) AS created FROM _stored_facts GROUP BY ALL)
SELECT location_key, date, latitude, longitude, indicator, value, created_at, updated_at, 'kept' AS action
FROM _stored_facts ANTI JOIN winners USING (location_key, date, indicator)
UNION ALL
SELECT location_key, date, latitude, longitude, indicator, value, coalesce(created, changed_at), changed_at,
    CASE WHEN created IS NULL THEN 'inserted' ELSE 'updated' END
FROM winners LEFT JOIN stored USING (location_key, date, indicator)
"""

APPLY_CHANGE_FEED = f"""
WITH {FACTS_CTE}, {APPLICABLE_CHANGES_CTE}, winners AS (SELECT * FROM applicable QUALIFY {IS_LATEST_CHANGE})
SELECT location_key, date, latitude, longitude, indicator, value, NULL::BIGINT AS change_id
FROM _stored_facts ANTI JOIN winners USING (location_key, date, indicator)
UNION ALL
SELECT location_key, date, latitude, longitude, indicator, value, change_id FROM winners WHERE op = 'upsert'
"""

UPDATE_WHERE = f"""
WITH {FACTS_CTE},
marked AS (
    SELECT *, coalesce(starts_with(indicator, 'cumulative_') AND value < 0, false) AS hit FROM _stored_facts)
SELECT record_id, indicator, value, created_at, updated_at, commit_dt, user_id FROM marked WHERE NOT hit
UNION ALL
SELECT record_id, indicator, NULL, created_at, TIMESTAMP '2021-09-01', TIMESTAMP '2021-09-01', 'admin'
FROM marked WHERE hit
"""

DELETE_WHERE = f"""
WITH {FACTS_CTE}
SELECT record_id, location_key, date, latitude, indicator, value FROM _stored_facts
WHERE (value < 0 OR abs(latitude) > 90) IS NOT TRUE
"""

FACT_HISTORY = f"""
WITH {APPLICABLE_CHANGES_CTE}
SELECT change_id, location_key, date, indicator, value, user_id,
    (count(*) FILTER (op = 'upsert') OVER w)::INT AS version, changed_at AS valid_from,
    lead(changed_at) OVER w AS valid_to, lead(op) OVER w AS ended_by
FROM applicable
WINDOW w AS (PARTITION BY location_key, date, indicator ORDER BY changed_at, change_id)
QUALIFY op = 'upsert'
"""
