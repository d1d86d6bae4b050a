"""DuckDB SQL equivalents of the ``security`` queries. Ciphertext is non-deterministic, so it has no equivalent."""

from epiloom.plans.common_sql import (
    ACCESS_LOG_CTE,
    READERS_CTE,
    POLICY_A_FILTER,
    POLICY_B_PREDICATE,
)

_RECORD_COLUMNS = "id, region, indicator"
_MASKED_VALUE = "CASE WHEN in_a THEN value WHEN in_b THEN NULL ELSE value END"
_GRANTS_CTE = (
    "granted AS (SELECT * FROM group_members JOIN group_grants USING (group_name))"
)

CREATE_SECURED_TABLE = f"SELECT {_RECORD_COLUMNS}, value FROM secured_records"

GROUP_MEMBERSHIP = """
SELECT principal, 'gestor_a' IN list(group_name) AS in_gestor_a,
    'gestor_b' IN list(group_name) AS in_gestor_b, count(DISTINCT group_name) AS n_groups
FROM group_members GROUP BY principal
"""

NESTED_GROUP_MEMBERSHIP = """
WITH RECURSIVE reached (principal, group_name, depth) USING KEY (principal, group_name) AS (
    SELECT DISTINCT principal, group_name, 1 FROM group_members
    UNION ALL
    SELECT DISTINCT r.principal, m.group_name, r.depth + 1
    FROM reached r JOIN group_members m ON m.principal = r.group_name
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.reached k WHERE k.principal = r.principal AND k.group_name = m.group_name))
SELECT * FROM reached WHERE principal <> group_name
"""

ROW_FILTER_A = f"WITH {READERS_CTE} SELECT principal, {_RECORD_COLUMNS}, value FROM readers, secured_records WHERE {POLICY_A_FILTER}"

ROW_FILTER_B = f"WITH {READERS_CTE} SELECT principal, {_RECORD_COLUMNS}, value FROM readers, secured_records WHERE {POLICY_B_PREDICATE}"

ROW_FILTER_REGION = f"""
WITH {READERS_CTE}, {_GRANTS_CTE}
SELECT principal, {_RECORD_COLUMNS}, value FROM readers r, secured_records
WHERE EXISTS (SELECT 1 FROM granted g WHERE g.principal = r.principal AND grant_type = 'region' AND target = region)
"""

MASK_COLUMN = f"WITH {READERS_CTE} SELECT principal, {_RECORD_COLUMNS}, {_MASKED_VALUE} AS value FROM readers, secured_records"

SECURED_VIEW = f"{MASK_COLUMN} WHERE {POLICY_B_PREDICATE}"

SECURED_REGION_REPORT = f"""
WITH {READERS_CTE}
SELECT principal, region, count(*) AS n_rows, count({_MASKED_VALUE}) AS n_values, sum({_MASKED_VALUE})::BIGINT AS total
FROM readers, secured_records WHERE {POLICY_B_PREDICATE} GROUP BY principal, region
"""

SQL_POLICY_FUNCTION = f"""
WITH readers AS (
    SELECT principal, in_gestor_a AS in_a, in_gestor_b AS in_b, unnest(['a', 'b']) AS policy
    FROM ({GROUP_MEMBERSHIP})),
sums AS (SELECT indicator, count(*) AS n, sum(value) AS total FROM secured_records GROUP BY indicator)
SELECT principal, policy, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(total), 0)::BIGINT AS total
FROM readers LEFT JOIN sums ON CASE policy WHEN 'a' THEN {POLICY_A_FILTER} ELSE {POLICY_B_PREDICATE} END
GROUP BY principal, policy
"""

KEY_USAGE_AUDIT = f"""
WITH {ACCESS_LOG_CTE}, {_GRANTS_CTE}
SELECT key_name, principal, count(*) FILTER (outcome = 'granted') AS n_granted,
    count(*) FILTER (outcome = 'denied') AS n_denied, max(event_time) FILTER (outcome = 'granted') AS last_used,
    entitled, n_granted > 0 AND NOT entitled AS unauthorized
FROM (
    SELECT *, EXISTS (SELECT 1 FROM granted g
        WHERE g.principal = a.principal AND grant_type = 'key' AND target = key_name) AS entitled
    FROM _access_log a WHERE key_name IS NOT NULL)
GROUP BY key_name, principal, entitled
"""

REGION_VIOLATION_AUDIT = f"""
WITH {ACCESS_LOG_CTE}, {_GRANTS_CTE}
SELECT principal, region, count(DISTINCT event_id) AS n_events, count(DISTINCT secured_id) AS n_records,
    min(event_time) AS first_at
FROM _access_log a JOIN secured_records ON id = secured_id
WHERE outcome = 'granted' AND region IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM granted g WHERE g.principal = a.principal AND grant_type = 'region' AND target = region)
GROUP BY principal, region
"""

ACCESS_REVIEW = f"""
WITH {ACCESS_LOG_CTE},
held AS (
    SELECT principal, grant_type, target, depth, group_name AS via_group
    FROM ({NESTED_GROUP_MEMBERSHIP}) JOIN group_grants USING (group_name)
    QUALIFY row_number() OVER (PARTITION BY principal, grant_type, target ORDER BY depth, group_name) = 1),
uses AS (
    SELECT a.*, 'key' AS grant_type, key_name AS target FROM _access_log a
    UNION SELECT a.*, 'region', region FROM _access_log a JOIN secured_records ON id = secured_id)
SELECT principal, grant_type, target, depth, via_group, count(event_id) AS n_uses, max(event_time) AS last_used
FROM held LEFT JOIN (SELECT * FROM uses WHERE outcome = 'granted') USING (principal, grant_type, target)
GROUP BY ALL
"""

RETIRE_KEY = """
SELECT phase, region,
    CASE WHEN sensitive_data IS NOT NULL THEN CASE region WHEN 'SP' THEN sp_key WHEN 'RJ' THEN 'key_lab' END END
        AS key_name,
    count(*) AS n_rows, count(sensitive_data) FILTER (coalesce(region, '') NOT IN ('SP', 'RJ')) AS n_clear,
    coalesce(sum(length(sensitive_data)), 0)::BIGINT AS n_chars
FROM secured_records, (VALUES ('encrypted', 'key_old'), ('retired', 'key_new')) phases(phase, sp_key) GROUP BY ALL
"""
