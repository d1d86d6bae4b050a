"""DuckDB SQL equivalents of the ``quality`` queries."""

from epiloom.plans.common_sql import (
    COUNTRY_CODE,
    DATED_CTE,
    FACTS_CTE,
    LATEST_CTE,
    NAMED_INDICATORS_SQL,
    day,
)

FLAG_ANOMALIES = """
WITH finite AS (SELECT record_id, indicator, value FROM stored_facts WHERE isfinite(value)),
quartiles AS (
    SELECT indicator, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM finite GROUP BY indicator)
SELECT record_id, indicator, value, value < 0 AS is_negative,
    greatest(q1 - 1.5 * (q3 - q1) - value, value - (q3 + 1.5 * (q3 - q1))) > 0.000001 AS is_extreme
FROM finite JOIN quartiles USING (indicator) WHERE is_negative OR is_extreme
"""

FLAG_SUSPECT_COORDINATES = f"""
WITH {FACTS_CTE},
judged AS (
    SELECT location_key, CASE
        WHEN latitude IS NULL AND longitude IS NULL THEN 'missing'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'partial'
        WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
        WHEN abs(latitude) = 90 THEN 'pole'
        WHEN latitude = 0 AND longitude = 0 THEN 'origin' END AS reason
    FROM _stored_facts)
SELECT location_key, reason, count(*) AS n_rows,
    (SELECT count(*) FROM judged s
     WHERE s.reason IS NULL AND s.location_key IS NOT DISTINCT FROM j.location_key) AS n_sound_rows
FROM judged j WHERE reason IS NOT NULL GROUP BY location_key, reason
"""

CLEAN_FACTS = f"""
WITH {FACTS_CTE},
judged AS (
    SELECT record_id, location_key, indicator, {day("date")} AS day, CASE
        WHEN location_key IS NULL OR location_key = '' THEN 'no_key'
        WHEN day IS NULL THEN 'bad_date'
        WHEN value IS NULL THEN 'no_value'
        WHEN value < 0 AND regexp_matches(indicator, '^(cumulative|population)_') THEN 'negative'
        WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'bad_coordinates' END AS defect
    FROM _stored_facts)
SELECT record_id, coalesce(defect, CASE
    WHEN record_id = max(record_id) OVER (PARTITION BY location_key, day, indicator, defect)
    THEN 'clean' ELSE 'superseded' END) AS verdict
FROM judged
"""

CONFLICTING_VALUES = f"""
WITH {DATED_CTE}
SELECT location_key, date, indicator, count(*) AS n_rows, count(DISTINCT value) AS n_distinct,
    min(value) AS min_value, max(value) AS max_value, arg_max(value, record_id) AS last_value
FROM dated GROUP BY location_key, date, indicator HAVING n_distinct > 1
"""

_CLIPPING_CTES = ", ".join(
    f"""kept{iteration + 1} AS MATERIALIZED (
        SELECT indicator, value FROM kept{iteration}
        WINDOW w AS (PARTITION BY indicator)
        QUALIFY coalesce(abs(value - avg(value) OVER w) <= 3 * stddev_samp(value) OVER w + 0.000001, true))"""
    for iteration in range(10)
)
_ITERATION_COUNTS = " UNION ALL ".join(
    f"SELECT indicator, count(*) AS n FROM kept{iteration} GROUP BY indicator"
    for iteration in range(11)
)

CLIP_EXTREME_VALUES = f"""
WITH kept0 AS (SELECT indicator, value FROM stored_facts WHERE isfinite(value)), {_CLIPPING_CTES},
sizes AS (SELECT indicator, count(DISTINCT n) - 1 AS rounds, max(n) AS n_values FROM ({_ITERATION_COUNTS}) GROUP BY 1)
SELECT indicator, rounds::INT AS rounds, count(*) AS n_kept, n_values - count(*) AS n_removed,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value
FROM kept10 JOIN sizes USING (indicator) GROUP BY indicator, rounds, n_values
"""

INDICATOR_COVERAGE = f"""
WITH {FACTS_CTE},
located AS (SELECT *, {COUNTRY_CODE} AS country_code FROM _stored_facts WHERE location_key IS NOT NULL),
countries AS (SELECT country_code, count(DISTINCT location_key) AS n_locations FROM located GROUP BY 1),
pairs AS (SELECT * FROM countries, (SELECT DISTINCT indicator FROM located))
SELECT country_code, indicator, n_locations, count(DISTINCT location_key) AS n_reporting,
    n_reporting / n_locations AS coverage, max({day("date")}) AS last_date
FROM pairs LEFT JOIN (SELECT * FROM located WHERE value IS NOT NULL) USING (country_code, indicator)
GROUP BY country_code, indicator, n_locations
"""

REPORTING_GAPS = f"""
WITH {DATED_CTE},
days AS (SELECT DISTINCT location_key, date FROM dated)
SELECT d.location_key, min(d.date) AS first_date, max(d.date) AS last_date, count(*) AS n_days,
    coalesce(max(d.date - earlier.date - 1), 0)::INT AS longest_pause_days,
    ((SELECT max(date) FROM days) - last_date)::INT AS silent_days
FROM days d ASOF LEFT JOIN days earlier ON d.location_key = earlier.location_key AND d.date > earlier.date
GROUP BY d.location_key
"""

REPORTING_DELAYS = f"""
WITH {FACTS_CTE}
SELECT source, date_trunc('week', created_at)::DATE AS week_start, count(*) AS n_facts,
    count(*) FILTER (delay > 7) AS n_late, quantile_cont(delay, 0.5) AS median_days,
    quantile_cont(delay, 0.95) AS p95_days, max(delay)::INT AS max_days
FROM (SELECT *, created_at::DATE - {day("date")} AS delay FROM _stored_facts)
WHERE delay IS NOT NULL GROUP BY 1, 2
"""

HIERARCHY_RECONCILIATION = f"""
WITH {LATEST_CTE},
parts AS (
    SELECT regexp_replace(location_key, '_[^_]*$', '') AS parent_key, indicator,
        count(*) AS n_children, sum(value) AS children_total
    FROM latest WHERE contains(location_key, '_') AND indicator IN ({NAMED_INDICATORS_SQL}) GROUP BY ALL)
SELECT parts.*, value AS parent_value, value - children_total AS difference
FROM parts LEFT JOIN latest ON location_key = parent_key AND latest.indicator = parts.indicator
"""
