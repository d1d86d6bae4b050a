"""DuckDB SQL equivalents of the ``trends`` queries."""

from epiloom.plans.common_sql import (
    CASE_INDICATORS_SQL,
    COUNTRY_CODE,
    DAILY_CTE,
    IS_LOCALITY,
    LATEST_CTE,
    REPORT_INDICATORS_SQL,
)

LATEST_WIDE_SNAPSHOT = f"""
WITH {LATEST_CTE}
SELECT location_key, last_date, male AS cumulative_confirmed_male, female AS cumulative_confirmed_female,
    vaccinated AS cumulative_persons_fully_vaccinated, men AS population_male, women AS population_female
FROM places
"""

DAILY_NEW_CASES = f"""
WITH {DAILY_CTE}
SELECT *, value - lag(value) OVER w AS new_count, (date - lag(date) OVER w)::INT AS gap_days,
    coalesce(new_count < 0, false) AS fell
FROM daily WHERE indicator IN ({REPORT_INDICATORS_SQL}) WINDOW w AS (PARTITION BY location_key, indicator ORDER BY date)
"""

WEEKLY_CASE_TREND = f"""
WITH days AS (
    SELECT {COUNTRY_CODE} AS country_code, indicator, date, sum(new_count) AS new_cases
    FROM ({DAILY_NEW_CASES}) WHERE {IS_LOCALITY} AND indicator IN ({CASE_INDICATORS_SQL}) AND new_count IS NOT NULL
    GROUP BY ALL)
SELECT *, (SELECT sum(new_cases) FROM days p WHERE p.country_code = d.country_code
    AND p.indicator = d.indicator AND p.date BETWEEN d.date - 6 AND d.date) / 7 AS avg_7d
FROM days d
"""

CARRIED_FORWARD_TOTALS = f"""
WITH {DAILY_CTE},
used AS (SELECT * FROM daily WHERE {IS_LOCALITY} AND indicator IN ({REPORT_INDICATORS_SQL})),
calendar AS (
    SELECT location_key, indicator,
        unnest(generate_series(min(date), (SELECT max(date) FROM used), INTERVAL 1 DAY))::DATE AS date
    FROM used GROUP BY location_key, indicator)
SELECT split_part(c.location_key, '_', 1) AS country_code, c.indicator, c.date, sum(value) AS total,
    count(*) AS n_locations, count(*) FILTER (u.date = c.date) AS n_fresh
FROM calendar c ASOF JOIN used u
    ON c.location_key = u.location_key AND c.indicator = u.indicator AND c.date >= u.date
GROUP BY ALL
"""
