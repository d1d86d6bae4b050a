"""DuckDB SQL equivalents of the ``reports`` queries."""

from epiloom.plans.common_sql import (
    CASE_INDICATORS_SQL,
    CITIES_CTE,
    IS_LOCALITY,
    LATEST_CTE,
    MATCHED_CTE,
    RATES_CTE,
    REPORT_INDICATORS_SQL,
    day,
)

MALE_CASES_FILTER = "FILTER (indicator = 'cumulative_confirmed_male')"
FEMALE_CASES_FILTER = "FILTER (indicator = 'cumulative_confirmed_female')"

ENRICH_WITH_GEO = f"""
WITH {MATCHED_CTE}
SELECT record_id, city_id, location_key, {day("date")} AS date, latitude, longitude, indicator, value,
    city, country
FROM matched WHERE indicator IN ({REPORT_INDICATORS_SQL})
"""

REPORT_CASES_BY_SEX = f"""
WITH {MATCHED_CTE}
SELECT indicator, split_part(indicator, '_', 3) AS label, sum(value) AS value,
    printf('%.0f', sum(value)) AS value_text
FROM counted WHERE indicator IN ({CASE_INDICATORS_SQL}) GROUP BY indicator
"""

REPORT_CASES_BY_DATE = f"""
WITH {MATCHED_CTE}
SELECT {day("date")} AS date, sum(value) {FEMALE_CASES_FILTER} AS cumulative_confirmed_female,
    sum(value) {MALE_CASES_FILTER} AS cumulative_confirmed_male
FROM counted WHERE indicator IN ({CASE_INDICATORS_SQL}) AND counted.date IS NOT NULL GROUP BY 1
"""

REPORT_COUNTRY_MATRIX = f"""
WITH {MATCHED_CTE}
SELECT country, coalesce(avg(value) {FEMALE_CASES_FILTER}, 0) AS cumulative_confirmed_female,
    coalesce(avg(value) {MALE_CASES_FILTER}, 0) AS cumulative_confirmed_male,
    (row_number() OVER (ORDER BY cumulative_confirmed_male DESC, country) - 1)::INT AS position,
    printf('%.1f', cumulative_confirmed_female) AS female_text,
    printf('%.1f', cumulative_confirmed_male) AS male_text
FROM counted WHERE indicator IN ({CASE_INDICATORS_SQL}) AND country IS NOT NULL GROUP BY country
"""

REPORT_VACCINATED_VS_POPULATION = f"""
WITH {MATCHED_CTE},
totals AS (
    SELECT country, sum(value) AS value FROM counted
    WHERE indicator = 'cumulative_persons_fully_vaccinated' GROUP BY country)
SELECT country, value, population, (row_number() OVER (ORDER BY value DESC, country) - 1)::INT AS position,
    format('{{:,.0f}}', value) AS value_text, format('{{:,}}', population) AS population_text
FROM totals JOIN country_population USING (country)
"""

CASES_BY_COUNTRY = f"""
WITH {MATCHED_CTE}
SELECT country, coalesce(sum(value) {MALE_CASES_FILTER}, 0) AS male_cases,
    coalesce(sum(value) {FEMALE_CASES_FILTER}, 0) AS female_cases, sum(value) AS total_cases
FROM counted WHERE indicator IN ({CASE_INDICATORS_SQL}) AND country IS NOT NULL GROUP BY country
"""

PER_CAPITA_RATES = f"""
WITH {LATEST_CTE}, {CITIES_CTE},
placed AS (
    SELECT indicator, value, country FROM latest JOIN cities ON latitude = lat AND longitude = lng
    WHERE {IS_LOCALITY} AND value > 0
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY city_id) = 1)
SELECT country, population, coalesce(sum(value) FILTER (indicator IN ({CASE_INDICATORS_SQL})), 0) AS cases,
    coalesce(sum(value) FILTER (indicator = 'cumulative_persons_fully_vaccinated'), 0) AS vaccinated,
    CASE WHEN population > 0 THEN cases / population END AS case_rate,
    CASE WHEN population > 0 THEN vaccinated / population END AS vaccination_rate
FROM country_population LEFT JOIN placed USING (country) GROUP BY country, population
"""

CASE_RATES_BY_SEX = f"""
WITH {LATEST_CTE}
SELECT country_code, count(*) AS n_locations, 100000 * sum(male) / sum(men) AS male_rate,
    100000 * sum(female) / sum(women) AS female_rate, male_rate / female_rate AS rate_ratio
FROM places WHERE {IS_LOCALITY} AND male > 0 AND female > 0 AND men > 0 AND women > 0
GROUP BY ROLLUP (country_code)
"""

VACCINATION_CASE_CORRELATION = f"""
WITH {RATES_CTE}
SELECT country_code, count(*) AS n_locations, avg(case_rate) AS mean_case_rate,
    avg(vaccination_rate) AS mean_vaccination_rate,
    CASE WHEN count(*) > 2 AND count(DISTINCT case_rate) > 1 AND count(DISTINCT vaccination_rate) > 1
        THEN corr(case_rate, vaccination_rate) END AS correlation
FROM rates GROUP BY country_code
"""

TOP_LOCATIONS_PER_COUNTRY = f"""
WITH {LATEST_CTE},
sick AS (
    SELECT country_code, location_key, greatest(male, 0) + greatest(female, 0) AS cases
    FROM places WHERE {IS_LOCALITY} AND cases > 0)
SELECT country_code,
    (row_number() OVER (PARTITION BY country_code ORDER BY cases DESC, location_key) - 1)::INT AS position,
    location_key, cases, cases / sum(cases) OVER (PARTITION BY country_code) AS country_share
FROM sick QUALIFY position < 10
"""
