"""DuckDB SQL equivalents of the ``steps`` queries, except those that generate timestamps or IDs."""

from epiloom.plans.common_sql import (
    CASE_INDICATORS_SQL,
    FACTS_CTE,
    MATCHED_CTE,
    REPORT_INDICATORS_SQL,
    SNAPSHOT_CTE,
    SNAPSHOT_COLUMNS_CTE,
    day,
    number,
    rounded,
    stripped,
)
from epiloom.plans.loading_sql import ROWS_WITH_NULLS, VALIDATE_SNAPSHOT
from epiloom.plans.profiling_sql import (
    INDICATOR_STATS,
    NUMBER_PROFILE,
    TEXT_PROFILE,
    TIME_PROFILE,
)
from epiloom.plans.reports_sql import FEMALE_CASES_FILTER, MALE_CASES_FILTER
from epiloom.sources.inline import DEFAULT_POPULATIONS

_FACT_COLUMNS = "location_key, date, latitude, longitude, indicator, value"
_SELECT_ALL_FACTS = (
    f"WITH {FACTS_CTE} SELECT record_id, {_FACT_COLUMNS} FROM _stored_facts"
)
_VACCINATED = "'cumulative_persons_fully_vaccinated'"

SCAN_TABLE = f"WITH {FACTS_CTE} SELECT * FROM _stored_facts"
SINK_OVERWRITE = SCAN_TABLE

TABLE_SHAPE = f"""
WITH {SNAPSHOT_CTE}, {SNAPSHOT_COLUMNS_CTE}
SELECT 'extract' AS stage, count(*) AS n_rows, (SELECT count(*) FROM snapshot_columns)::INT AS n_cols
FROM snapshot_wide
UNION ALL SELECT 'transform', count(*), 6 FROM long_facts
"""

REQUIRED_COLUMNS = (
    f"SELECT column_name, present, n_missing FROM ({VALIDATE_SNAPSHOT}) WHERE required"
)

HAS_NULLS = f"""
SELECT count(*) > 0 AS has_nulls, count(*) AS n_incomplete_rows, (SELECT count(*) FROM snapshot_wide) AS n_rows
FROM ({ROWS_WITH_NULLS})
"""

STRIP_TEXT = (
    f"SELECT location_key, {stripped('location_key')} AS stripped FROM snapshot_wide"
)
LOWER_TEXT = f"SELECT location_key, lower({stripped('location_key')}) AS normalised FROM snapshot_wide"
COERCE_NUMERIC = f"WITH {SNAPSHOT_CTE} SELECT cell, {number('cell')} AS value, count(*) AS n_cells FROM cells GROUP BY cell"
UNPIVOT_INDICATORS = f"WITH {SNAPSHOT_CTE} SELECT * FROM unpivoted"
RENAME_COLUMN = f"SELECT * RENAME (indicator AS variable) FROM ({_SELECT_ALL_FACTS})"
DISTINCT_ROWS = f"SELECT DISTINCT {_FACT_COLUMNS} FROM ({_SELECT_ALL_FACTS})"
LINEAGE_COLUMNS = (
    f"SELECT *, 'user_123' AS user_id, 'API' AS source FROM ({_SELECT_ALL_FACTS})"
)

PROFILE_NUMERIC = f"WITH {FACTS_CTE} {NUMBER_PROFILE}"
PROFILE_CATEGORICAL = f"WITH {FACTS_CTE} {TEXT_PROFILE}"
PROFILE_TIMESTAMP = f"WITH {FACTS_CTE} {TIME_PROFILE}"

FILTER_HAS_COORDINATES = (
    f"{_SELECT_ALL_FACTS} WHERE latitude IS NOT NULL AND longitude IS NOT NULL"
)
FILTER_INDICATOR_IN = (
    f"{_SELECT_ALL_FACTS} WHERE indicator IN ({REPORT_INDICATORS_SQL})"
)
FILTER_INDICATOR_NOT_IN = (
    f"{_SELECT_ALL_FACTS} WHERE indicator IS DISTINCT FROM {_VACCINATED}"
)
FILTER_INDICATOR_EQUALS = f"{_SELECT_ALL_FACTS} WHERE indicator = {_VACCINATED}"
FILTER_POSITIVE = f"{_SELECT_ALL_FACTS} WHERE value > 0"
PARSE_DATE = f"SELECT date, {day('date')} AS day, count(*) AS n_rows FROM stored_facts GROUP BY date"

ROUND_COORDINATES = f"""
SELECT DISTINCT latitude, longitude, {rounded("latitude")} AS lat, {rounded("longitude")} AS lng
FROM ({FILTER_HAS_COORDINATES})
"""

JOIN_GAZETTEER = f"""
WITH {MATCHED_CTE} SELECT record_id, {_FACT_COLUMNS}, city_id, city, country, country_code, population FROM matched
"""

SUM_BY_INDICATOR = f"WITH {MATCHED_CTE} SELECT indicator, sum(value) AS value FROM counted GROUP BY indicator"

PIVOT_BY_DATE = f"""
WITH {MATCHED_CTE}
SELECT {day("date")} AS date, sum(value) {MALE_CASES_FILTER} AS cumulative_confirmed_male,
    sum(value) {FEMALE_CASES_FILTER} AS cumulative_confirmed_female,
    sum(value) FILTER (indicator = {_VACCINATED}) AS cumulative_persons_fully_vaccinated
FROM counted WHERE counted.date IS NOT NULL GROUP BY 1
"""

MEAN_BY_COUNTRY = f"""
WITH {MATCHED_CTE}
SELECT country, indicator, avg(value) AS value FROM counted WHERE country IS NOT NULL GROUP BY ALL
"""

SUM_BY_COUNTRY = f"""
WITH {MATCHED_CTE}
SELECT country, sum(value) AS value FROM counted
WHERE country IS NOT NULL AND indicator = {_VACCINATED} GROUP BY country
"""

JOIN_POPULATION = (
    f"SELECT * FROM ({SUM_BY_COUNTRY}) JOIN country_population USING (country)"
)

INLINE_TABLE = f"""
SELECT country, value, population::BIGINT AS population FROM ({SUM_BY_COUNTRY})
FULL JOIN (VALUES {", ".join(map(repr, DEFAULT_POPULATIONS.items()))}) listed(country, population) USING (country)
"""

UNSTACK_INDICATORS = f"""
WITH {MATCHED_CTE}
SELECT country, avg(value) {FEMALE_CASES_FILTER} AS cumulative_confirmed_female, avg(value) {MALE_CASES_FILTER} AS cumulative_confirmed_male
FROM counted WHERE country IS NOT NULL AND indicator IN ({CASE_INDICATORS_SQL}) GROUP BY country
"""

FILL_MISSING = (
    f"SELECT country, coalesce(COLUMNS('cumulative_.*'), 0) FROM ({UNSTACK_INDICATORS})"
)
SORT_BY_LAST_COLUMN = (
    f"SELECT * FROM ({FILL_MISSING}) ORDER BY cumulative_confirmed_male DESC, country"
)
SORT_BY_VALUE = f"SELECT * FROM ({SUM_BY_COUNTRY}) ORDER BY value DESC, country"
SORT_BY_GROUP_KEY = f"SELECT * FROM ({INDICATOR_STATS}) ORDER BY indicator"

RANK_COUNTRIES = f"""
SELECT *, (row_number() OVER (ORDER BY value DESC, country) - 1)::INT AS position FROM ({SUM_BY_COUNTRY})
"""

FORMAT_VALUES = f"""
SELECT *, printf('%.0f', value) AS whole, printf('%.1f', value) AS one_decimal,
    format('{{:,.0f}}', value) AS grouped
FROM ({MEAN_BY_COUNTRY})
"""

LABEL_INDICATORS = f"""
SELECT *, replace(indicator, 'cumulative_confirmed_', '') AS label FROM ({SUM_BY_INDICATOR})
"""
