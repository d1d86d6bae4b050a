"""DuckDB SQL equivalents of the exact (non-approximate) ``profiling`` queries."""

from epiloom.plans.common_sql import FACTS_CTE, IS_LOCALITY, SNAPSHOT_CTE


def distribution_stats_sql(expr: str) -> str:
    return f"""avg({expr}) AS mean, stddev_samp({expr}) AS std, min({expr}) AS min_value,
    quantile_cont({expr}, 0.25) AS q25, quantile_cont({expr}, 0.5) AS q50,
    quantile_cont({expr}, 0.75) AS q75, max({expr}) AS max_value"""


TEXT_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, coalesce(sum(k), 0)::BIGINT AS n, count(*) AS n_distinct,
        first(t ORDER BY k DESC, t) AS top, max(k) AS freq
    FROM (SELECT {name} AS t, count(*) AS k FROM _stored_facts WHERE t IS NOT NULL GROUP BY t)"""
    for name in ("location_key", "date", "indicator", "user_id", "source")
)

NUMBER_PROFILE = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count({name}) AS n, {distribution_stats_sql(f'{name}::DOUBLE')} FROM _stored_facts"
    for name in ("record_id", "latitude", "longitude", "value")
)

TIME_PROFILE = " UNION ALL ".join(f"""SELECT * EXCLUDE (std) FROM (
        SELECT '{name}' AS column_name, count({name}) AS n, {distribution_stats_sql(f"epoch_us({name}) / 1e6")}
        FROM _stored_facts)""" for name in ("created_at", "updated_at", "commit_dt"))

SUMMARIZE_TABLE = f"""
WITH {FACTS_CTE}
({TEXT_PROFILE}) UNION ALL BY NAME ({NUMBER_PROFILE}) UNION ALL BY NAME ({TIME_PROFILE})
"""

INDICATOR_STATS = f"""
WITH {FACTS_CTE}
SELECT indicator, avg(value) AS mean, coalesce(sum(value), 0) AS total, count(value) AS n_values
FROM _stored_facts GROUP BY indicator
"""

PROFILE_INDICATORS = f"""
SELECT indicator, count(*) AS n_rows, count(v) AS n_values, count(*) FILTER (v = 0) AS n_zero,
    count(*) FILTER (v < 0) AS n_negative, {distribution_stats_sql("v")}
FROM (SELECT indicator, CASE WHEN isfinite(value) THEN value END AS v FROM stored_facts)
GROUP BY indicator
"""

PREVIEW_ROWS = f"""
WITH {FACTS_CTE}
SELECT (row_number() OVER (
        ORDER BY location_key NULLS LAST, date NULLS LAST, indicator NULLS LAST, record_id) - 1)::INT
        AS position,
    record_id, location_key, date, indicator, value
FROM _stored_facts ORDER BY position LIMIT 5
"""

INDICATOR_CORRELATIONS = f"""
WITH {SNAPSHOT_CTE},
localities AS (
    SELECT location_key, indicator, max(value) AS value FROM unpivoted
    WHERE {IS_LOCALITY} AND isfinite(value) GROUP BY ALL),
pairs AS (
    SELECT a.indicator AS indicator_a, b.indicator AS indicator_b,
        a.value / greatest(max(abs(a.value)) OVER pair, 1e-300) AS x,
        b.value / greatest(max(abs(b.value)) OVER pair, 1e-300) AS y
    FROM localities a JOIN localities b ON a.location_key = b.location_key AND a.indicator < b.indicator
    WINDOW pair AS (PARTITION BY a.indicator, b.indicator))
SELECT indicator_a, indicator_b, count(*) AS n_locations,
    CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y)
        THEN CASE WHEN abs(corr(x, y)) < 1e-6 THEN 0 ELSE corr(x, y) END END AS correlation
FROM pairs GROUP BY indicator_a, indicator_b
"""
