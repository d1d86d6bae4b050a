"""Brute-force DuckDB reference SQL for the ``geography`` queries."""

from epiloom.plans.common_sql import (
    CITIES_CTE,
    FACTS_CTE,
    MATCHED_CTE,
    HAS_VALID_COORDINATES,
    REPORT_INDICATORS_SQL,
    rounded,
)

GEO_MATCH_AUDIT = f"""
WITH {FACTS_CTE}, {CITIES_CTE},
counted AS (
    SELECT indicator, value, latitude IS NULL OR longitude IS NULL AS unlocated,
        (SELECT count(*) FROM cities WHERE lat = latitude AND lng = longitude) AS exact,
        (SELECT count(*) FROM cities WHERE lat = near_lat AND lng = near_lng) AS near
    FROM (SELECT *, {rounded("latitude")} AS near_lat, {rounded("longitude")} AS near_lng FROM _stored_facts)
    WHERE indicator IN ({REPORT_INDICATORS_SQL}))
SELECT indicator,
    CASE WHEN unlocated THEN 'no_coordinates' WHEN exact = 1 THEN 'one_city' WHEN exact > 1 THEN 'many_cities'
        WHEN near > 0 THEN 'only_if_rounded' ELSE 'no_city' END AS outcome,
    count(*) AS n_facts, coalesce(sum(value) FILTER (value > 0), 0) AS total, sum(exact)::BIGINT AS n_matches
FROM counted GROUP BY ALL
"""

NEAREST_CITY = f"""
WITH points AS (SELECT DISTINCT latitude, longitude FROM stored_facts WHERE {HAS_VALID_COORDINATES}),
pairs AS (
    SELECT latitude, longitude, city_id, country, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(lat - latitude) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lng - longitude) / 2) ^ 2))) AS distance_km
    FROM points JOIN (SELECT * FROM gazetteer WHERE isfinite(lat + lng) AND abs(lat) <= 90 AND abs(lng) <= 180)
        ON lat BETWEEN latitude - 1 AND latitude + 1
    WHERE distance_km <= 50
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY latitude, longitude) + 0.000001)
SELECT * FROM points LEFT JOIN pairs USING (latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY city_id) = 1
"""

COUNTRY_TOTALS_BY_MATCH = f"""
WITH {MATCHED_CTE},
taken AS (SELECT DISTINCT record_id, latitude, longitude, indicator, value FROM counted),
first_cities AS (SELECT * FROM cities QUALIFY city_id = min(city_id) OVER (PARTITION BY lat, lng))
SELECT 'exact' AS match, country, indicator, sum(value) AS total FROM counted GROUP BY ALL
UNION ALL SELECT 'rounded', country, indicator, sum(value)
    FROM taken LEFT JOIN first_cities ON lat = {rounded("latitude")} AND lng = {rounded("longitude")} GROUP BY ALL
UNION ALL SELECT 'nearest', country, indicator, sum(value)
    FROM taken LEFT JOIN ({NEAREST_CITY}) USING (latitude, longitude) GROUP BY ALL
"""

GEO_DENSITY_GRID = f"""
WITH {FACTS_CTE}
SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lng, count(*) AS n_rows,
    count(value) AS n_values, count(DISTINCT location_key) AS n_locations,
    count(*) / sum(count(*)) OVER () AS row_share
FROM _stored_facts WHERE {HAS_VALID_COORDINATES} GROUP BY 1, 2
"""

GEO_HOTSPOT_CLUSTERS = f"""
WITH RECURSIVE cells AS (
    SELECT floor(2 * latitude)::INT AS cell_y,
        CASE WHEN longitude = 180 THEN -360 ELSE floor(2 * longitude)::INT END AS cell_x,
        count(DISTINCT location_key) AS n_locations
    FROM stored_facts WHERE location_key IS NOT NULL AND {HAS_VALID_COORDINATES} GROUP BY 1, 2),
neighbours AS (
    SELECT a.cell_y AS y, a.cell_x AS x, b.cell_y AS next_y, b.cell_x AS next_x FROM cells a, cells b
    WHERE abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) IN (0, 1, 719)),
reached AS (
    SELECT cell_y, cell_x, cell_y AS y, cell_x AS x FROM cells
    UNION SELECT cell_y, cell_x, next_y, next_x FROM reached JOIN neighbours USING (y, x))
SELECT cell_y, cell_x, n_locations, min(y) AS cluster_y, first(x ORDER BY y, x) AS cluster_x,
    count(*) AS cluster_cells
FROM cells JOIN reached USING (cell_y, cell_x) GROUP BY ALL
"""
