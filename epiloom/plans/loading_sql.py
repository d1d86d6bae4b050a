"""DuckDB SQL equivalents of the ``loading`` queries."""

from epiloom.plans.common_sql import (
    FACTS_CTE,
    FEED_CTE,
    LATEST_CTE,
    SNAPSHOT_CTE,
    SNAPSHOT_COLUMNS_CTE,
    TYPED_FACT_COLUMNS,
    day,
    missing,
    number,
    text,
)

TRANSFORM_WIDE_TO_LONG = f"WITH {SNAPSHOT_CTE} SELECT * FROM long_facts"

VALIDATE_SNAPSHOT = f"""
WITH {SNAPSHOT_COLUMNS_CTE},
cells AS (SELECT * FROM snapshot_wide UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))),
gaps AS (SELECT column_name, count(*) AS n FROM cells WHERE {missing("cell")} GROUP BY 1),
names AS (SELECT column_name FROM snapshot_columns UNION VALUES ('location_key'), ('date'))
SELECT column_name, column_name IN ('location_key', 'date') AS required, place IS NOT NULL AS present,
    (SELECT count(*) FROM snapshot_wide) AS n_rows,
    CASE WHEN present THEN coalesce(n, 0) END AS n_missing,
    CASE WHEN NOT present THEN 'absent' WHEN n > 0 THEN 'has_missing' ELSE 'complete' END AS status
FROM names LEFT JOIN snapshot_columns USING (column_name) LEFT JOIN gaps USING (column_name)
"""

ROWS_WITH_NULLS = f"""
WITH {SNAPSHOT_COLUMNS_CTE},
flagged AS (
    SELECT location_key, date, [{missing("c")} FOR c IN cells] AS gaps
    FROM (SELECT location_key, date, list_value(*COLUMNS(*)) AS cells FROM snapshot_wide))
SELECT {text("location_key")} AS location_key, {text("date")} AS date,
    len([gap FOR gap IN gaps IF gap])::INT AS n_missing, column_name AS first_missing
FROM flagged JOIN snapshot_columns ON place = list_position(gaps, true)
"""

COERCION_LOSSES = f"""
WITH {SNAPSHOT_CTE}, {SNAPSHOT_COLUMNS_CTE},
kinds AS (
    SELECT indicator, cell, count(*) AS n,
        CASE WHEN {missing("cell")} THEN 'missing' WHEN {number("cell")} IS NULL THEN 'lost'
            ELSE 'numeric' END AS kind
    FROM cells GROUP BY indicator, cell)
SELECT column_name AS indicator,
    coalesce(sum(n) FILTER (kind = 'missing'), 0)::BIGINT AS n_missing,
    coalesce(sum(n) FILTER (kind = 'numeric'), 0)::BIGINT AS n_numeric,
    coalesce(sum(n) FILTER (kind = 'lost'), 0)::BIGINT AS n_lost,
    first(cell ORDER BY n DESC, cell) FILTER (kind = 'lost') AS top_lost
FROM snapshot_columns LEFT JOIN kinds ON column_name = indicator
WHERE column_name NOT IN ('location_key', 'date', 'latitude', 'longitude') GROUP BY column_name
"""

SNAPSHOT_DIFF = f"""
WITH {SNAPSHOT_CTE}, {LATEST_CTE},
incoming AS (
    SELECT location_key, indicator, max(value) AS new_value FROM unpivoted
    WHERE location_key IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT location_key, indicator,
    CASE WHEN value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS status,
    value AS old_value, new_value
FROM latest FULL JOIN incoming USING (location_key, indicator) WHERE value IS DISTINCT FROM new_value
"""

PARSE_FEED_FILES = (
    f"WITH {FEED_CTE} SELECT DISTINCT * EXCLUDE (file_name) FROM file_facts"
)

INCREMENTAL_LOAD = f"""
WITH {FEED_CTE}, {FACTS_CTE},
numbers AS (
    SELECT file_name, line_no, arrived_at, {TYPED_FACT_COLUMNS} FROM feed_cells JOIN usable USING (file_name)
    WHERE indicator NOT IN ('location_key', 'date', 'latitude', 'longitude')),
winners AS (
    SELECT location_key, day, latitude, longitude, indicator, value, file_name
    FROM (SELECT *, {day("date")} AS day FROM numbers)
    WHERE location_key IS NOT NULL AND day IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_key, day, indicator ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1)
SELECT location_key, date, latitude, longitude, indicator, value, source
FROM (SELECT *, {day("date")} AS day FROM _stored_facts) ANTI JOIN winners USING (location_key, day, indicator)
UNION ALL SELECT * REPLACE (day::VARCHAR AS day) FROM winners
"""

REJECTED_FEED_LINES = f"""
WITH {FEED_CTE}
SELECT file_name, l.line_no, l.line, CASE
    WHEN h.line IS NULL THEN 'no_header'
    WHEN h.fields IS NULL THEN 'broken_header'
    WHEN NOT list_has_all(h.fields, ['location_key', 'date', 'latitude', 'longitude']) THEN 'identifier_absent'
    WHEN list_unique(h.fields) < len(h.fields) THEN 'column_repeated'
    WHEN l.fields IS NULL THEN 'broken_quoting'
    WHEN len(l.fields) > len(h.fields) THEN 'too_many_fields' END AS reason
FROM split_lines l LEFT JOIN (SELECT * FROM split_lines WHERE line_no = 1) h USING (file_name)
WHERE reason IS NOT NULL AND (l.line_no = 1 OR l.line <> '')
"""

VALIDATE_FEED_FILES = f"""
WITH {FEED_CTE},
files AS (SELECT DISTINCT file_name, file_name IN (SELECT file_name FROM usable) AS usable FROM feed_lines)
SELECT file_name, usable, count(good) AS n_lines,
    CASE WHEN usable THEN count(*) FILTER (NOT good) END AS n_bad,
    CASE WHEN usable THEN count(*) FILTER (good AND len(fields) < len(header)) END AS n_short,
    CASE WHEN usable THEN count(*) FILTER (good AND {missing("location_key")}) END AS n_no_key,
    CASE WHEN usable THEN count(*) FILTER (good AND NOT {missing("date")} AND {day("date")} IS NULL)
        END AS n_bad_date
FROM files LEFT JOIN data_lines USING (file_name) GROUP BY file_name, usable
"""

FEED_SCHEMA_DRIFT = f"""
WITH {FEED_CTE},
named AS (SELECT file_name, arrived_at, unnest(header) AS column_name FROM usable)
SELECT column_name, count(*) AS n_files, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
    first(file_name ORDER BY arrived_at, file_name) AS first_file,
    (SELECT count(*) FROM feed_cells WHERE indicator = column_name AND NOT {missing("cell")}) AS n_filled
FROM named GROUP BY column_name
"""
