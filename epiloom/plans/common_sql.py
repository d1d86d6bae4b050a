"""SQL fragments shared by the DuckDB reference queries.

Each ``*_CTE`` constant is a list of common table expressions. The CTE ``_name`` is the table ``name``
deduplicated, with NaN replaced by null and timestamps converted to timezone-naive UTC.
"""

CASE_INDICATORS_SQL = "'cumulative_confirmed_male', 'cumulative_confirmed_female'"
REPORT_INDICATORS_SQL = f"{CASE_INDICATORS_SQL}, 'cumulative_persons_fully_vaccinated'"
NAMED_INDICATORS_SQL = (
    f"{REPORT_INDICATORS_SQL}, 'population_male', 'population_female'"
)
IS_LOCALITY = "regexp_full_match(location_key, '[^_]*_[^_]*_[^_]*')"
COUNTRY_CODE = "split_part(location_key, '_', 1)"
HAS_VALID_COORDINATES = (
    "isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180"
)


def missing(expr: str) -> str:
    return f"""({expr} IS NULL OR {expr} IN (
        '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))"""


def text(expr: str) -> str:
    return f"CASE WHEN NOT {missing(expr)} THEN {expr} END"


def number(expr: str) -> str:
    pattern = r"[\t-\r ]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))[\t-\r ]*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def stripped(expr: str) -> str:
    whitespace = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def day(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        AND {expr} NOT LIKE '0000%' THEN TRY_CAST({expr} AS DATE) END"""


def rounded(coordinate: str) -> str:
    """Return SQL that rounds a double to two decimal places based on its decimal string representation."""
    decimal = f"TRY_CAST(CAST({coordinate} AS VARCHAR) AS DECIMAL(38, 20))"
    return (
        f"coalesce(CAST(CAST(round({decimal}, 2) AS VARCHAR) AS DOUBLE), {coordinate})"
    )


def build_cleaned_cte(
    table: str, double_cols: tuple[str, ...] = (), timestamp_cols: tuple[str, ...] = ()
) -> str:
    replacements = [
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in double_cols
    ]
    replacements += [
        f"make_timestamp(epoch_us({name})) AS {name}" for name in timestamp_cols
    ]
    return f"_{table} AS (SELECT DISTINCT * REPLACE ({', '.join(replacements)}) FROM {table})"


FACTS_CTE = build_cleaned_cte(
    "stored_facts",
    ("latitude", "longitude", "value"),
    ("created_at", "updated_at", "commit_dt"),
)
CHANGES_CTE = build_cleaned_cte(
    "fact_changes", ("latitude", "longitude", "value"), ("changed_at", "received_at")
)
RUN_LOG_CTE = build_cleaned_cte("run_log", ("elapsed_s",), ("started_at",))
ACCESS_LOG_CTE = build_cleaned_cte("access_log", (), ("event_time", "received_at"))

CITIES_CTE = f"""{build_cleaned_cte("gazetteer", ("lat", "lng"))},
cities AS (SELECT * REPLACE ({rounded("lat")} AS lat, {rounded("lng")} AS lng) FROM _gazetteer)"""

# Left join facts that have coordinates to cities: one row per match, or null city columns if unmatched.
MATCHED_CTE = f"""{FACTS_CTE}, {CITIES_CTE},
matched AS (
    SELECT f.*, c.* EXCLUDE (lat, lng) FROM _stored_facts f
    LEFT JOIN cities c ON f.latitude = c.lat AND f.longitude = c.lng
    WHERE f.latitude IS NOT NULL AND f.longitude IS NOT NULL),
counted AS (SELECT * FROM matched WHERE value > 0 AND indicator IN ({REPORT_INDICATORS_SQL}))"""

DATED_CTE = f"""{FACTS_CTE},
dated AS (
    SELECT * REPLACE ({day("date")} AS date) FROM _stored_facts
    WHERE location_key IS NOT NULL AND value IS NOT NULL AND {day("date")} IS NOT NULL)"""

DAILY_CTE = f"""{DATED_CTE},
daily AS (
    SELECT location_key, indicator, date, value FROM dated
    QUALIFY row_number() OVER (PARTITION BY location_key, indicator, date ORDER BY record_id DESC) = 1)"""

LATEST_CTE = f"""{DATED_CTE},
latest AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY location_key, indicator ORDER BY date DESC, record_id DESC) = 1),
places AS (
    SELECT location_key, {COUNTRY_CODE} AS country_code, max(date) AS last_date,
        max(value) FILTER (indicator = 'cumulative_confirmed_male') AS male,
        max(value) FILTER (indicator = 'cumulative_confirmed_female') AS female,
        max(value) FILTER (indicator = 'cumulative_persons_fully_vaccinated') AS vaccinated,
        max(value) FILTER (indicator = 'population_male') AS men,
        max(value) FILTER (indicator = 'population_female') AS women
    FROM latest WHERE indicator IN ({NAMED_INDICATORS_SQL}) GROUP BY location_key)"""

RATES_CTE = f"""{LATEST_CTE},
rates AS (
    SELECT country_code, (male + female) / (men + women) AS case_rate,
        vaccinated / (men + women) AS vaccination_rate, men / (men + women) AS male_share
    FROM places
    WHERE {IS_LOCALITY} AND male > 0 AND female > 0 AND vaccinated > 0 AND men > 0 AND women > 0
        AND case_rate <= 1 AND vaccination_rate <= 1)"""

# Select list that builds typed facts from location_key, date, latitude, longitude, indicator and cell.
TYPED_FACT_COLUMNS = f"""lower({stripped(text("location_key"))}) AS location_key, {text("date")} AS date,
    {number("latitude")} AS latitude, {number("longitude")} AS longitude,
    indicator, {number("cell")} AS value"""

SNAPSHOT_CTE = f"""cells AS (
    SELECT * FROM snapshot_wide UNPIVOT INCLUDE NULLS (
        cell FOR indicator IN (COLUMNS(* EXCLUDE (location_key, date, latitude, longitude))))),
unpivoted AS (SELECT {TYPED_FACT_COLUMNS} FROM cells),
long_facts AS (SELECT DISTINCT * FROM unpivoted)"""

SNAPSHOT_COLUMNS_CTE = """snapshot_columns AS (
    SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE snapshot_wide))"""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'

FEED_CTE = f"""split_lines AS (
    SELECT file_name, line_no, line, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
        CASE WHEN regexp_full_match(line || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)*') THEN [
            CASE WHEN starts_with(f, '"') THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END
            FOR f IN regexp_extract_all(line || ',', '(?:{_CSV_FIELD_PATTERN}),')] END AS fields
    FROM (SELECT DISTINCT * FROM feed_lines)),
usable AS (
    SELECT file_name, arrived_at, fields AS header FROM split_lines
    WHERE line_no = 1 AND list_unique(fields) = len(fields)
        AND list_has_all(fields, ['location_key', 'date', 'latitude', 'longitude'])),
data_lines AS (
    SELECT file_name, line_no, header, fields, coalesce(len(fields) <= len(header), false) AS good,
        fields[list_position(header, 'location_key')] AS location_key,
        fields[list_position(header, 'date')] AS date,
        fields[list_position(header, 'latitude')] AS latitude,
        fields[list_position(header, 'longitude')] AS longitude
    FROM split_lines LEFT JOIN usable USING (file_name) WHERE line_no <> 1 AND line <> ''),
feed_cells AS (
    SELECT *, fields[list_position(header, indicator)] AS cell
    FROM (SELECT *, unnest(header) AS indicator FROM data_lines WHERE good)),
file_facts AS (
    SELECT DISTINCT file_name, {TYPED_FACT_COLUMNS} FROM feed_cells
    WHERE indicator NOT IN ('location_key', 'date', 'latitude', 'longitude'))"""

APPLICABLE_CHANGES_CTE = f"""{CHANGES_CTE},
applicable AS (
    SELECT * FROM _fact_changes WHERE op IN ('upsert', 'delete')
        AND location_key IS NOT NULL AND date IS NOT NULL AND indicator IS NOT NULL)"""

IS_LATEST_CHANGE = """row_number() OVER (
    PARTITION BY location_key, date, indicator ORDER BY changed_at DESC, change_id DESC) = 1"""

READERS_CTE = """readers AS (
    SELECT principal,
        principal IN (SELECT principal FROM group_members WHERE group_name = 'gestor_a') AS in_a,
        principal IN (SELECT principal FROM group_members WHERE group_name = 'gestor_b') AS in_b
    FROM (VALUES ('only_a'), ('only_b'), ('a_and_b'), ('no_group')) probes(principal))"""

POLICY_A_FILTER = (
    "indicator = CASE WHEN in_a THEN 'population_female' ELSE 'population_male' END"
)
POLICY_B_PREDICATE = "(in_b OR indicator = 'population_male')"
