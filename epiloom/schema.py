"""Column names, constants and table schemas shared across the library."""

# Columns of a wide snapshot that identify a report. Every other column is an indicator.
ID_COLUMNS = ("location_key", "date", "latitude", "longitude")
REQUIRED_COLUMNS = ("location_key", "date")
# Snapshot columns that hold strings rather than numbers.
SNAPSHOT_TEXT_COLUMNS = (
    *REQUIRED_COLUMNS,
    "place_name",
    "area_code",
    "country_name",
    "remarks",
)

FACT_COLUMNS = (*ID_COLUMNS, "indicator", "value")
AUDIT_COLUMNS = (
    "created_at",
    "updated_at",
    "record_id",
    "commit_dt",
    "user_id",
    "source",
)
# Merge key used to match corrections to facts. The date is compared as a string.
FACT_KEY = ("location_key", "date", "indicator")

# Indicators that the reports and access policies reference by name.
MALE_CASES = "cumulative_confirmed_male"
FEMALE_CASES = "cumulative_confirmed_female"
VACCINATED = "cumulative_persons_fully_vaccinated"
MALE_POPULATION = "population_male"
FEMALE_POPULATION = "population_female"

CASE_INDICATORS = (MALE_CASES, FEMALE_CASES)
REPORT_INDICATORS = (*CASE_INDICATORS, VACCINATED)
POPULATION_INDICATORS = (MALE_POPULATION, FEMALE_POPULATION)
NAMED_INDICATORS = (*REPORT_INDICATORS, *POPULATION_INDICATORS)

# Default allowlist of users who may overwrite the stored table. Callers can override it.
PERMITTED_USERS = ("user_123", "admin")

# The two manager groups used by the row-level security policies and the column mask.
GROUP_A = "gestor_a"
GROUP_B = "gestor_b"

# Fixed schemas of the named tables. The wide snapshot is omitted because its columns can vary.
TABLE_SCHEMAS = {
    "stored_facts": (
        "record_id bigint, location_key string, date string, latitude double, longitude double,"
        " indicator string, value double, created_at timestamp, updated_at timestamp,"
        " commit_dt timestamp, user_id string, source string"
    ),
    "fact_changes": (
        "change_id bigint, op string, location_key string, date string, latitude double,"
        " longitude double, indicator string, value double, changed_at timestamp,"
        " received_at timestamp, user_id string, source string"
    ),
    "feed_lines": "file_name string, line_no int, line string, arrived_at timestamp",
    "gazetteer": (
        "city_id bigint, city string, lat double, lng double, country string,"
        " country_code string, population bigint"
    ),
    "country_population": "country string, population bigint",
    "secured_records": (
        "id bigint, region string, indicator string, value int, sensitive_data string"
    ),
    "group_members": "principal string, group_name string",
    "group_grants": "group_name string, grant_type string, target string",
    "run_log": (
        "event_id bigint, run_id bigint, stage string, user_id string, source string,"
        " status string, started_at timestamp, elapsed_s double, n_rows bigint, n_cols int,"
        " message string"
    ),
    "access_log": (
        "event_id bigint, event_time timestamp, received_at timestamp, principal string,"
        " action string, secured_id bigint, key_name string, outcome string"
    ),
}
