"""Small test tables in which nearly every value is an edge case.

All data is synthetic, including the malformed lines and the "sensitive" texts.
Keys and dates have low cardinality so that duplicates, ties and conflicts are common.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from epiloom.schema import TABLE_SCHEMAS, NAMED_INDICATORS, REPORT_INDICATORS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
NAN, INF = math.nan, math.inf
START_TIME = datetime(2021, 3, 28, 23, 50, tzinfo=UTC)

LOCATION_KEYS = [
    None,
    "",
    "_",
    "__",
    "xa",
    "XA",
    "xa_r1",
    "xa_r1_",
    "xa_r1_1_1",
    "é_r_1",
    "😀_r_1",
    "～_r_1",
    *(f"{country}_r1_{n}" for country in ("xa", "xb") for n in range(12)),
]
VALID_DATES = [
    *(f"2021-03-{day:02}" for day in range(1, 22)),
    "2021-3-5",
    "2021-03-5",
    "2021-4-1",
    "2020-02-29",
]
INVALID_DATES = [
    "",
    "2021-02-30",
    "2021-03-05 ",
    "2021-03-05\n",
    "21-03-05",
    "2021-03",
    "٢٠٢١-03-05",
    "0000-01-01",
]
COORDINATES = [
    (1.01, 2.68),
    (1.005, 2.675),
    (-1.01, -0.0),
    (0.0, 0.0),
    (10.5, 179.99),
    (10.5, -179.99),
    (10.6, 180.0),
    (10.9, -180.0),
    (90.0, 5.0),
    (89.9, -170.0),
    (-90.0, 0.0),
    (90.01, 0.0),
    (5.0, 181.0),
    (INF, 1.0),
    (-0.5, -0.25),
    (30.0, 30.0),
    (30.004, 29.996),
    (30.3, 30.3),
    (30.6, 30.9),
    (None, 1.0),
    (1.0, None),
    (NAN, NAN),
    (NAN, 2.68),
    (None, None),
]
CELLS = [
    None,
    None,
    "",
    "NA",
    "na",
    "#N/A N/A",
    " ",
    " NA",
    "7",
    "007",
    "7.0",
    " 7\t",
    "-0",
    "0",
    ".5",
    "6.",
    ".",
    "1e3",
    "1E-2",
    "1e",
    "+4",
    "-3",
    "1,204",
    "1d",
    "0x1F",
    "1_000",
    "٣٤",
    "Inf",
    "-infinity",
    "NAN",
    "1e999",
    "\u00a07",
    'say "hi",\nthen\r\nleave\r',
    "back\\slash",
    "#7",
]
RAW_KEYS = [
    None,
    "NA",
    "na",
    "",
    " ",
    "XA",
    " xa\u2003",
    "\u00a0Xa\t",
    "XA_R1_1",
    "É_R_1",
    "xb_r1_2",
]
HEADERS = [
    "location_key,date,latitude,longitude,a,b",
    'b,longitude,"date","a, ""x""",latitude,location_key',
    "location_key,date,latitude,longitude",
    "location_key,date,latitude,longitude,a,",
    "location_key,date,latitude,longitude,a,A",
    "location_key,date,latitude,longitude,a,a",
    'location_key,date,latitude,longitude,"a',
    "Location_key,date,latitude,longitude,a",
    "",
]
FIELDS = [
    "",
    "NA",
    " XA ",
    "xa",
    "2021-3-5",
    "2021-02-30",
    "1.5",
    "7",
    '"7"',
    '""',
    '"a,b"',
    '"a""b"',
    'a"b',
    '"open',
    '"a"b',
    ' "a"',
    '"a""',
    '""""',
]
PRINCIPALS = [None, "only_a", "only_b", "a_and_b", "no_group", "Only_A", "ana"]
GROUPS = [
    "gestor_a",
    "gestor_b",
    "Gestor_A",
    "auditors",
    *(f"team_{n}" for n in range(5)),
]
REGIONS = [None, "SP", "SP", "RJ", "sp", "SP ", "KV"]
USERS = ["admin", "user_123", "Admin", "guest"]
SOURCES = [None, "API", "API", "api", "bulk"]


def write(folder: Path, seed: int = 5, empty: bool = False) -> str:
    """Write each table to ``folder`` as two Parquet files, or as one file with no rows if ``empty`` is set."""
    for name, table in _generate_tables(random.Random(seed)).items():
        (folder / f"{name}.parquet").mkdir()
        midpoint = table.num_rows // 2
        for index, part in enumerate(
            [table[:0]] if empty else [table[:midpoint], table[midpoint:]]
        ):
            pq.write_table(part, folder / f"{name}.parquet" / f"part-{index}.parquet")
    return str(folder)


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [column.split() for column in TABLE_SCHEMAS[name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _generate_tables(rng: random.Random) -> dict[str, pa.Table]:
    choice = rng.choice

    def random_timestamp(*minute_offsets: int) -> datetime:
        return START_TIME + timedelta(
            minutes=choice(minute_offsets), microseconds=choice([0, 0, -1, 1])
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    day, month = 24 * 60, 31 * 24 * 60
    rows_by_table = {
        "stored_facts": [
            _random_fact(rng, record_id, random_timestamp(0, day))
            for record_id in rng.sample(range(-50, 2**40), 6000)
        ],
        "fact_changes": add_duplicates(
            [
                (
                    change_id,
                    choice(["upsert"] * 4 + ["delete", "delete", "UPSERT"]),
                    choice(LOCATION_KEYS[:8]),
                    choice([None, *VALID_DATES[3:6], "2021-3-5", INVALID_DATES[1]]),
                    *choice(COORDINATES),
                    choice(["other", NAMED_INDICATORS[0]]),
                    choice([None, NAN, -1.0, 0.0, 5.0]),
                    random_timestamp(0, 10, day, month),
                    random_timestamp(day, month, 2 * month),
                    choice([None, *USERS]),
                    choice(SOURCES),
                )
                for change_id in range(400)
            ]
        ),
        "feed_lines": add_duplicates(
            [
                (
                    f"drop_{file_no}.csv",
                    line_no,
                    line,
                    START_TIME + timedelta(days=file_no % 4),
                )
                for file_no, header in enumerate([*HEADERS, *HEADERS[:2], None])
                for line_no, line in enumerate(
                    [header, *(_random_csv_line(rng) for _ in range(60))], start=1
                )
                if line is not None
            ]
            + [("header_only.csv", 1, HEADERS[0] + ",c", START_TIME)]
        ),
        "gazetteer": [
            (9, "Half", 1.005, 2.675, "Aland", "NA", 1),
            (3, 'Twin "B", East', 1.0149, 2.6751, None, "", None),
            (4, " Twin C ", 1.012, 2.68, "Bland", None, 2**62),
            (5, "Minus", -1.005, -0.004, "aland", "XA", 0),
            (6, "East", 10.5, 179.994, "Aland", "XA", 5),
            (7, "West", 10.5, -179.9, "Éland", "XE", 5),
            (8, "Pole", 89.95, 10.0, "Bland", "XB", 5),
            (12, "North", 30.1, 30.0, "Bland", "XB", 5),
            (11, "South", 29.9, 30.0, "Aland", "XA", 5),
            (10, "", NAN, NAN, "Aland", "XA", 5),
            (13, None, None, 1.0, "Aland", "XA", 5),
            (14, "Beyond", 90.01, 0.0, "Cland", "XC", 5),
        ],
        "country_population": [
            ("Aland", 1234567),
            ("Bland", 0),
            ("Éland", -5),
            ("Nowhere", 10),
        ],
        "secured_records": add_duplicates(
            [
                (
                    choice([None, *range(12)]),
                    choice(REGIONS),
                    choice(
                        [
                            None,
                            "population_male",
                            "population_female",
                            "Population_Male",
                            "other",
                        ]
                    ),
                    choice([None, -1, 2**31 - 1, 5]),
                    choice([None, "", " ", "case 1: née 😀", "x" * 3000]),
                )
                for _ in range(150)
            ]
        ),
        "group_members": add_duplicates(
            [
                ("only_a", "gestor_a"),
                ("only_b", "gestor_b"),
                ("a_and_b", "gestor_a"),
                ("a_and_b", "gestor_b"),
                ("no_group", "Gestor_A"),
                ("ana", "team_0"),
                ("ana", "auditors"),
                ("team_1", "team_1"),
                *((f"team_{n}", f"team_{(n + 1) % 5}") for n in range(5)),
                ("team_3", "gestor_b"),
                ("a_and_b", "auditors"),
            ]
        ),
        "group_grants": add_duplicates(
            [
                ("gestor_a", "region", "SP"),
                ("gestor_b", "region", "RJ"),
                ("auditors", "region", "SP"),
                ("gestor_a", "key", "key_old"),
                ("gestor_b", "key", "SP"),
                ("auditors", "Key", "key_new"),
            ]
        ),
        "run_log": add_duplicates(
            [
                (
                    event_id,
                    rng.randrange(120),
                    choice(["extract", "load", "Load"]),
                    choice([None, *USERS]),
                    choice(SOURCES),
                    choice(["ok", "failed", "denied", "OK"]),
                    random_timestamp(0, 10, day, 8 * day),
                    choice([None, NAN, 0.0, -1.0, 0.5, 2.0, 7.25]),
                    choice([None, 0, 2**62]),
                    6,
                    None,
                )
                for event_id in range(400)
            ]
        ),
        "access_log": add_duplicates(
            [
                (
                    event_id,
                    random_timestamp(0, 5, 10),
                    random_timestamp(day),
                    choice(PRINCIPALS),
                    "read",
                    choice([None, 99, *range(12)]),
                    choice([None, "key_old", "key_new", "SP"]),
                    choice(["granted", "denied", "Denied"]),
                )
                for event_id in range(400)
            ]
        ),
    }
    return {
        **{name: to_arrow_table(name, rows) for name, rows in rows_by_table.items()},
        "snapshot_wide": _random_snapshot(rng),
    }


def _random_fact(rng: random.Random, record_id: int, created_at: datetime) -> tuple:
    indicator = rng.choice(
        [
            *NAMED_INDICATORS * 4,
            "cumulativeXother",
            "endless",
            "text",
            "Population_male",
        ]
    )
    typical_value = (
        rng.randrange(1, 400) / 4 * (20 if indicator.startswith("population") else 1)
    )
    value = rng.choice([typical_value] * 12 + [None, NAN, 0.0, -0.0, -2.0, 1e9])
    if indicator == "endless":
        value = rng.choice([value, INF, -INF])
    elif indicator == "text":
        value = None
    point = rng.choice(COORDINATES)
    # A malformed date makes the reports fail, so only facts that the reports exclude can have one.
    is_reported = indicator in REPORT_INDICATORS and None not in point
    date = rng.choice([None, *VALID_DATES, *([] if is_reported else INVALID_DATES)])
    updated_at = created_at + timedelta(microseconds=rng.choice([0, 0, 1, -1]))
    key = rng.choice(LOCATION_KEYS)
    user = rng.choice(USERS)
    source = rng.choice(SOURCES)
    return (
        record_id,
        key,
        date,
        *point,
        indicator,
        value,
        created_at,
        updated_at,
        created_at,
        user,
        source,
    )


def _random_csv_line(rng: random.Random) -> str:
    fields = FIELDS if rng.random() < 0.3 else FIELDS[:13]
    return ",".join(rng.choices(fields, k=rng.choice([0, 1, 4, 5, 6, 6, 6, 7])))


def _random_snapshot(rng: random.Random) -> pa.Table:
    indicators = [
        *NAMED_INDICATORS,
        "place_name",
        "remarks",
        "a.b c",
        *(f"extra_{n}" for n in range(60)),
    ]
    rows = [
        {
            "extra_first": rng.choice(CELLS),
            "location_key": rng.choice(RAW_KEYS),
            "date": rng.choice([None, "NA", "2021-03-05", "2021-3-5"]),
            **dict(
                zip(
                    ("latitude", "longitude"),
                    rng.choice([("1.01", "2.68"), (" 1.010", "2.68"), ("x", None)]),
                )
            ),
            **{name: rng.choice(CELLS) for name in indicators},
            "cumulative_persons_fully_vaccinated": rng.choice([None, "5", "7.5", "-1"]),
        }
        for _ in range(80)
    ]
    rows += [*rows[:5], dict.fromkeys(rows[0], "2021-03-05"), dict.fromkeys(rows[0])]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, pa.string()) for name in rows[0]])
    )
