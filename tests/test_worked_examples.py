"""Named queries on a few rows whose results are worked out by hand."""

from __future__ import annotations

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import unix_seconds

from epiloom.plans import discover_queries
from epiloom.schema import (
    FEMALE_CASES,
    FEMALE_POPULATION,
    MALE_CASES,
    MALE_POPULATION,
    NAMED_INDICATORS,
    VACCINATED,
)
from tests.awkward_tables import to_arrow_table
from tests.building import LOAD_TIME, day, make_fact
from tests.comparing import rows


def date_after_load(number: int):
    return (LOAD_TIME + timedelta(days=number)).date()


def at(minutes: int):
    return LOAD_TIME + timedelta(minutes=minutes)


@pytest.fixture
def run(spark, tmp_path):
    """Write the given tables, and return a query's rows with times as minutes since the load."""

    def query(
        name: str,
        facts: list[tuple] = (),
        loaded=LOAD_TIME,
        ordered: bool = False,
        **tables,
    ) -> list[tuple]:
        tables["stored_facts"] = [
            (n, *row, loaded, loaded, loaded, "admin", "API")
            for n, row in enumerate(facts)
        ]
        for table, content in tables.items():
            pq.write_table(
                (
                    content
                    if isinstance(content, pa.Table)
                    else to_arrow_table(table, content)
                ),
                tmp_path / f"{table}.parquet",
            )
        result = discover_queries()[name](spark, str(tmp_path))
        times = [column for column, kind in result.dtypes if kind == "timestamp"]
        result = result.withColumns(
            {
                column: (unix_seconds(column) - LOAD_TIME.timestamp()) / 60
                for column in times
            }
        )
        found = result.collect() if ordered else rows(result)
        return [
            tuple(round(cell, 6) if isinstance(cell, float) else cell for cell in row)
            for row in found
        ]

    return query


def report(key: str, *values: float) -> list[tuple]:
    """Male and female cases, vaccinations, and male and female population, as far as given."""
    return [
        make_fact(key, indicator=name, value=value)
        for name, value in zip(NAMED_INDICATORS, values)
    ]


def make_fact_series(key: str, values: dict[int, float]) -> list[tuple]:
    return [
        make_fact(key, day(number), value=value) for number, value in values.items()
    ]


def city(city_id: int, country: str, point=(1.0, 2.0)) -> tuple:
    return city_id, "Town", *point, country, "XA", 1


def test_per_capita_rates(run):
    facts = [
        *report("xa_r_1", 1, 20, 50),
        *make_fact_series("xa_r_1", {1: 10}),
        *report("xa_r", 999),
        make_fact("xa_r_2", point=(9.0, 9.0)),
    ]
    found = run(
        "per_capita_rates",
        facts,
        gazetteer=[city(2, "B"), city(1, "A", (1.004, 1.996))],
        country_population=[("A", 200), ("B", 0)],
    )
    assert found == [("A", 200, 30, 50, 0.15, 0.25), ("B", 0, 0, 0, None, None)]


def test_daily_new_cases(run):
    facts = [
        *make_fact_series("k", {0: 5, 1: 99, 4: 7}),
        *make_fact_series("k", {1: 8}),
        make_fact("k", "2021-02-30"),
    ]
    assert [row[2:] for row in run("daily_new_cases", facts)] == [
        (date_after_load(0), 5, None, None, False),
        (date_after_load(1), 8, 3, 1, False),
        (date_after_load(4), 7, -1, 3, True),
    ]


def test_weekly_case_trend(run):
    facts = [
        *make_fact_series("xa_r_1", {0: 0, 1: 7, 7: 21, 8: 28}),
        *make_fact_series("xa_r_2", {0: 1, 1: 8}),
        *make_fact_series("xa", {0: 0, 1: 500}),
    ]
    assert [row[2:] for row in run("weekly_case_trend", facts)] == [
        (date_after_load(1), 14, 2),
        (date_after_load(7), 14, 4),
        (date_after_load(8), 7, 3),
    ]


def test_carried_forward_totals(run):
    facts = [
        *make_fact_series("xa_r_1", {0: 10, 2: 12}),
        *make_fact_series("xa_r_2", {1: 5}),
        *make_fact_series("xb_r_1", {3: 1}),
    ]
    assert [(row[0], *row[2:]) for row in run("carried_forward_totals", facts)] == [
        ("xa", date_after_load(0), 10, 1, 1),
        ("xa", date_after_load(1), 15, 2, 1),
        ("xa", date_after_load(2), 17, 2, 1),
        ("xa", date_after_load(3), 17, 2, 0),
        ("xb", date_after_load(3), 1, 1, 1),
    ]


def test_case_rates_by_sex(run):
    facts = [
        *report("xa_r_1", 10, 5, 0, 1000, 1000),
        *report("xb_r_1", 30, 45, 0, 1000, 1500),
        *report("xb_r_2", 7, 0, 0, 9, 9),
    ]
    assert run("case_rates_by_sex", facts) == [
        (None, 2, 2000, 2000, 1),
        ("xa", 1, 1000, 500, 2),
        ("xb", 1, 3000, 3000, 1),
    ]


def test_vaccination_case_correlation(run):
    # Case rates of 0.1, 0.2 and 0.3 against vaccination rates of 0.6, 0.2 and 0.4.
    towns = {
        "xa_r_1": (5, 5, 60),
        "xa_r_2": (10, 10, 20),
        "xa_r_3": (15, 15, 40),
        "xa_r_4": (1, 1, 101),
        "xb_r_1": (1, 1, 1),
    }
    facts = [
        row for key, values in towns.items() for row in report(key, *values, 50, 50)
    ]
    assert run("vaccination_case_correlation", facts) == [
        ("xa", 3, 0.2, 0.4, -0.5),
        ("xb", 1, 0.02, 0.01, None),
    ]


def test_top_locations_per_country(run):
    facts = (
        [row for n in range(11) for row in report(f"xa_r_{n:02d}", 1, -5)]
        + report("xa_r_99", 4, 5)
        + report("xa_r_0", 0)
    )
    expected = [
        ("xa", 0, "xa_r_99", 9, 0.45),
        *(("xa", n + 1, f"xa_r_{n:02d}", 1, 0.05) for n in range(9)),
    ]
    assert run("top_locations_per_country", facts) == expected


def test_hierarchy_reconciliation(run):
    facts = [
        *report("xa_r_1", 3),
        *report("xa_r_2", -1),
        *make_fact_series("xa_r", {0: 1, 1: 10}),
        *report("xb", 7),
    ]
    assert run("hierarchy_reconciliation", facts) == [
        ("xa", MALE_CASES, 1, 10, None, None),
        ("xa_r", MALE_CASES, 2, 2, 10, 8),
    ]


def test_indicator_coverage(run):
    facts = [
        make_fact("xa", day(2), "a", 0.0),
        make_fact("xa_r", day(5), "a", None),
        make_fact("xb", "soon", "b", 1.0),
        make_fact(None, indicator="c"),
    ]
    assert run("indicator_coverage", facts) == [
        ("xa", "a", 2, 1, 0.5, date_after_load(2)),
        ("xa", "b", 2, 0, 0, None),
        ("xb", "a", 1, 0, 0, None),
        ("xb", "b", 1, 1, 1, None),
    ]


def test_snapshot_diff(run):
    keys = [" SAME", "changed", "Changed", "added", "NA"]
    cells = ["1", "2", "10", "3", "4"]
    wide = pa.table(
        {
            "location_key": keys,
            **dict.fromkeys(("date", "latitude", "longitude"), ["x"] * 5),
            "a": cells,
        }
    )
    facts = [make_fact(key, indicator="a") for key in ("same", "changed", "removed")]
    assert run("snapshot_diff", facts, snapshot_wide=wide) == [
        ("added", "a", "added", None, 3),
        ("changed", "a", "changed", 1, 10),
        ("removed", "a", "removed", 1, None),
    ]


def test_reporting_gaps(run):
    facts = [
        *make_fact_series("a", {0: 1, 1: 1, 5: 1, 9: None}),
        *make_fact_series("b", {7: 1}),
    ]
    assert run("reporting_gaps", facts) == [
        ("a", date_after_load(0), date_after_load(5), 3, 3, 2),
        ("b", date_after_load(7), date_after_load(7), 1, 0, 0),
    ]


def test_reporting_delays(run):
    facts = [*make_fact_series("a", {10: 1, 8: 1, 0: 1}), make_fact(date="soon")]
    assert run("reporting_delays", facts, loaded=LOAD_TIME + timedelta(days=10)) == [
        ("API", date_after_load(7), 3, 1, 2, 9.2, 10)
    ]


def make_load_event(
    event_id: int, elapsed: float | None, n_rows: int | None, status: str = "ok"
) -> tuple:
    return (
        event_id,
        event_id,
        "load",
        "admin",
        "API",
        status,
        at(event_id),
        elapsed,
        n_rows,
        12,
        None,
    )


def test_stage_performance(run):
    log = [
        make_load_event(1, 1.0, 100),
        *[make_load_event(2, 3.0, 300)] * 2,
        make_load_event(3, 11.0, None),
        make_load_event(4, 50.0, None, "failed"),
    ]
    assert run("stage_performance", run_log=log) == [
        ("load", date_after_load(0), 4, 1, 3, 10.2, 100)
    ]


def test_odd_sized_loads(run):
    log = [
        make_load_event(number, 1.0, size)
        for number, size in enumerate([29, 30, 90, 270, 271])
    ] + [make_load_event(9, 1.0, 1, "failed")]
    assert run("odd_sized_loads", run_log=log) == [
        (0, 0, "API", 0, 29, 90, "too_small"),
        (4, 4, "API", 4, 271, 90, "too_large"),
    ]


def access(
    event_id: int,
    principal: str | None,
    secured_id: int | None,
    key: str | None = None,
    outcome: str = "granted",
) -> tuple:
    return event_id, at(event_id), at(99), principal, "read", secured_id, key, outcome


SECURITY_TABLES = {
    "group_members": [("ana", "team"), ("ana", "team"), ("team", "chiefs")],
    "group_grants": [
        ("team", "key", "k1"),
        ("team", "region", "SP"),
        ("chiefs", "region", "RJ"),
    ],
    "secured_records": [
        (1, "SP", "a", 1, None),
        (2, "RJ", "a", 1, None),
        (2, "RJ", "b", 1, None),
        (3, "RJ", "a", 1, None),
    ],
    "access_log": [
        *[access(1, "ana", 1, "k1")] * 2,
        access(2, "ana", 2, "k2"),
        access(3, "ana", 3),
        access(4, "ana", 3, "k1", "denied"),
        access(5, None, 1, "k1", "denied"),
        access(6, None, 1),
        access(7, "ana", 2),
    ],
}


def test_key_usage_audit(run):
    assert run("key_usage_audit", **SECURITY_TABLES) == [
        ("k1", None, 0, 1, None, False, False),
        ("k1", "ana", 1, 1, 1, True, False),
        ("k2", "ana", 1, 0, 2, False, True),
    ]


def test_region_violation_audit(run):
    assert run("region_violation_audit", **SECURITY_TABLES) == [
        (None, "SP", 1, 1, 6),
        ("ana", "RJ", 3, 2, 2),
    ]


def test_access_review(run):
    assert run("access_review", **SECURITY_TABLES) == [
        ("ana", "key", "k1", 1, "team", 1, 1),
        ("ana", "region", "RJ", 2, "chiefs", 3, 7),
        ("ana", "region", "SP", 1, "team", 1, 1),
        ("team", "region", "RJ", 1, "chiefs", 0, None),
    ]


def test_the_sorts_return_their_rows_in_order(run):
    sizes = {"D": 2.0, "B": 9.0, "E": 5.0, "A": 2.0, "C": 7.0}
    gazetteer = [city(n, country, (float(n), 0.0)) for n, country in enumerate(sizes)]
    facts = [
        make_fact(indicator=name, value=value, point=(float(n), 0.0))
        for n, size in enumerate(sizes.values())
        for name, value in {
            VACCINATED: 10 - size,
            MALE_POPULATION: 1.0,
            MALE_CASES: size,
            FEMALE_POPULATION: 1.0,
            FEMALE_CASES: 10 - size,
        }.items()
    ]

    def first_column(name: str) -> list[str]:
        return [row[0] for row in run(name, facts, ordered=True, gazetteer=gazetteer)]

    assert first_column("sort_by_last_column") == list("BCEAD")
    assert first_column("sort_by_value") == list("ADECB")
    assert first_column("sort_by_group_key") == sorted(NAMED_INDICATORS)
