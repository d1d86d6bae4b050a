"""Tests that compare incrementally updated exact sums with rational arithmetic and with a full recompute."""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col

from epiloom.jobs.maintenance import delete_where
from epiloom.operators.geo import CityMatchConfig
from epiloom.operators.revisable import (
    PARTS_COLUMN,
    country_figures,
    matching_digest,
    update_figures_incrementally,
)
from epiloom.schema import MALE_CASES, VACCINATED
from epiloom.sources.inline import create_inline_df
from epiloom.sources.table import Table
from epiloom.streaming import corrected
from epiloom.streaming.corrected import CorrectedReport
from tests.building import make_change, make_fact, feed, stored
from tests.comparing import rows

# Two cities share a grid cell, one cell spans two countries, and one city has a null country.
CITIES = [
    (1.0, 2.0, "Xa"),
    (1.001, 2.0, "Xa"),
    (3.0, 4.0, "Xa"),
    (3.0, 4.0, "Xb"),
    (5.0, 6.0, None),
]
COUNTRIES_BY_COORDINATES = {
    (1.0, 2.0): ["Xa", "Xa"],
    (3.0, 4.0): ["Xa", "Xb"],
    (5.0, 6.0): [],
    (7.0, 8.0): [],
    (None, 2.0): [],
}


def gazetteer(spark, cities=CITIES):
    return create_inline_df(spark, cities, "lat double, lng double, country string")


def random_facts(rng: Random, n: int) -> list[tuple]:
    powers = [2.0**exponent for exponent in range(-1074, 1000, 29)]
    boundary_values = [
        *powers,
        *(
            math.nextafter(power, direction)
            for power in powers
            for direction in (0, math.inf)
        ),
    ]
    values = [
        *boundary_values,
        *(rng.random() * 10.0 ** rng.randint(-30, 30) for _ in range(n)),
        None,
        math.nan,
        0.0,
        -3.0,
    ]
    indicators = (MALE_CASES, VACCINATED, "other")
    return [
        make_fact(
            "a",
            None,
            rng.choice(indicators),
            value,
            rng.choice(list(COUNTRIES_BY_COORDINATES)),
        )
        for value in values * 3
    ]


def test_partial_sums_add_up_without_rounding_error(spark):
    fact_rows = random_facts(Random(0), 200)
    expected = defaultdict(list)
    for _, _, *point, indicator, value in fact_rows:
        if indicator != "other" and value is not None and value > 0:
            for country in COUNTRIES_BY_COORDINATES[tuple(point)]:
                expected[country, indicator].append(Fraction(value))
    aggregates = country_figures(stored(spark, fact_rows), gazetteer(spark)).collect()
    assert {(row.country, row.indicator) for row in aggregates} == set(expected)
    for row in aggregates:
        values = expected[row.country, row.indicator]
        assert sum(
            int(part.units) * Fraction(2) ** part.scale for part in row[PARTS_COLUMN]
        ) == sum(values)
        assert row.n_facts == len(values) and row.mean == pytest.approx(
            float(sum(values) / len(values)), rel=1e-14
        )


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, -1], ids=["cities broadcast", "cities shuffled"]
)
def test_incremental_update_exactly_matches_full_recompute(
    spark, settings, broadcast_bytes
):
    settings({"spark.epiloom.broadcastBytes": broadcast_bytes})
    unchanged_df, removed_df, added_df = (
        stored(spark, random_facts(Random(seed), 50)) for seed in range(3)
    )
    cities_df = gazetteer(spark)
    updated_df = update_figures_incrementally(
        country_figures(unchanged_df.union(removed_df), cities_df),
        removed_df,
        added_df,
        cities_df,
    )
    assert sorted(updated_df.collect()) == sorted(
        country_figures(added_df.union(unchanged_df), cities_df).collect()
    )


def test_removing_huge_and_infinite_values_restores_exact_totals(spark):
    point = (3.0, 4.0)
    cities_df = gazetteer(spark, CITIES[3:])
    extreme_rows = [
        make_fact(value=value, point=point)
        for value in (1e300, sys.float_info.max, math.inf)
    ]
    removed_df = stored(
        spark, [*extreme_rows, make_fact(indicator=VACCINATED, point=point)]
    )
    before_df = country_figures(
        removed_df.union(stored(spark, [make_fact(value=0.1, point=point)])), cities_df
    )
    assert rows(before_df, "indicator", "total") == [
        (MALE_CASES, math.inf),
        (VACCINATED, 1.0),
    ]
    after_df = update_figures_incrementally(
        before_df, removed_df, stored(spark, []), cities_df
    )
    assert rows(after_df.drop(PARTS_COLUMN)) == [("Xb", MALE_CASES, 1, 0.1, 0.1)]


def test_digest_depends_on_cities_and_match_config_but_not_row_order(spark):
    variants = [
        (CITIES[1:], CityMatchConfig()),
        ([], CityMatchConfig()),
        (CITIES, CityMatchConfig(round_facts=True)),
    ]
    digest = matching_digest(gazetteer(spark))
    assert digest == matching_digest(gazetteer(spark, CITIES[::-1]))
    assert all(
        digest != matching_digest(gazetteer(spark, cities), match_config)
        for cities, match_config in variants
    )


def test_stream_fully_recomputes_only_after_external_fact_or_city_changes(
    spark, tmp_path, monkeypatch
):
    fact_table = Table(spark, tmp_path / "facts")
    report_table = Table(spark, tmp_path / "report")
    fact_table.replace(
        stored(
            spark,
            [
                make_fact("a", value=1e30),
                make_fact("b", value=10.0),
                make_fact("c", value=100.0),
            ],
        )
    )
    recompute_calls = []
    monkeypatch.setattr(
        corrected,
        "country_figures",
        lambda *args: recompute_calls.append(1) or country_figures(*args),
    )

    def run_batch(batch_id, correction, country="Xa"):
        job = CorrectedReport(
            fact_table, report_table, gazetteer(spark, [(1.0, 2.0, country)])
        )
        job.write_batch(feed(spark, [correction]), batch_id)
        return len(recompute_calls), rows(
            report_table.read(), "country", "n_facts", "total"
        )

    assert run_batch(0, make_change(1, "upsert", "d", 4.0, 5, 5)) == (
        1,
        [("Xa", 4, 1e30)],
    )
    assert run_batch(1, make_change(2, "upsert", "a", 0.5, 5, 6)) == (
        1,
        [("Xa", 4, 114.5)],
    )
    assert run_batch(2, make_change(3, "delete", "a", None, 4, 7)) == (
        1,
        [("Xa", 4, 114.5)],
    )
    assert run_batch(3, make_change(4, "delete", "b", None, 8, 8), country="Xb") == (
        2,
        [("Xb", 3, 104.5)],
    )
    delete_where(fact_table, col("value") == 100)
    assert run_batch(4, make_change(5, "delete", "d", None, 9, 9), country="Xb") == (
        3,
        [("Xb", 1, 0.5)],
    )
    assert report_table.read().columns == [
        "country",
        "indicator",
        "n_facts",
        "total",
        "mean",
    ]
