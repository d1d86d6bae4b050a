"""Test nearest-city lookup, connected components and nested groups against brute-force results."""

from __future__ import annotations

import math
import random

import pytest

from epiloom.operators.hotspots import find_connected_components, find_hotspot_clusters
from epiloom.operators.membership import resolve_nested_memberships
from epiloom.operators.nearest import nearest_city
from epiloom.sources.inline import create_inline_df
from tests.building import make_fact, stored
from tests.comparing import rows


def distance_km(a: tuple, b: tuple) -> float:
    (lat1, lng1), (lat2, lng2) = map(math.radians, a), map(math.radians, b)
    h = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("pairs_per_point", [1, 4, 10_000])
def test_nearest_city(spark, pairs_per_point):
    rng = random.Random(3)

    def sample_points_near(
        lat: float, lng: float, std_degrees: float, n: int
    ) -> list[tuple]:
        return [
            (
                max(-90.0, min(90.0, rng.gauss(lat, std_degrees))),
                (rng.gauss(lng, std_degrees) + 180) % 360 - 180,
            )
            for _ in range(n)
        ]

    def generate_points() -> list[tuple]:
        polar = [(90 - rng.random(), rng.uniform(-180, 180)) for _ in range(30)]
        return (
            sample_points_near(0, 0, 1, 60)
            + sample_points_near(40, 180, 0.7, 60)
            + sample_points_near(0.3, 0.3, 0.0005, 150)
            + polar
        )

    # The cities at latitude -89.9 are equidistant from the South Pole, which exercises tie-breaking.
    cities = (
        generate_points()
        + [(-89.9, float(lng)) for lng in range(-180, 180, 30)]
        + [(20.0, 20.0)] * 3
    )
    city_ids = rng.sample(range(10_000), len(cities))
    points = {
        *generate_points(),
        *cities[:5],
        (-90.0, 0.0),
        (20.0, 20.0),
        (20.4496, 20.0),
        (20.4498, 20.0),
    }
    actual = nearest_city(
        create_inline_df(spark, points, "latitude double, longitude double"),
        create_inline_df(
            spark,
            [(city_id, *city, str(city_id)) for city_id, city in zip(city_ids, cities)],
            "city_id bigint, lat double, lng double, country string",
        ),
        pairs_per_point=pairs_per_point,
        spare_pairs=0,
    ).collect()

    assert len(actual) == len(points)
    for row in actual:
        distances = [
            (distance_km(row[:2], city), city_id)
            for city_id, city in zip(city_ids, cities)
        ]
        min_km = min(distances)[0]
        ties = [
            (city_id, str(city_id), pytest.approx(km, abs=1e-9))
            for km, city_id in distances
            if km <= min(min_km + 1e-6, 50)
        ]
        assert row[2:] == min(
            ties, default=(None, None, None), key=lambda city: city[0]
        )


def test_connected_components_of_long_shuffled_chains(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(100_000), 1500)
    chains = [nodes[:1000], nodes[1000:1498], nodes[1498:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (nodes[0], nodes[500]),
        (nodes[3], nodes[3]),
    ]
    components_df = find_connected_components(
        create_inline_df(spark, edges, "a int, b int")
    )
    assert rows(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_diagonal_cells_form_one_cluster_across_antimeridian(spark):
    zigzag = [
        (10 + column % 2 / 2, column / 2 - 180)
        for column in range(720)
        if column != 300
    ]
    facts = stored(spark, [make_fact(point=point) for point in [*zigzag, (11.5, 0.0)]])
    clusters = (
        find_hotspot_clusters(facts)
        .groupBy("cluster_y", "cluster_x", "cluster_cells")
        .count()
    )
    assert rows(clusters) == [(20, -360, 719, 719), (23, 0, 1, 1)]


def test_nested_memberships_with_long_chain_shortcuts_and_cycles(spark):
    edges = [(f"g{n}", f"g{n + 1}") for n in range(70)] + [
        ("g70", "g40"),
        ("g3", "g20"),
        ("g5", "g5"),
    ]
    edges += [("ana", "g0"), ("ana", "g0"), ("ana", "g30"), ("ben", "G0")]
    expected = []
    for start in {principal for principal, _ in edges}:
        visited, frontier, depth = {start}, {start}, 0
        while (
            frontier := {group for principal, group in edges if principal in frontier}
            - visited
        ):
            depth += 1
            visited |= frontier
            expected += [(start, group, depth) for group in frontier]
    members = create_inline_df(spark, edges, "principal string, group_name string")
    assert rows(resolve_nested_memberships(members)) == sorted(expected)
