"""Nearest-city search, implemented as an equi-join on grid cells.

Points and cities are mapped to the unit sphere, so the poles and the antimeridian need no
special handling, and space is partitioned into cubes. Each city is indexed under every cube
within the search radius, and a point is compared only with the candidates in its own cube.

In dense areas, candidates are pruned before the join. Occupied cubes are subdivided, and
each sub-cube drops the cities that cannot be the nearest to any point inside it, using the
filtering test of Kanungo et al., "An Efficient k-Means Clustering Algorithm" (2002).
Pruning never removes a possible nearest neighbour.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    when,
)

from epiloom.functions.coordinates import (
    EARTH_RADIUS_KM,
    great_circle_km,
    has_valid_coordinates,
    unit_vector,
)
from epiloom.operators.geo import POINT_COLUMNS
from epiloom.operators.scaling import broadcast_if_small, checkpoint_with_metrics

# Cities within 1 mm of the minimum distance are tied; ties are broken by the smallest id.
TIE_TOLERANCE_KM = 1e-6

_AXES = ("x", "y", "z")
_CUBE_COLUMNS = ["cube_x", "cube_y", "cube_z"]
_SPLIT_FACTOR = 4
# Tolerances on the unit sphere: for ties, and for rounding errors in squared distances.
_DISTANCE_TOLERANCE = 2 * TIE_TOLERANCE_KM / EARTH_RADIUS_KM
_ROUNDING_TOLERANCE = 1e-14


def nearest_city(
    points: DataFrame,
    gazetteer: DataFrame,
    radius_km: float = 50.0,
    pairs_per_point: int = 32,
    spare_pairs: int = 2_000_000,
) -> DataFrame:
    """Return the nearest city's ``city_id``, ``country`` and ``distance_km`` for distinct points.

    These columns are null if no city is within ``radius_km``. Cubes are subdivided while the
    join would produce more than ``pairs_per_point`` rows per point on average, plus
    ``spare_pairs`` in total. Both settings affect performance only, never the result.
    """
    chord_radius = (
        2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
        + _DISTANCE_TOLERANCE
    )
    # Division by a power of two is exact, so sub-cube boundaries align with their parent's.
    cube_size = 2.0 ** math.ceil(math.log2(chord_radius))
    points, point_metrics = checkpoint_with_metrics(
        points.select(*POINT_COLUMNS, *unit_vector()), n=count("*")
    )
    candidates = _index_cities_by_cube(gazetteer, chord_radius, cube_size)
    while True:
        checkpointed, index_metrics = checkpoint_with_metrics(candidates)
        city_index = broadcast_if_small(checkpointed, index_metrics["bytes"])
        if (
            cube_size < _DISTANCE_TOLERANCE
            or _count_candidate_pairs(points, checkpointed, cube_size)
            <= pairs_per_point * point_metrics["n"] + spare_pairs
        ):
            break
        candidates = _split_cubes(points, city_index, cube_size)
        cube_size = cube_size / _SPLIT_FACTOR

    distance = great_circle_km("latitude", "longitude", "lat", "lng")
    min_distance = F.min("distance_km").over(Window.partitionBy(*POINT_COLUMNS))
    is_nearest = col("distance_km") <= min_distance + TIE_TOLERANCE_KM
    matches = (
        points.select(*POINT_COLUMNS, *_cube_coordinates(cube_size))
        .join(city_index.drop(*_AXES), _CUBE_COLUMNS)
        .withColumn("distance_km", distance)
        .filter(col("distance_km") <= radius_km)
        .select(*POINT_COLUMNS, "city_id", "country", "distance_km")
    )
    # Union in every point with null city columns so that unmatched points are preserved.
    return (
        matches.unionByName(points.select(*POINT_COLUMNS), allowMissingColumns=True)
        .withColumn(
            "city", when(is_nearest, struct("city_id", "country", "distance_km"))
        )
        .groupBy(*POINT_COLUMNS)
        .agg(F.min("city").alias("city"))
        .select(*POINT_COLUMNS, "city.*")
    )


def _cube_coordinates(cube_size: float) -> list[Column]:
    return [
        floor(col(axis) / cube_size).alias(name)
        for axis, name in zip(_AXES, _CUBE_COLUMNS)
    ]


def _squared(value: Column) -> Column:
    return value * value


def _index_cities_by_cube(
    gazetteer: DataFrame, chord_radius: float, cube_size: float
) -> DataFrame:
    """Index each city under every cube within ``chord_radius`` of it."""
    cities = (
        gazetteer.filter(has_valid_coordinates("lat", "lng"))
        .groupBy("lat", "lng")
        .agg(
            F.min("city_id").alias("city_id"),
            min_by("country", "city_id").alias("country"),
        )
        .select("*", *unit_vector("lat", "lng"))
    )
    axis_distances = []
    for axis, name in zip(_AXES, _CUBE_COLUMNS):
        min_cube, max_cube = (
            floor((col(axis) + sign * chord_radius) / cube_size) for sign in (-1, 1)
        )
        cities = cities.withColumn(name, explode(sequence(min_cube, max_cube)))
        centre_offset = F.abs(col(axis) - (col(name) + 0.5) * cube_size)
        axis_distances.append(greatest(centre_offset - cube_size / 2, lit(0.0)))
    return cities.filter(sum(map(_squared, axis_distances)) <= chord_radius**2)


def _count_candidate_pairs(
    points: DataFrame, city_index: DataFrame, cube_size: float
) -> float:
    """Compute the row count of joining the points to the city index, without running the join."""
    cube_keys = points.select(
        *_cube_coordinates(cube_size), lit(True).alias("is_point")
    ).union(city_index.select(*_CUBE_COLUMNS, lit(False)))
    pairs_per_cube = count_if("is_point").cast("double") * count_if(~col("is_point"))
    return (
        cube_keys.groupBy(*_CUBE_COLUMNS)
        .agg(pairs_per_cube.alias("pairs"))
        .agg(F.sum("pairs"))
        .first()[0]
        or 0
    )


def _split_cubes(
    points: DataFrame, city_index: DataFrame, cube_size: float
) -> DataFrame:
    """Reindex candidates by occupied sub-cube, pruning cities that cannot be the nearest.

    A sub-cube's reference city is the one closest to the centre of its points' bounding box.
    Another city's squared distance minus the reference city's is linear in the point, so it
    is minimised at a corner of the box. A city that is farther even at that corner is farther
    for every point in the sub-cube.
    """
    subcube_keys = [f"part_{axis}" for axis in _AXES]
    subcube_columns = [
        column.alias(name)
        for column, name in zip(
            _cube_coordinates(cube_size / _SPLIT_FACTOR), subcube_keys
        )
    ]
    bounding_boxes = points.groupBy(
        *_cube_coordinates(cube_size), *subcube_columns
    ).agg(
        *(((F.max(axis) + F.min(axis)) / 2).alias(f"middle_{axis}") for axis in _AXES),
        *(((F.max(axis) - F.min(axis)) / 2).alias(f"half_{axis}") for axis in _AXES),
    )
    distance = sqrt(sum(_squared(col(axis) - col(f"middle_{axis}")) for axis in _AXES))
    reference_city = F.min(struct("distance", *_AXES)).over(
        Window.partitionBy(*subcube_keys)
    )
    min_squared_distance_diff = (
        _squared(col("distance"))
        - _squared(col("favourite.distance"))
        - 2
        * sum(
            col(f"half_{axis}") * F.abs(col(axis) - col(f"favourite.{axis}"))
            for axis in _AXES
        )
    )
    distance_upper_bound = col("distance") + sum(col(f"half_{axis}") for axis in _AXES)
    return (
        bounding_boxes.join(city_index, _CUBE_COLUMNS)
        .withColumn("distance", distance)
        .withColumn("favourite", reference_city)
        .filter(
            min_squared_distance_diff
            <= 2 * distance_upper_bound * _DISTANCE_TOLERANCE + _ROUNDING_TOLERANCE
        )
        .drop(*_CUBE_COLUMNS)
        .withColumnsRenamed(dict(zip(subcube_keys, _CUBE_COLUMNS)))
        .select(*city_index.columns)
    )
