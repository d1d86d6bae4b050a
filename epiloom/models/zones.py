"""Geographic zones, learned by k-means on the unit sphere."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, count, lit, struct

from epiloom.functions.coordinates import unit_vector
from epiloom.operators.geo import POINT_COLUMNS
from epiloom.operators.scaling import checkpoint_with_metrics

_AXES = ("x", "y", "z")
_POINTS_PER_TASK = 500_000


def cluster_into_zones(points: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Cluster distinct points into at most ``k`` zones, adding each point's cluster ID and centroid."""
    points, metrics = checkpoint_with_metrics(
        points.select(*POINT_COLUMNS, *unit_vector()), n=count("*")
    )
    centroids = (
        _fit_centroids(points, metrics["n"], k, seed)
        if metrics["n"]
        else [(0.0, 0.0, 0.0)]
    )
    candidates = [
        struct(
            sum((col(axis) - coord) ** 2 for axis, coord in zip(_AXES, centroid)).alias(
                "distance"
            ),
            lit(cluster_id).alias("cluster"),
            *(
                lit(coord).alias(f"centre_{axis}")
                for axis, coord in zip(_AXES, centroid)
            ),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    nearest = points.select(*POINT_COLUMNS, array_min(array(*candidates)).alias("zone"))
    return nearest.select(*POINT_COLUMNS, "zone.*").drop("distance")


def _fit_centroids(
    points: DataFrame, n_points: int, k: int, seed: int
) -> list[tuple[float, ...]]:
    """Fit k-means and return the centroids in a reproducible order.

    Initialization samples by row position, so the points are partitioned and sorted deterministically.
    Centroids are rounded and sorted to remove differences caused by floating-point summation order.
    """
    features = (
        points.repartition(1 + n_points // _POINTS_PER_TASK, *POINT_COLUMNS)
        .sortWithinPartitions(*POINT_COLUMNS)
        .select(array_to_vector(array(*_AXES)).alias("features"))
    )
    model = KMeans(k=k, seed=seed, maxIter=20, tol=1e-4).fit(features)
    return sorted(
        {
            tuple(round(float(coord), 10) for coord in centroid)
            for centroid in model.clusterCenters()
        }
    )
