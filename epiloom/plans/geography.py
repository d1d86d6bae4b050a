"""Geospatial queries on the distribution of facts and how well they match to cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiloom.operators import geo, hotspots, nearest, reports
from epiloom.sources.dataset import read_named


def geo_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts that the city join drops or duplicates, and those that rounding coordinates would recover."""
    facts, gazetteer = (
        read_named(spark, data_dir, name) for name in ("stored_facts", "gazetteer")
    )
    return geo.count_match_outcomes(facts, gazetteer)


def nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest city within 50 km of each distinct coordinate pair, at any coordinate precision."""
    points = geo.distinct_points(read_named(spark, data_dir, "stored_facts"))
    return nearest.nearest_city(points, read_named(spark, data_dir, "gazetteer"))


def country_totals_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare country totals under exact, rounded and nearest-city coordinate matching."""
    facts, gazetteer = (
        read_named(spark, data_dir, name) for name in ("stored_facts", "gazetteer")
    )
    return reports.totals_by_match_strategy(facts, gazetteer)


def geo_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, values and locations per cell of a one-degree grid."""
    return geo.density_grid(read_named(spark, data_dir, "stored_facts"))


def geo_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of grid cells that contain reporting locations."""
    return hotspots.find_hotspot_clusters(read_named(spark, data_dir, "stored_facts"))
