"""Coordinate range checks, rounding for city matching, and spherical geometry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt

from epiloom.functions.numbers import is_outside, is_present, nan_to_null

EARTH_RADIUS_KM = 6371.0
MATCH_DECIMALS = 2


def has_coordinates(lat: str = "latitude", lng: str = "longitude") -> Column:
    return is_present(lat) & is_present(lng)


def has_valid_coordinates(lat: str = "latitude", lng: str = "longitude") -> Column:
    """Return true if both coordinates are present and in range."""
    return col(lat).between(-90, 90) & col(lng).between(-180, 180)


def has_out_of_range_coordinates(
    lat: str = "latitude", lng: str = "longitude"
) -> Column:
    """Return true if either coordinate is out of range. Missing values do not count as out of range."""
    return is_outside(lat, -90, 90) | is_outside(lng, -180, 180)


def round_coordinate(name: str) -> Column:
    """Round to two decimals, half away from zero on the decimal representation: 1.005 becomes 1.01."""
    return F.round(nan_to_null(name), MATCH_DECIMALS).alias(name)


def unit_vector(lat: str = "latitude", lng: str = "longitude") -> list[Column]:
    """Return Cartesian coordinates on the unit sphere: x towards (0, 0), y towards longitude 90, z north."""
    lat_rad, lng_rad = radians(lat), radians(lng)
    return [
        (cos(lat_rad) * cos(lng_rad)).alias("x"),
        (cos(lat_rad) * sin(lng_rad)).alias("y"),
        sin(lat_rad).alias("z"),
    ]


def great_circle_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Return the haversine distance in km; accurate at short range and exactly 0 for equal coordinates."""
    sin_half_dlat = sin(radians(col(lat2) - col(lat1)) / 2)
    sin_half_dlng = sin(radians(col(lng2) - col(lng1)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlng * sin_half_dlng
    )
    return 2 * EARTH_RADIUS_KM * asin(least(sqrt(haversine), lit(1.0)))
