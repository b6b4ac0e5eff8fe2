"""Geospatial expressions on points, represented as structs of ``lat`` and ``lon`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def point(lat: Column, lon: Column) -> Column:
    """Build a point struct, or null if a coordinate is missing or out of range, or for the placeholder (0, 0)."""
    is_valid = (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))
    return F.when(is_valid, F.struct(lat.alias("lat"), lon.alias("lon")))


def distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle (haversine) distance in metres, or null if either point is null."""
    sin_lat = F.sin(F.radians(b["lat"] - a["lat"]) / 2)
    sin_lon = F.sin(F.radians(b["lon"] - a["lon"]) / 2)
    haversine = (
        sin_lat * sin_lat
        + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * sin_lon * sin_lon
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(position: Column) -> dict[str, Column]:
    """Convert to Earth-centered coordinates in metres, which need no special cases for the poles or antimeridian."""
    lat = F.radians(position["lat"])
    lon = F.radians(position["lon"])
    axis_distance = EARTH_RADIUS_M * F.cos(lat)
    return {
        "x": axis_distance * F.cos(lon),
        "y": axis_distance * F.sin(lon),
        "z": EARTH_RADIUS_M * F.sin(lat),
    }
