"""Distances between stations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, hypot, least, lit, radians, sin, sqrt, when

_EARTH_RADIUS_KM = 6371.0

# (latitude, longitude) in degrees.
Coordinates = tuple[Column, Column]


def great_circle_distance_km(origin: Coordinates, destination: Coordinates) -> Column:
    """Return the haversine distance, or null if either location is unknown (null or exactly 0, 0)."""
    lat_a, lon_a, lat_b, lon_b = (
        radians(value.cast("double")) for value in (*origin, *destination)
    )
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    has_coordinates = (hypot(lat_a, lon_a) > 0) & (hypot(lat_b, lon_b) > 0)
    half_chord = least(sqrt(F.abs(haversine)), lit(1.0))
    return when(has_coordinates, 2 * _EARTH_RADIUS_KM * asin(half_chord))
