"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if any coordinate is null."""
    sin_half_dlat = sin((radians(lat_b) - radians(lat_a)) / 2)
    sin_half_dlng = sin((radians(lng_b) - radians(lng_a)) / 2)
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlng * sin_half_dlng
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
