"""Great-circle distances computed from chord lengths in Earth-centered (ECEF) coordinates.

Chord length increases monotonically with great-circle distance, so a Euclidean nearest-neighbor
search works everywhere, including across the antimeridian and at the poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: str, longitude: str) -> Column:
    """Return true if latitude and longitude are both within their valid range in degrees."""
    return col(latitude).between(-90, 90) & col(longitude).between(-180, 180)


def to_ecef(latitude: str, longitude: str) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centered ``x``, ``y`` and ``z`` in kilometers."""
    lat_rad = radians(latitude)
    lon_rad = when(F.abs(latitude) == 90, 0.0).otherwise(radians(longitude))
    return {
        "x": cos(lat_rad) * cos(lon_rad) * EARTH_RADIUS_KM,
        "y": cos(lat_rad) * sin(lon_rad) * EARTH_RADIUS_KM,
        "z": sin(lat_rad) * EARTH_RADIUS_KM,
    }


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord_km / (2 * EARTH_RADIUS_KM), lit(1.0)))
