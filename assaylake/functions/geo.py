"""Geospatial helpers for coordinate validation and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371

# Bounding box for Brazil, in degrees. Coordinates outside it are invalid.
LATITUDE_BOUNDS = (-34, 5)
LONGITUDE_BOUNDS = (-75, -33)

# The 27 Brazilian state codes.
STATE_CODES = "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO".split()


def is_in_country_bounds(lat: str, lng: str) -> Column:
    return col(lat).between(*LATITUDE_BOUNDS) & col(lng).between(*LONGITUDE_BOUNDS)


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if any coordinate is null."""
    lat_term = _haversine(col(lat_b) - col(lat_a))
    lng_term = (
        _haversine(col(lng_b) - col(lng_a)) * cos(radians(lat_a)) * cos(radians(lat_b))
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(lat_term + lng_term))


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)
