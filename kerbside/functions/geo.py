"""Positions and distances on a spherical Earth. Coordinates are in degrees, distances in metres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.values import ColumnOrName, column

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check that the coordinates are in range and are not the (0, 0) placeholder."""
    lat, lon = column(lat), column(lon)
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))


def distance_m(
    lat: ColumnOrName,
    lon: ColumnOrName,
    other_lat: ColumnOrName,
    other_lon: ColumnOrName,
) -> Column:
    """Return the haversine great-circle distance, or null if any coordinate is null."""
    lat_term = F.sin(F.radians(column(other_lat) - column(lat)) / 2) ** 2
    lon_term = F.sin(F.radians(column(other_lon) - column(lon)) / 2) ** 2
    haversine = (
        lat_term + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * lon_term
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(lat: ColumnOrName, lon: ColumnOrName) -> list[Column]:
    """Convert to Earth-centred x, y, z in metres, avoiding pole and antimeridian edge cases."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [
        EARTH_RADIUS_M * F.cos(lat) * F.cos(lon),
        EARTH_RADIUS_M * F.cos(lat) * F.sin(lon),
        EARTH_RADIUS_M * F.sin(lat),
    ]


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the chord length between ``to_cartesian`` points."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)
