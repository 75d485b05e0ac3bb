"""Coordinates and distances on a spherical Earth. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check whether latitude and longitude are in range. NaN is invalid, and nulls propagate."""
    return F.expr(f"{latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180")


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the great-circle distance with the haversine formula, which gives exactly 0 for identical points."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return F.expr(f"asin(sqrt(IF({haversine} > 1, 1, {haversine})))") * (
        2 * EARTH_RADIUS_KM
    )


def to_cartesian(
    unit_km: float, latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Return Earth-centred `x`, `y`, `z` columns, which need no special handling at the date line or poles."""
    radius = EARTH_RADIUS_KM / unit_km
    return {
        "x": F.expr(f"cos(radians({latitude})) * cos(radians({longitude}))") * radius,
        "y": F.expr(f"cos(radians({latitude})) * sin(radians({longitude}))") * radius,
        "z": F.expr(f"sin(radians({latitude}))") * radius,
    }
