"""Great-circle distance and travel speed expressions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillwatch.functions.numbers import MAX_DOUBLE, sql_double

# One degree of arc = 60 nautical miles * 1.1515 miles per nautical mile * 1.609344 km per mile.
KM_PER_DEGREE = 111.18957696
EARTH_RADIUS_KM = math.degrees(KM_PER_DEGREE)

# SQL expressions that convert the `latitude` and `longitude` columns to geocentric Cartesian coordinates in km.
CARTESIAN_EXPRS = {
    "x": f"{sql_double(EARTH_RADIUS_KM)} * cos(radians(latitude)) * cos(radians(longitude))",
    "y": f"{sql_double(EARTH_RADIUS_KM)} * cos(radians(latitude)) * sin(radians(longitude))",
    "z": f"{sql_double(EARTH_RADIUS_KM)} * sin(radians(latitude))",
}


def great_circle_km(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Return the distance in km between two points given in degrees, or null if any coordinate is null.

    The haversine formula is accurate at short distances, is symmetric and returns exactly 0 for identical points.
    """
    sin_half_dlat = f"sin(radians({latitude_a} - {latitude_b}) / 2)"
    sin_half_dlon = f"sin(radians({longitude_a} - {longitude_b}) / 2)"
    haversine = f"pow({sin_half_dlat}, 2) + cos(radians({latitude_a})) * cos(radians({latitude_b})) * pow({sin_half_dlon}, 2)"
    # Floating-point error can push the haversine just above 1 for antipodal points, where asin returns NaN.
    return expr(
        f"{sql_double(2 * EARTH_RADIUS_KM)} * nanvl(asin(sqrt(abs({haversine}))), pi() / 2)"
    )


def speed_kmps(distance_km: str, elapsed_s: str) -> Column:
    """Return the speed in km/s, `MAX_DOUBLE` if elapsed time is zero or negative, or null if either input is null."""
    return expr(
        f"""CASE WHEN {elapsed_s} > 0 THEN {distance_km} / {elapsed_s}
                 WHEN {elapsed_s} <= 0 AND {distance_km} IS NOT NULL THEN {MAX_DOUBLE} END"""
    )
