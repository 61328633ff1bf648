"""Geospatial column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check that `latitude` and `longitude` are within their valid ranges."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def haversine_km(start: tuple[Column, Column], end: tuple[Column, Column]) -> Column:
    """Return the haversine distance in km between two (latitude, longitude) pairs in degrees."""
    start_lat, start_lon, end_lat, end_lon = (
        radians(angle) for angle in (*start, *end)
    )
    lat_term = F.pow(sin((end_lat - start_lat) / 2), 2)
    lon_term = F.pow(sin((end_lon - start_lon) / 2), 2)
    haversine = lat_term + cos(start_lat) * cos(end_lat) * lon_term
    # Floating-point error can push the haversine of antipodal points slightly above 1.
    return atan2(sqrt(haversine), sqrt(F.abs(1 - haversine))) * (2 * EARTH_RADIUS_KM)
