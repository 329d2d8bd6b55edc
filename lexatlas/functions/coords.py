"""Coordinate parsing and validity rules, as Spark column expressions.

Language coordinates are stored as text.  A coordinate is *valid* for the map
when its text, trimmed of spaces, is a decimal number (optional sign and
exponent, or NaN) whose value is not zero.  There is no range check, so
points on the equator or prime meridian are dropped, as the map always did.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign and exponent, or NaN in any case.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NAN_PATTERN = r"^[+-]?(?i:nan)$"


def parse_coordinate(text: Column) -> Column:
    """Trimmed text as a double, or null when it is not a decimal number."""
    t = F.trim(text)
    ok = t.rlike(DECIMAL_PATTERN) | t.rlike(NAN_PATTERN)
    return F.when(ok, t.try_cast("double"))


def valid_coordinate(text: Column) -> Column:
    """True when the text parses as a non-zero number (NaN passes)."""
    value = parse_coordinate(text)
    return F.coalesce(value != F.lit(0.0), F.lit(False))


def valid_language_point(lat: Column, lon: Column) -> Column:
    return valid_coordinate(lat) & valid_coordinate(lon)


def mappable_site(lat: Column, lon: Column) -> Column:
    """Double coordinates, both non-null and non-zero; NaN passes."""
    return (F.coalesce(lat != F.lit(0.0), F.lit(False))
            & F.coalesce(lon != F.lit(0.0), F.lit(False)))


def usable_point(lat_text: Column, lon_text: Column) -> Column:
    """Strict coordinates: finite, in range and not a placeholder pair.

    Placeholder pairs are (0, 0) and (1, 1).
    """
    lat = parse_coordinate(lat_text)
    lon = parse_coordinate(lon_text)
    finite = (~F.isnan(lat)) & (~F.isnan(lon))
    in_range = (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    placeholder = ((lat == 0) & (lon == 0)) | ((lat == 1) & (lon == 1))
    return F.coalesce(finite & in_range & ~placeholder, F.lit(False))


def radius_box(lat: float, lon: float, radius_km: float) -> tuple[float, float, float, float]:
    """The inclusive degree box around a centre: (lat_lo, lat_hi, lon_lo, lon_hi).

    dlat = r / 111 and dlon = r / (111 cos(lat)); at a zero cosine dlon = dlat.
    The box does not wrap at +-180.
    """
    import math

    dlat = radius_km / 111.0
    cos_lat = math.cos(math.radians(lat))
    dlon = dlat if cos_lat == 0 else radius_km / (111.0 * cos_lat)
    return lat - dlat, lat + dlat, lon - dlon, lon + dlon


def in_box(lat: Column, lon: Column, box: tuple[float, float, float, float]) -> Column:
    lat_lo, lat_hi, lon_lo, lon_hi = box
    return lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi)
