"""Web-Mercator tile math as Spark column expressions.

With n = 2^z, tile (z, x, y) spans longitude west = 360x/n - 180 to
east = 360(x+1)/n - 180 and latitude north = degrees(atan(sinh(pi(1-2y/n))))
down to south (the same with y+1).  Bounds are inclusive, so a point on an
edge belongs to both neighbours and a corner point to four tiles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LAT = 85.0511287798
EXTENT = 4096


def west(x: Column, n: Column) -> Column:
    return F.lit(360.0) * x / n - F.lit(180.0)


def north(y: Column, n: Column) -> Column:
    return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (F.lit(1.0) - F.lit(2.0) * y / n))))


def mercator(lat_deg: Column) -> Column:
    """m(phi) = ln(tan(pi/4 + phi/2)), phi in radians."""
    return F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat_deg) / 2))


def with_containing_tiles(df: DataFrame, lat: str, lon: str, z: str) -> DataFrame:
    """Add x and y: one row per tile at zoom ``z`` that contains the point.

    The fractional tile index is computed once; the 3 x 3 neighbouring
    candidates are exploded and kept when the exact inclusive bounds hold,
    so rounding never loses an edge and a corner point gets all four tiles.
    Plain expressions keep this inside whole-stage code generation.
    """
    la, lo, zz = F.col(lat), F.col(lon), F.col(z)
    n = F.pow(F.lit(2.0), zz)
    lat_r = F.radians(la)
    inside = (~F.isnan(la)) & (F.abs(lo) <= 180.0) & (F.abs(la) <= MAX_LAT)
    tx = F.floor((lo + 180.0) / 360.0 * n)
    ty = F.floor((F.lit(1.0) - F.ln(F.tan(lat_r) + F.lit(1.0) / F.cos(lat_r)) / F.lit(math.pi)) / 2.0 * n)
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    cand = (df.where(inside)
            .withColumn("_tx", tx).withColumn("_ty", ty)
            .withColumn("_dx", F.explode(offsets)).withColumn("_dy", F.explode(offsets))
            .withColumn("x", (F.col("_tx") + F.col("_dx")).cast("int"))
            .withColumn("y", (F.col("_ty") + F.col("_dy")).cast("int")))
    x, y = F.col("x"), F.col("y")
    keep = ((x >= 0) & (x < n) & (y >= 0) & (y < n)
            & (west(x, n) <= lo) & (lo <= west(x + 1, n))
            & (north(y + 1, n) <= la) & (la <= north(y, n)))
    return cand.where(keep).drop("_tx", "_ty", "_dx", "_dy")


def pixel_x(lon: Column, x: Column, z: Column) -> Column:
    n = F.pow(F.lit(2.0), z)
    w, e = west(x, n), west(x + 1, n)
    return F.floor(F.lit(float(EXTENT)) * (lon - w) / (e - w) + 0.5).cast("int")


def pixel_y(lat: Column, y: Column, z: Column) -> Column:
    n = F.pow(F.lit(2.0), z)
    mn, ms = mercator(north(y, n)), mercator(north(y + 1, n))
    return F.floor(F.lit(float(EXTENT)) * (mn - mercator(lat)) / (mn - ms) + 0.5).cast("int")


def tile_bounds(z: Column, x: Column, y: Column) -> Column:
    """struct(west, south, east, north) of a tile."""
    n = F.pow(F.lit(2.0), z)
    return F.struct(west(x, n).alias("west"), north(y + 1, n).alias("south"),
                    west(x + 1, n).alias("east"), north(y, n).alias("north"))
