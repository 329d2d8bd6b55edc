"""Tile jobs over all language and site points, zooms 0 to 8."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexatlas.operators import tiles as tl
from lexatlas.plans.sql_text import coord, lexical_from
from lexatlas.session import fresh_dir
from lexatlas.sources.tables import Corpus, read_table

ZMIN, ZMAX = 0, 8


def _points(spark: SparkSession, root: str) -> DataFrame:
    return tl.map_points(read_table(spark, root, "wl_languages"), read_table(spark, root, "site_records"))


def tile_points_job(spark: SparkSession, root: str) -> DataFrame:
    """Every point's containing tiles at zooms 0 to 8."""
    return tl.tile_points(_points(spark, root), ZMIN, ZMAX).select("data_type", "dataset_name", "ID",
                                                                   "z", "x", "y")


def tile_pixels_job(spark: SparkSession, root: str) -> DataFrame:
    """Every point's pixel in each containing tile."""
    return tl.tile_pixels(_points(spark, root), ZMIN, ZMAX).select(
        "data_type", "dataset_name", "ID", "z", "x", "y", "px", "py")


def tile_point_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Points per dataset and tile."""
    return tl.tile_point_counts(_points(spark, root), ZMIN, ZMAX)


def tile_pyramid_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the pyramid, write z/x/y tile files per dataset and a tile table."""
    out = out_dir or fresh_dir(spark, "tiles")
    tiles = tl.tile_pyramid(_points(spark, root), ZMIN, ZMAX)
    tl.write_tile_files(tiles, f"{out}/files").write.mode("overwrite").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def lexical_tile_pyramid_job(spark: SparkSession, root: str, search: str | None = None,
                             form_filter: str | None = None, parameter_filter: str | None = "fire") -> DataFrame:
    """Tiles of the words that match a form or concept filter, for every language dataset."""
    c = Corpus.load(spark, root)
    words = tl.word_points(c.forms, c.languages, c.parameters, search, form_filter, parameter_filter)
    return tl.tile_pyramid(words, ZMIN, ZMAX, property_keys=tl.WORD_KEYS)


_POINTS = f"""
SELECT data_type, dataset_name, ID, {coord('Latitude')} AS lat, {coord('Longitude')} AS lon FROM wl_languages
UNION ALL SELECT data_type, dataset_name, ID, Latitude, Longitude FROM site_records
"""


def _tile_rows(points: str) -> str:
    """Every (point, containing tile) for zooms 0..8, by direct bound comparison."""
    return f"""
WITH pts AS (SELECT * FROM ({points}) WHERE lat IS NOT NULL AND lon IS NOT NULL
               AND NOT isnan(lat) AND NOT isnan(lon) AND abs(lat) <= 85.0511287798),
zs AS (SELECT unnest(range(0, 9)) AS z),
cand AS (
  SELECT p.*, z, pow(2, z) AS n, CAST(floor((lon + 180) / 360 * pow(2, z)) AS BIGINT) AS tx,
         CAST(floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * pow(2, z)) AS BIGINT) AS ty
  FROM pts p, zs),
grid AS (
  SELECT c.*, tx + dx AS x, ty + dy AS y
  FROM cand c, (SELECT unnest([-1, 0, 1]) AS dx) a, (SELECT unnest([-1, 0, 1]) AS dy) b),
bounds AS (
  SELECT *, 360.0 * x / n - 180 AS w, 360.0 * (x + 1) / n - 180 AS e,
         degrees(atan(sinh(pi() * (1 - 2.0 * y / n)))) AS nn,
         degrees(atan(sinh(pi() * (1 - 2.0 * (y + 1) / n)))) AS s
  FROM grid WHERE x >= 0 AND x < n AND y >= 0 AND y < n)
SELECT * FROM bounds WHERE w <= lon AND lon <= e AND s <= lat AND lat <= nn
"""


_TILE_ROWS = _tile_rows(_POINTS)

# Tile membership of every point.
TILE_POINTS_SQL = f"""
SELECT data_type, dataset_name, ID, z::INTEGER AS z, x::INTEGER AS x, y::INTEGER AS y FROM ({_TILE_ROWS})
"""

# Points per tile.
TILE_POINT_COUNTS_SQL = f"""
SELECT data_type, dataset_name, z::INTEGER AS z, x::INTEGER AS x, y::INTEGER AS y, count(*) AS points
FROM ({_TILE_ROWS}) GROUP BY ALL
"""

# Pixel position of every point in each containing tile.
TILE_PIXELS_SQL = f"""
SELECT data_type, dataset_name, ID, z::INTEGER AS z, x::INTEGER AS x, y::INTEGER AS y,
       floor(4096 * (lon - w) / (e - w) + 0.5)::INTEGER AS px,
       floor(4096 * (ln(tan(pi() / 4 + radians(nn) / 2)) - ln(tan(pi() / 4 + radians(lat) / 2)))
             / (ln(tan(pi() / 4 + radians(nn) / 2)) - ln(tan(pi() / 4 + radians(s) / 2))) + 0.5)::INTEGER AS py
FROM ({_TILE_ROWS})
"""


def tile_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    """Longitude and latitude bounds of every tile holding a point."""
    from pyspark.sql import functions as F

    from lexatlas.functions.tiles import tile_bounds

    counts = tl.tile_point_counts(_points(spark, root), ZMIN, ZMAX)
    return counts.select("data_type", "dataset_name", "z", "x", "y",
                         tile_bounds(F.col("z"), F.col("x"), F.col("y")).alias("b")) \
        .select("data_type", "dataset_name", "z", "x", "y", "b.*")


# Bounds of every tile with a point.
TILE_BOUNDS_SQL = f"""
SELECT data_type, dataset_name, z::INTEGER AS z, x::INTEGER AS x, y::INTEGER AS y,
       any_value(w) AS west, any_value(s) AS south, any_value(e) AS east, any_value(nn) AS north
FROM ({_TILE_ROWS}) GROUP BY 1, 2, 3, 4, 5
"""


_FIRE_WORDS = f"""
SELECT l.data_type, l.dataset_name, l.ID, {coord('l.Latitude')} AS lat, {coord('l.Longitude')} AS lon
FROM {lexical_from()}
WHERE f.data_type IN ('spoken_language', 'sign_language') AND p.Name ILIKE '%fire%'
"""

# Words whose parameter is named after fire, per dataset and tile.
FIRE_WORD_COUNTS_SQL = f"""
SELECT data_type, dataset_name, z::INTEGER AS z, x::INTEGER AS x, y::INTEGER AS y, count(*) AS n_features
FROM ({_tile_rows(_FIRE_WORDS)}) GROUP BY ALL
"""
