"""Vector-tile pyramids over language and site points.

Every point is assigned to each tile containing it at each zoom with array
expressions (no spatial join), then projected to the tile's 4096-unit grid.
Encoding avoids gathering a tile's points in one task: points of a tile are
hashed into chunks of bounded size, each chunk encodes its features with
value indices offset by the value counts of the chunks before it (a prefix
sum over a tile's few chunks).  The bytes are concatenated in the JVM, first
those of each chunk, then the chunks of a tile.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F

from lexatlas.session import as_uri

from lexatlas.functions import mvt
from lexatlas.functions.coords import parse_coordinate
from lexatlas.functions.text import matches, matches_any
from lexatlas.functions.tiles import pixel_x, pixel_y, with_containing_tiles
from lexatlas.operators.lexicon import lexical_rows
from lexatlas.sources.tables import LANGUAGE_TYPES

TILE = ["data_type", "dataset_name", "z", "x", "y"]
LANGUAGE_PROPS = ["data_type", "dataset_name", "ID", "Name", "Glottocode", "ISO639P3", "Family",
                  "Macroarea", "Country"]
SITE_PROPS = ["data_type", "dataset_name", "ID", "Name", "Description", "Media_URL", "Date"]
# Property keys of every layer: the dataset, then the non-coordinate columns.
PROPERTY_KEYS = ["dataset"] + LANGUAGE_PROPS + ["Description", "Media_URL", "Date"]
WORD_PROPS = LANGUAGE_PROPS + ["form_value", "parameter_name"]
WORD_KEYS = ["dataset"] + WORD_PROPS


def _props(cols: list[str]) -> tuple[F.Column, F.Column]:
    pairs = F.array(F.struct(F.lit("dataset").alias("k"), F.col("dataset_name").alias("v")),
                    *[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in cols])
    kept = F.filter(pairs, lambda p: p["v"].isNotNull())
    return F.transform(kept, lambda p: p["k"]), F.transform(kept, lambda p: p["v"])


def map_points(languages: DataFrame, sites: DataFrame, search: str | None = None) -> DataFrame:
    """Points of every language and site row (repeats kept) with parseable
    coordinates; zeros are kept.  Columns: data_type, dataset_name, ID, lat,
    lon, prop_keys, prop_values."""
    lang = languages
    pred = matches(F.col("Name"), search)
    if pred is not None:
        lang = lang.where(pred)
    lk, lv = _props(LANGUAGE_PROPS)
    lang = lang.select("data_type", "dataset_name", "ID",
                       parse_coordinate(F.col("Latitude")).alias("lat"),
                       parse_coordinate(F.col("Longitude")).alias("lon"),
                       lk.alias("prop_keys"), lv.alias("prop_values"))
    site = sites
    pred = matches_any([F.col("Name"), F.col("Description")], search)
    if pred is not None:
        site = site.where(pred)
    sk, sv = _props(SITE_PROPS)
    site = site.select("data_type", "dataset_name", "ID", F.col("Latitude").alias("lat"),
                       F.col("Longitude").alias("lon"), sk.alias("prop_keys"), sv.alias("prop_values"))
    return lang.unionByName(site).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def word_points(forms: DataFrame, languages: DataFrame, parameters: DataFrame, search: str | None = None,
                form_filter: str | None = None, parameter_filter: str | None = None) -> DataFrame:
    """A point for every word of a language dataset that passes the text filters.

    ``search`` matches the language's Name, ``form_filter`` the word and
    ``parameter_filter`` the parameter's Name; one of the last two is
    required.  Each filter narrows its own table before the join.  Columns and
    coordinates are those of :func:`map_points`; the word and its parameter
    are additional properties.
    """
    if not (form_filter or parameter_filter):
        raise ValueError("word tiles need a form filter or a concept filter")
    narrowed = []
    for table, column, text in ((forms, "Value", form_filter), (languages, "Name", search),
                                (parameters, "Name", parameter_filter)):
        table = table.where(F.col("data_type").isin(*LANGUAGE_TYPES))
        wanted = matches(F.col(column), text)
        narrowed.append(table if wanted is None else table.where(wanted))
    words = (lexical_rows(*narrowed).withColumn("lat", parse_coordinate(F.col("Latitude")))
             .withColumn("lon", parse_coordinate(F.col("Longitude")))
             .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
             .select("data_type", "dataset_name", F.col("language_id").alias("ID"), "lat", "lon",
                     *[c for c in LANGUAGE_PROPS if c not in ("data_type", "dataset_name", "ID")],
                     F.col("Value").alias("form_value"), "parameter_name"))
    keys, values = _props(WORD_PROPS)
    return words.select("data_type", "dataset_name", "ID", "lat", "lon", keys.alias("prop_keys"),
                        values.alias("prop_values"))


def tile_points(points: DataFrame, zmin: int = 0, zmax: int = 8) -> DataFrame:
    """One row per point and containing tile, for each zoom in zmin..zmax."""
    with_z = points.withColumn("z", F.explode(F.sequence(F.lit(zmin), F.lit(zmax))))
    return with_containing_tiles(with_z, "lat", "lon", "z")


def tile_pixels(points: DataFrame, zmin: int = 0, zmax: int = 8) -> DataFrame:
    tiles = tile_points(points, zmin, zmax)
    return tiles.withColumn("px", pixel_x(F.col("lon"), F.col("x"), F.col("z"))) \
                .withColumn("py", pixel_y(F.col("lat"), F.col("y"), F.col("z")))


def tile_point_counts(points: DataFrame, zmin: int = 0, zmax: int = 8) -> DataFrame:
    return (tile_points(points, zmin, zmax).groupBy(*TILE)
            .agg(F.count(F.lit(1)).alias("points")))


ENCODED_TYPE = T.StructType([T.StructField("features", T.BinaryType()),
                             T.StructField("vals", T.BinaryType())])


def _point_encoder(property_keys: list[str]):
    """Feature and value bytes of each point, its values indexed from its start."""
    key_index = {k: i for i, k in enumerate(property_keys)}

    @F.pandas_udf(ENCODED_TYPE)
    def encode(px: pd.Series, py: pd.Series, keys: pd.Series, values: pd.Series,
               starts: pd.Series) -> pd.DataFrame:
        feats, vals = mvt.encode_points(px, py, keys, values, starts, key_index)
        return pd.DataFrame({"features": feats, "vals": vals})

    return encode


def _varint_bytes(n: F.Column) -> F.Column:
    """Protocol-buffer varint of a non-negative integer column, as binary."""
    n = n.cast("long")
    parts = []
    for i in range(10):
        rest = F.shiftrightunsigned(n, 7 * i)
        more = F.shiftrightunsigned(n, 7 * (i + 1)) != 0
        byte = F.when(more, rest.bitwiseAND(F.lit(127)).bitwiseOR(F.lit(128))) \
            .otherwise(rest.bitwiseAND(F.lit(127)))
        parts.append(F.when(F.lit(i == 0) | (rest != 0), F.lpad(F.hex(byte), 2, "0")).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def _delimited(field: int, payload: F.Column) -> F.Column:
    """A length-delimited protocol-buffer field holding ``payload`` (binary)."""
    tag = F.unhex(F.lit(format((field << 3) | mvt.WIRE_BYTES, "02X")))
    return F.concat(tag, _varint_bytes(F.octet_length(payload)), payload)


def _layer_header(name: F.Column, property_keys: list[str]) -> F.Column:
    """Version, name, extent and key table of a layer named ``name``."""
    version = mvt.key(mvt.LAYER_VERSION, mvt.WIRE_VARINT) + mvt.varint(2)
    extent = mvt.key(mvt.LAYER_EXTENT, mvt.WIRE_VARINT) + mvt.varint(4096)
    keys = b"".join(mvt.length_delimited(mvt.LAYER_KEYS, k.encode("utf-8")) for k in property_keys)
    return F.concat(F.unhex(F.lit(version.hex())),
                    _delimited(mvt.LAYER_NAME, F.encode(name, "UTF-8")),
                    F.unhex(F.lit((extent + keys).hex())))


def _joined(column: str, order: str) -> F.Column:
    """Aggregate: the binaries of a group, one after the other."""
    return F.expr(f"listagg({column}) within group (order by {order})").alias(column)


def tile_pyramid(points: DataFrame, zmin: int = 0, zmax: int = 8, chunks: int = 256,
                 property_keys: list[str] = PROPERTY_KEYS) -> DataFrame:
    """One Mapbox Vector Tile per (data_type, dataset_name, z, x, y) with points.

    Points of a tile are hashed into ``chunks`` chunks, so no window or sort
    ever holds a whole large tile.  Row keys are hashes of the point's
    columns (deterministic, so the expanded points are shuffled once and the
    shuffle is reused); copies of a point tie, which the running sum allows.
    A point's values take indices from its start: the value count of the
    chunks before its chunk (a window over one tile's chunk totals) plus that
    of the points before it in its chunk (a running sum over one chunk).
    Feature bytes come from a vectorised encoder over Arrow batches that mix
    tiles freely.  They are joined in start order, per chunk and then per tile,
    so no task gathers one entry for each point of a tile.  ``property_keys``
    lists every property that the points may have.
    """
    uid = F.xxhash64("data_type", "dataset_name", "ID", "lat", "lon", "prop_values")
    pix = (tile_pixels(points.withColumn("_uid", uid), zmin, zmax)
           .withColumn("_nv", F.size("prop_keys").cast("bigint"))
           .withColumn("chunk", F.pmod(F.xxhash64("_uid"), F.lit(chunks))))
    part = TILE + ["chunk"]
    in_chunk = Window.partitionBy(*part).orderBy("_uid")
    running = (pix.withColumn("_upto", F.sum("_nv").over(
        in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    per_chunk = running.groupBy(*part).agg(F.max("_upto").alias("_vals"))
    before = Window.partitionBy(*TILE).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(*part, F.coalesce(F.sum("_vals").over(before), F.lit(0)).alias("_offset"))
    start = F.col("_offset") + F.col("_upto") - F.col("_nv")
    encoded = (running.join(offsets, part)
               .select(*part, start.alias("_start"),
                       _point_encoder(property_keys)(F.col("px"), F.col("py"), F.col("prop_keys"),
                                                     F.col("prop_values"), start).alias("e"))
               .select(*part, "_start", "e.*"))
    joined = encoded.groupBy(*part).agg(F.count(F.lit(1)).alias("n_features"), _joined("features", "_start"),
                                        _joined("vals", "_start"))
    tiles = joined.groupBy(*TILE).agg(F.sum("n_features").alias("n_features"), _joined("features", "chunk"),
                                      _joined("vals", "chunk"))
    layer = F.concat(_layer_header(F.col("dataset_name"), property_keys), F.col("features"), F.col("vals"))
    return (tiles.withColumn("_layer", layer)
            .select(*TILE, "n_features", _delimited(mvt.TILE_LAYERS, F.col("_layer")).alias("mvt")))


def write_tile_files(tiles: DataFrame, root: str) -> DataFrame:
    """Write each tile to ``<root>/<data_type>/<dataset_name>/<z>/<x>/<y>.mvt``.

    Tasks write their own tiles through pyarrow's filesystem layer (local,
    HDFS or object stores); a retried task rewrites the same files.  Rows pass
    through unchanged so the caller can also store the table.
    """
    schema, uri = tiles.schema, as_uri(root)

    def write(batches):
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(uri)
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                folder = f"{base}/{r.data_type}/{r.dataset_name}/{r.z}/{r.x}"
                fs.create_dir(folder, recursive=True)
                with fs.open_output_stream(f"{folder}/{r.y}.mvt") as out:
                    out.write(bytes(r.mvt))
            yield pdf

    return tiles.mapInPandas(write, schema)
