"""Tile membership, pixels, counts and encoded pyramids."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexatlas.functions.mvt import decode_tile, layer_header, point_feature, string_value, wrap_layer
from lexatlas.functions.tiles import tile_bounds
from lexatlas.operators import tiles as tl
from lexatlas.plans import tiles as P
from lexatlas.sources.tables import Corpus
from tests.conftest import duck
from tests.helpers import assert_matches_sql

JOBS = [(P.tile_points_job, P.TILE_POINTS_SQL), (P.tile_point_counts_job, P.TILE_POINT_COUNTS_SQL),
        (P.tile_pixels_job, P.TILE_PIXELS_SQL), (P.tile_bounds_job, P.TILE_BOUNDS_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, sf_small, duck_small, job, sql):
    assert_matches_sql(job(spark, sf_small), duck_small, sql)


def _points(spark, rows):
    langs = spark.createDataFrame(
        [("spoken_language", "d", str(i), f"n{i}", None, None, la, lo, None, None, None)
         for i, (la, lo) in enumerate(rows)],
        "data_type string, dataset_name string, ID string, Name string, Glottocode string, "
        "ISO639P3 string, Latitude string, Longitude string, Family string, Macroarea string, "
        "Country string")
    sites = spark.createDataFrame([], "data_type string, dataset_name string, ID string, Name string, "
                                      "Latitude double, Longitude double, Description string, "
                                      "Media_URL string, Date string")
    return tl.map_points(langs, sites)


def test_bounds(spark):
    df = spark.createDataFrame([(0, 0, 0), (1, 1, 0)], "z int, x int, y int")
    b = [r[0] for r in df.select(tile_bounds(df.z, df.x, df.y)).collect()]
    assert b[0].west == -180 and b[0].east == 180 and abs(b[0].north - 85.0511287798) < 1e-9
    assert b[1].west == 0 and b[1].east == 180 and b[1].south == 0


def test_edges_corners_and_pixels(spark):
    pts = _points(spark, [("0", "0"), ("51.5", "-0.12"), ("88.5", "10"), ("unknown", "1")])
    rows = tl.tile_pixels(pts, 0, 1).collect()
    at1 = sorted((r.x, r.y) for r in rows if r.ID == "0" and r.z == 1)
    assert at1 == [(0, 0), (0, 1), (1, 0), (1, 1)]
    (london,) = [r for r in rows if r.ID == "1" and r.z == 0]
    assert (london.px, london.py) == (2047, 1362)
    assert not [r for r in rows if r.ID in ("2", "3")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pyramid_decodes_to_pixels(spark, data_dir, scale):
    pts = P._points(spark, os.path.join(data_dir, scale))
    expected = Counter((r.data_type, r.dataset_name, r.z, r.x, r.y, r.px, r.py, r.ID)
                       for r in tl.tile_pixels(pts, 0, 3).collect())
    for chunks in (256, 1, 3):
        tiles = tl.tile_pyramid(pts, 0, 3, chunks=chunks).collect()
        got = Counter()
        for t in tiles:
            (layer,) = decode_tile(t.mvt)
            assert layer["name"] == t.dataset_name and layer["extent"] == 4096
            assert len(layer["features"]) == t.n_features
            for px, py, props in layer["features"]:
                assert props["dataset"] == t.dataset_name
                assert "Latitude" not in props
                got[(t.data_type, t.dataset_name, t.z, t.x, t.y, px, py, props["ID"])] += 1
        assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_word_tiles_hold_the_matching_words(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    tiles = P.lexical_tile_pyramid_job(spark, root).persist()
    assert_matches_sql(tiles.drop("mvt"), duck(root), P.FIRE_WORD_COUNTS_SQL)
    for tile in tiles.where("z = 2").collect():
        (layer,) = decode_tile(tile.mvt)
        assert layer["name"] == tile.dataset_name and len(layer["features"]) == tile.n_features
        for _, _, props in layer["features"]:
            assert "fire" in props["parameter_name"].lower() and props["dataset"] == tile.dataset_name
            assert set(props) <= set(tl.WORD_KEYS)
    tiles.unpersist()


def test_word_tiles_combine_their_filters(spark, sf_tiny):
    c = Corpus.load(spark, sf_tiny)
    whole = tl.word_points(c.forms, c.languages, c.parameters, form_filter="a", parameter_filter="")
    name, value = whole.select("prop_keys", "prop_values").where("array_contains(prop_keys, 'Name')").first()
    props = dict(zip(name, value))
    some = tl.word_points(c.forms, c.languages, c.parameters, search=props["Name"].upper(), form_filter="a")
    assert 0 < some.count() < whole.count()
    with pytest.raises(ValueError):
        tl.word_points(c.forms, c.languages, c.parameters, search="a", form_filter="")


def test_feature_bytes_follow_the_wire_format():
    # A point feature with one tag pair at pixel (25, 17), as in the MVT 2.1 examples:
    # tags [0, 0], type POINT, geometry [9, 50, 34].
    assert point_feature(25, 17, [0, 0]) == bytes([0x12, 0x0B, 0x12, 0x02, 0x00, 0x00, 0x18, 0x01,
                                                    0x22, 0x03, 0x09, 0x32, 0x22])
    layer = layer_header("d", ["k"]) + point_feature(25, 17, [0, 0]) + string_value("v")
    (decoded,) = decode_tile(wrap_layer(layer))
    assert decoded["features"] == [(25, 17, {"k": "v"})]


def test_pyramid_job_writes_tile_files(spark, sf_tiny, scratch):
    out = os.path.join(scratch, "pyr")
    df = P.tile_pyramid_job(spark, sf_tiny, out_dir=out)
    r = df.orderBy(F.desc("n_features")).first()
    path = os.path.join(out, "files", r.data_type, r.dataset_name, str(r.z), str(r.x), f"{r.y}.mvt")
    with open(path, "rb") as fh:
        assert fh.read() == bytes(r.mvt)
    assert df.count() == P.tile_point_counts_job(spark, sf_tiny).count()


def test_batch_encoder_equals_single_encoder():
    from lexatlas.functions import mvt

    rows = [(0, 0, ["a", "b"], ["x", "é"], 0), (4096, 17, ["b"], ["y" * 200], 127),
            (25, 4000, ["a", "b", "c"], ["", "日本", "x"], 2 ** 31)]
    index = {"a": 0, "b": 1, "c": 200}
    feats, vals = mvt.encode_points(*zip(*rows), index)
    for (px, py, ks, vs, start), f, v in zip(rows, feats, vals):
        tags = [x for j, k in enumerate(ks) for x in (index[k], start + j)]
        assert f == mvt.point_feature(px, py, tags)
        assert v == b"".join(mvt.string_value(t) for t in vs)
