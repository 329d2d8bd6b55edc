"""Property tests: tokenizer round trips, text matching rules and
independence from row order and partitioning."""

from __future__ import annotations

import csv
import io
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexatlas.functions.csv_text import parse_csv
from lexatlas.functions.text import matches, simple_lower_text

CELL = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\té日İ')), max_size=8)


@settings(max_examples=200, deadline=None)
@given(n_cols=st.integers(1, 4), data=st.data(), bom=st.booleans(), crlf=st.booleans())
def test_csv_round_trip(n_cols, data, bom, crlf):
    header = [f"c{i}" for i in range(n_cols)]
    rows = data.draw(st.lists(st.lists(CELL, min_size=n_cols, max_size=n_cols), max_size=6))
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n" if crlf else "\n")
    writer.writerow(header)
    for r in rows:
        if n_cols == 1 and r[0] == "":
            out.write('""' + ("\r\n" if crlf else "\n"))
        else:
            writer.writerow(r)
    text = ("﻿" if bom else "") + out.getvalue()
    p = parse_csv(text)
    assert p.ok and p.header == header
    # CRLF counts as LF everywhere, also inside quotes; a lone CR stays as it is.
    expect = [[(c.replace("\r\n", "\n") or None) for c in r] for r in rows]
    assert p.records == expect


def _like_by_regex(value, s):
    if value is None:
        return False
    pattern = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch)
                      for ch in simple_lower_text(s))
    return re.search(pattern, simple_lower_text(value), re.DOTALL) is not None


TEXT = st.text(alphabet=st.sampled_from(list("aAbB%_\\ éÉİıΣσς")), max_size=6)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=12), s=TEXT)
def test_text_match_follows_the_rule(spark, values, s):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    pred = matches(F.col("v"), s)
    if pred is None:
        assert s == ""
        return
    got = {r.i for r in df.where(pred).collect()}
    assert got == {i for i, v in enumerate(values) if _like_by_regex(v, s)}


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(1, 7), seed=st.integers(0, 10))
def test_results_ignore_partitioning(spark, sf_tiny, parts, seed):
    from lexatlas.operators import catalog, lexicon
    from lexatlas.sources.tables import Corpus

    c = Corpus.load(spark, sf_tiny)
    shuffled = c.forms.orderBy(F.rand(seed)).repartition(parts)
    base = sorted(map(tuple, lexicon.lexical_join(c.forms, c.languages, c.parameters).collect()),
                  key=repr)
    moved = sorted(map(tuple, lexicon.lexical_join(shuffled, c.languages.repartition(parts),
                                                   c.parameters).collect()), key=repr)
    assert base == moved
    a = sorted(map(tuple, catalog.language_concept_counts(c.forms, c.parameters).collect()))
    b = sorted(map(tuple, catalog.language_concept_counts(shuffled, c.parameters).collect()))
    assert a == b


def _tiles_brute(lat, lon, z):
    import math

    n = 2 ** z
    out = set()
    for x in range(n):
        for y in range(n):
            west, east = 360.0 * x / n - 180.0, 360.0 * (x + 1) / n - 180.0
            north = math.degrees(math.atan(math.sinh(math.pi * (1 - 2.0 * y / n))))
            south = math.degrees(math.atan(math.sinh(math.pi * (1 - 2.0 * (y + 1) / n))))
            if west <= lon <= east and south <= lat <= north and abs(lat) <= 85.0511287798:
                out.add((x, y))
    return out


EDGES = [0.0, 90.0, -90.0, 180.0, -180.0, 45.0, 22.5, 85.0511287798, -85.0511287798, 85.06]
COORD = st.one_of(st.sampled_from(EDGES), st.floats(-180, 180, allow_nan=False, width=32))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=st.lists(st.tuples(COORD, COORD), min_size=1, max_size=25))
def test_tile_membership_equals_bound_checks(spark, points):
    from lexatlas.functions.tiles import with_containing_tiles

    rows = [(i, max(-90.0, min(90.0, la)), lo) for i, (la, lo) in enumerate(points)]
    df = spark.createDataFrame(rows, "i int, lat double, lon double")
    with_z = df.withColumn("z", F.explode(F.sequence(F.lit(0), F.lit(4))))
    got = with_containing_tiles(with_z, "lat", "lon", "z").select("i", "z", "x", "y").collect()
    have = {(r.i, r.z, r.x, r.y) for r in got}
    want = {(i, zz, x, y) for i, la, lo in rows for zz in range(5) for x, y in _tiles_brute(la, lo, zz)}
    assert have == want
