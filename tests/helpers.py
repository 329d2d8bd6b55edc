"""Bag comparison of Spark results with rows from DuckDB or Python."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, expected_rows, columns=None):
    got = bag(tuple(r) for r in df.collect())
    exp = bag(expected_rows)
    if columns is not None:
        assert df.columns == columns
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, (
        f"{sum(got.values())} rows vs {sum(exp.values())} expected; "
        f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}")


def assert_matches_sql(df, con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    assert_same_rows(df, cur.fetchall(), columns=cols)
