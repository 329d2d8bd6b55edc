"""Joins that divide the rows of one frequent key over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], spread_by: list[str],
            parts: int = 1024) -> DataFrame:
    """Inner join of ``rows`` with a ``table`` that holds each key once.

    A plain join brings all rows of a key to one task.  Here the rows of a key
    are dealt by ``spread_by`` over up to ``parts`` parts; the table is joined
    to the distinct (key, part) pairs, at most ``parts`` for a key, and these
    to the rows.
    """
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(*spread_by), F.lit(parts)).cast("int"))
    known = dealt.select(*keys, "__part").distinct().join(table, keys)
    return dealt.join(known, [*keys, "__part"]).drop("__part")
