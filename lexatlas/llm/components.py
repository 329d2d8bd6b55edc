"""Connected components of a link table, by alternating stars.

Each round points every node at the smallest node it knows and keeps the
links that still matter.  No node's neighbours are gathered: the rounds are
minimum aggregations and joins, and every round is written to the shared
folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexatlas.llm.storage import stored, stored_alone


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.filter("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node links to one other at most, and that one to none: no star would change them."""
    ends = links.select("a", F.lit(1).alias("up")).unionByName(links.select(F.col("b").alias("a"), F.lit(0).alias("up")))
    return ends.groupBy("a").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).filter(
        "ups > 1 or (ups > 0 and least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is its smallest node.

    Links with a null end or both ends equal are ignored; nodes without links
    are absent.
    """
    def rounds() -> DataFrame:
        now = stored(links.select("a", "b").filter("a != b").distinct(), "links")
        while True:
            now = stored(_small_star(_large_star(now)), "links")
            if _settled(now):
                return now.select(F.col("a").alias("node"), F.col("b").alias("component"))

    return stored_alone(rounds, "components")
