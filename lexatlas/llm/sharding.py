"""Shards of nearly equal size whose equal texts stay together.

Longest-processing-time scheduling: groups sorted by size go one after another
to the least-loaded shard, held in a heap.  The heap runs over a bounded
number of units: a group with more than its share of bytes is a unit of its
own, smaller groups are bundled by hash.  There are at most two units per
``UNITS_PER_SHARD`` and shard, whatever the number of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNITS_PER_SHARD = 1000
ROWS_PER_CELL = 50_000
ROW_BYTES = 16


def least_loaded(sizes: list[int], shards: int) -> list[int]:
    """Shard of each unit: largest first, each to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    place = [0] * len(sizes)
    for unit in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = heap[0]
        place[unit] = shard
        heapq.heapreplace(heap, (load + sizes[unit], shard))
    return place


def balanced_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Put every document row into a shard 0 to ``shards`` - 1.

    Returns the id, ``size`` (UTF-8 bytes plus 16), ``text_crc32``, ``shard``
    and ``slot``, the row's place in its shard, gapless from 0.  Rows with
    equal texts share a shard.  A null text counts as an empty one; other
    columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"),
                       (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    key = ["text_hash", "text_crc32", "size"]
    groups = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    weight = F.col("size") * F.col("n")
    total, count = groups.agg(F.sum(weight), F.sum("n")).first()
    limit = shards * UNITS_PER_SHARD
    share = (total or 0) / limit
    bundle = F.pmod(F.xxhash64("text_hash", "size"), F.lit(limit))

    large = [tuple(r) for r in groups.filter(weight >= share).select(*key, weight).collect()]
    small = [tuple(r) for r in groups.filter(weight < share).groupBy(bundle.alias("bundle"))
             .agg(F.sum(weight)).collect()]
    place = least_loaded([u[-1] for u in large] + [u[-1] for u in small], shards)
    own = spark.createDataFrame([(*u[:-1], s) for u, s in zip(large, place)],
                                "text_hash long, text_crc32 long, size long, own_shard int")
    bundles = spark.createDataFrame([(u[0], s) for u, s in zip(small, place[len(large):])],
                                    "bundle long, bundle_shard int")

    cells = max(1, -(-(count or 0) // (shards * ROWS_PER_CELL)))
    placed = (rows.join(F.broadcast(own), key, "left").withColumn("bundle", bundle)
              .join(F.broadcast(bundles), "bundle", "left")
              .select("id", "size", "text_crc32",
                      F.coalesce("own_shard", "bundle_shard").alias("shard"),
                      F.pmod(F.xxhash64("id"), F.lit(cells)).alias("cell")))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
               .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "cell").orderBy("id", "text_crc32", "size")
    return (placed.withColumn("slot", F.row_number().over(within) - 1)
            .join(offsets, ["shard", "cell"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("slot") + F.col("offset")).cast("long").alias("slot")))
