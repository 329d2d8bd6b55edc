"""Global 1-based positions in a total order, without a single-task window.

``row_number() OVER (ORDER BY x)`` moves every row into one task.  Instead the
rows are range-partitioned and sorted, materialised once in the checkpoint
folder (so both passes below see the same partitions), counted per partition,
and each row's position is its partition's offset plus its row number inside
the partition.  Only one count per partition reaches the join, so the
broadcast side is bounded by the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_global_rank(df: DataFrame, order_cols: list[str], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position under ascending ``order_cols`` (nulls first).

    Ties get distinct, arbitrary consecutive positions; callers rank distinct keys.
    """
    from lexatlas.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    parts = (df.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("_part", F.spark_partition_id())
             .checkpoint(eager=True))
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_part").orderBy(*order)
    ranked = (parts.withColumn("_rn", F.row_number().over(local))
              .join(F.broadcast(offsets), "_part")
              .withColumn(name, (F.col("_off") + F.col("_rn")).cast("bigint")))
    return ranked.drop("_part", "_rn", "_off")
