"""Sums along a linked list that is spread over a cluster.

The list is shortened in rounds: every item flips a coin that its id and the
round decide, and an item with heads takes over its successor with tails,
weights included.  Each round removes about a quarter of the items with one
join on the successor.  What is left, at most ``small`` items, is summed in one
task; then the rounds are undone in reverse order.  Every round is written to
the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexatlas.llm.storage import stored

SMALL_LIST = 50_000


def sums_to_end(items: np.ndarray, successors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights from each item to the end of its list, by pointer jumping.

    A successor that is no item ends a list.  ``weights`` has a row per weight.
    """
    order = np.argsort(items)
    place = np.minimum(np.searchsorted(items, successors, sorter=order), len(items) - 1)
    n = len(items)
    following = np.where(items[order[place]] == successors, order[place], n)
    following = np.append(following, n)
    sums = np.concatenate([weights, np.zeros((len(weights), 1), dtype=np.int64)], axis=1)
    while (following[:n] != n).any():
        sums = sums + np.where(following != n, sums[:, following], 0)
        following = following[following]
    return sums[:, :n]


def _sum_small(weights: list[str]):
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(tables)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        items = table["item"].to_numpy()
        sums = sums_to_end(items, table["next"].to_numpy(), np.stack([table[w].to_numpy() for w in weights]))
        yield from pa.table([items, *sums], names=["item", *weights]).to_batches()
    return run


def _heads(item: str, flip: int) -> Column:
    return F.xxhash64(item, F.lit(flip)) % 2 == 0


def rank_list(items: DataFrame, weights: list[str], small: int = SMALL_LIST) -> DataFrame:
    """Per item, the sums of ``weights`` from the item to the end of the list, itself included.

    ``items`` holds longs: item, next (-1 at the end) and the weights.  Give
    every item the weight 1 to get its place counted from the end.
    """
    columns = ["item", "next", *weights]
    left = stored(items.select(columns), "list")
    size, rounds = left.count(), []
    while size > small:
        takes = _heads("item", len(rounds)) & (F.col("next") != -1) & ~_heads("next", len(rounds))
        takers = left.filter(takes).select(*[F.col(c).alias(f"by_{c}") for c in columns])
        joined = stored(left.filter(~takes).join(takers, F.col("item") == F.col("by_next"), "left"), "list-round")
        rounds.append(joined.filter("by_item is not null"))
        merged = [F.coalesce("by_item", "item").alias("item"), "next",
                  *[(F.col(w) + F.coalesce(f"by_{w}", F.lit(0))).alias(w) for w in weights]]
        left = joined.select(merged)
        size = left.count()
    schema = ", ".join(f"{c} long" for c in ["item", *weights])
    sums = left.coalesce(1).mapInArrow(_sum_small(weights), schema)
    for taken in reversed(rounds):
        known = sums.select(F.col("item").alias("by_item"), *[F.col(w).alias(f"sum_{w}") for w in weights])
        again = taken.join(known, "by_item").select(
            "item", *[(F.col(f"sum_{w}") - F.col(f"by_{w}")).alias(w) for w in weights])
        sums = stored(sums.unionByName(again), "list-sums")
    return sums
