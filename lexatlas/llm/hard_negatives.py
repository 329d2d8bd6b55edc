"""Hard negatives: for an anchor and a positive, the closest rows of other labels.

The search scans vectors by dimension, each anchor's largest components first.
After every few dimensions, the smallest and largest values that a block holds
in the remaining ones bound each row's score, and rows that can no longer be
among the results leave the block.  Only the few that remain are scored whole.

Anchors and vectors meet in blocks of bounded size, each block returns a few
rows per anchor, and scores are exact integers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexatlas.llm.storage import stored

BLOCK_VALUES = 1 << 18
ANCHORS_IN_BLOCK = 4096
STEP = 8


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, table["dims"][0].as_py())


def _kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -math.inf


class Block:
    """Vectors stored by dimension, with each dimension's least and greatest value."""

    def __init__(self, vectors: np.ndarray):
        limit = float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1]
        self.number = np.float64 if limit < 2**53 else np.int64
        self.columns = np.ascontiguousarray(vectors.T).astype(self.number)
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)

    def nearest(self, anchor: np.ndarray, alive: np.ndarray, k: int, windows: np.ndarray) -> list[np.ndarray]:
        """Per window (low, high) of scores, rows that include its k best, ties included.

        ``alive`` marks the rows to search.  Each result holds the places of
        the rows and their scores.
        """
        anchor = anchor.astype(self.number)
        order = np.argsort(-np.abs(anchor), kind="stable")
        extremes = np.stack([anchor * self.least, anchor * self.greatest])[:, order]
        to_come = [np.append(np.cumsum(e[::-1])[::-1], 0) for e in (extremes.min(axis=0), extremes.max(axis=0))]
        rows, columns, scores = np.arange(len(alive)), self.columns, np.zeros(len(alive), dtype=self.number)
        for done in range(0, len(order), STEP):
            dims = order[done:done + STEP]
            scores = scores + anchor[dims] @ columns[dims]
            low, high = (scores + bound[done + len(dims)] for bound in to_come)
            alive = alive & (high >= windows[:, 0].min()) & (low <= windows[:, 1].max())
            if alive.sum() < 0.7 * len(rows):
                rows, scores, columns, low, high = rows[alive], scores[alive], columns[:, alive], low[alive], high[alive]
                alive = np.ones(len(rows), dtype=bool)
            needed = np.zeros(len(rows), dtype=bool)
            for least, greatest in windows:
                certain = low[alive & (high <= greatest) & (low >= least)]
                needed |= (high >= max(least, _kth_largest(certain, k))) & (low <= greatest)
            alive &= needed
        inside = [alive & (scores >= least) & (scores <= greatest) for least, greatest in windows]
        return [np.stack([rows[i], scores[i].astype(np.int64)]) for i in inside]


def _scan(k: int, same_label: bool):
    """The k best rows of a block of vectors for each anchor and window."""
    def run(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and anchors.num_rows:
            ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
            block = Block(_matrix(vectors))
            queries = _matrix(anchors)
            asked = zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(),
                        anchors["windows"].to_pylist(), queries, strict=True)
            for anchor, label, windows, query in asked:
                fits = (labels == label) & (ids != anchor) if same_label else labels != label
                bounds = np.array([(w["low"], w["high"]) for w in windows], dtype=np.int64)
                for place, (rows, scores) in enumerate(block.nearest(query, fits, k, bounds)):
                    best = np.lexsort([ids[rows], -scores])[:k]
                    found += zip([anchor] * k, [place] * k, ids[rows[best]].tolist(), scores[best].tolist(), strict=False)
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "place", "vec_id", "score"])
    return run


def _best(vectors: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """anchor_id, place of the window, rank from 1, vec_id and score of the k best rows."""
    size = vectors.agg(F.count(F.lit(1)), F.max("dims")).first()
    blocks = max(1, math.ceil(size[0] * (size[1] or 1) / BLOCK_VALUES))
    groups = max(1, math.ceil(anchors.count() / ANCHORS_IN_BLOCK))
    keys = ["dims", "block", "anchors"]

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    tasks = min(blocks * groups * 2, 100_000)
    left = vectors.withColumn("block", part(blocks)).withColumn("anchors", every(groups)).repartition(tasks, *keys)
    right = anchors.withColumn("anchors", part(groups)).withColumn("block", every(blocks)).repartition(tasks, *keys)
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(_scan(k, same_label), "anchor_id long, place long, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5,
                   negatives: int = 5, closest: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` holds vec_id, embedding and label; ``is_anchor`` selects the
    anchors.  Components count as floor(scale * x), and the score of two rows
    is their inner product.  An anchor's positives are its ``positives`` best
    rows of the same label.  For each, the result lists the ``negatives`` best
    rows of other labels that score at least ``closest`` percent of the
    positive, and no more than it.  Ties go to the smaller id, ranks count
    from 1.

    Rows take no part without an id or label, with a null vector, with a null,
    infinite or NaN component, or with one so large that scores could exceed
    2**55.  Vectors of different lengths never meet.  An anchor is no positive
    of its own, nor are rows that repeat its id; of anchors that share an id,
    the one with the smallest label and vector counts.
    """
    largest = F.sqrt(F.lit(2.0**55) / F.size("embedding"))
    usable = stored(
        vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
        .filter(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < largest)))
        .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
                F.size("embedding").alias("dims"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")),
        "scaled-vectors")
    rows = usable.drop("is_anchor")
    anchors = stored(usable.filter("is_anchor").groupBy("vec_id")
                     .agg(F.min(F.struct("label", "vector", "dims")).alias("row")).select("vec_id", "row.*"), "anchors")

    everything = F.array(F.struct(F.lit(-2**62).alias("low"), F.lit(2**62).alias("high")))
    near = stored(_best(rows, anchors.withColumn("windows", everything), positives, same_label=True)
                  .select("anchor_id", (F.col("rank") - 1).cast("long").alias("place"), F.col("vec_id").alias("positive_id"),
                          F.col("score").alias("positive_score")), "positives")
    lowest = F.expr(f"(positive_score * {closest} + if(positive_score > 0, 99, 0)) div 100")
    window = F.struct("place", lowest.alias("low"), F.col("positive_score").alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(window)).alias("windows"))
    far = _best(rows, anchors.join(windows, "vec_id"), negatives, same_label=False)
    return (far.join(near, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
