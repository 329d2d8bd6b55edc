"""A quality model over document statistics: kernel ridge scores, calibrated.

Each text is summarised by a few statistics of its characters and words.
Random Fourier features turn them into an approximate Gaussian kernel, so a
ridge regression on the features fits smooth, non-linear borders.  Its normal
equations are sums over labelled documents: every partition sums its own and
only those sums reach the driver.  Isotonic regression on labelled documents
that the fit did not see turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexatlas.llm.storage import stored
from lexatlas.llm.text_arrays import SPACED, binary_column, find_words, list_array, ngram_hashes, slices

FEATURES = 384
WIDTH = 2.5
RIDGE = 1e-3
SUM_PARTITIONS = 32
CALIBRATION_STEPS = 2000
TEXT_BYTES_AT_ONCE = 256 << 10
ROWS_AT_ONCE = 1024


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.int32)
    table[list(characters)] = 1
    return table


_CLASSES = [
    _table(bytes(range(65, 91))),
    _table(bytes(range(97, 123))),
    _table(b"0123456789"),
    _table(b"\n"),
    _table(b".,;:?'\"-()"),
    _table(b"!"),
    _table(b"|<>{}[]/\\_="),
    _table(b"#$%&*@^~+`"),
    _table(bytes(range(128, 192))),
]
STATISTICS = len(_CLASSES) + 7


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text: shares of character classes, and of repeated words.

    Texts are read a few at a time, since the arrays over their bytes take many times their room.
    """
    data, offsets = binary_column(column)
    out = np.zeros((len(offsets) - 1, STATISTICS), dtype=np.float64)
    for i, j in slices(offsets, TEXT_BYTES_AT_ONCE):
        part, bounds = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        size = np.maximum(np.diff(bounds), 1)
        for k, table in enumerate(_CLASSES):
            sums = np.concatenate(([0], np.cumsum(table[part], dtype=np.int64)))
            out[i:j, k] = np.sqrt((sums[bounds[1:]] - sums[bounds[:-1]]) / size)
        words = find_words(part, bounds, SPACED, lower=True)
        grams = ngram_hashes(words.hashes, 3)
        length = words.end - words.start
        for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:]), i):
            n = b - a
            if not n:
                continue
            counts = np.unique(words.hashes[a:b], return_counts=True)[1]
            own = grams[a:max(a, b - 2)]
            out[row, len(_CLASSES):] = [
                np.log1p(n), np.log1p(length[a:b].mean()), len(counts) / n ** 0.85,
                counts.max() / n, len(np.unique(own)) / max(1, len(own)),
                np.mean(words.hashes[a + 1:b] == words.hashes[a:b - 1]) if n > 1 else 0.0,
                np.log1p(length[a:b].std())]
    return out


@dataclass
class QualityModel:
    """Everything that scoring needs; its size does not depend on the corpus."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(7)
        directions = rng.normal(size=(STATISTICS, FEATURES)) / (WIDTH * np.sqrt(STATISTICS / 4))
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        standard = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(standard @ directions + phases) * np.sqrt(2 / FEATURES)
        return np.hstack((np.ones((len(waves), 1)), waves))

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        out = np.empty(len(statistics))
        for i in range(0, len(out), ROWS_AT_ONCE):
            out[i:i + ROWS_AT_ONCE] = self.features(statistics[i:i + ROWS_AT_ONCE]) @ self.weights
        return np.clip(out, 0, 1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), *self.steps), 0, 1)


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing step means of y over ascending x (pool adjacent violators)."""
    pools: list[list[float]] = []
    for xi, yi, wi in zip(x, y, weight):
        pools.append([xi * wi, yi * wi, wi])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([p[0] / p[2] for p in pools]), np.array([p[1] / p[2] for p in pools])


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_statistics(batch.column(1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), list_array(pa.array(rows.ravel()), np.full(len(rows), STATISTICS))],
            ["id", "statistics"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, STATISTICS)


def _sums(fit: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the features' products with each other and with the labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            rows, y = _matrix(batch.column(0)), batch.column(1).to_numpy()
            for i in range(0, len(rows), ROWS_AT_ONCE):
                x = model.features(rows[i:i + ROWS_AT_ONCE])
                total += x.T @ np.hstack((x, y[i:i + ROWS_AT_ONCE, None]))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    parts = fit.select("statistics", "y").coalesce(SUM_PARTITIONS).mapInArrow(run, "total binary").collect()
    total = sum((np.frombuffer(p.total).reshape(FEATURES + 1, FEATURES + 2) for p in parts),
                np.zeros((FEATURES + 1, FEATURES + 2)))
    return total[:, :-1], total[:, -1]


def _scores(model: QualityModel, calibrated: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1))
            score = model.score(rows) if calibrated else model.raw(rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["id", "score"])
    return run


def fit_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the documents that ``labels`` (id, y) names; y is 0 for poor and 1 for good.

    A fifth of them, chosen by id, is kept for calibration.  Without labels
    every document scores 0.5.
    """
    known = stored(statistics.join(labels, "id").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(5))),
                   "labelled-statistics")
    columns = [F.col("statistics")[i] for i in range(STATISTICS)]
    moments = known.agg(F.count(F.lit(1)), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if not moments[0]:
        flat = np.array([0.0, 1.0]), np.array([0.5, 0.5])
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), flat)
    mean, scale = np.array(moments[1:]).reshape(2, -1)
    model = QualityModel(mean, np.maximum(scale, 1e-3), np.zeros(FEATURES + 1))
    products, targets = _sums(known.filter("part != 0"), model)
    model.weights = np.linalg.solve(products + RIDGE * max(1.0, products[0, 0]) * np.eye(FEATURES + 1) / 100, targets)

    scored = (known.filter("part = 0").select("y", "statistics")
              .mapInArrow(_scores(model, False), "id double, score double"))
    steps = (scored.groupBy(F.round(F.col("score") * CALIBRATION_STEPS).alias("step"))
             .agg(F.avg("id").alias("y"), F.count(F.lit(1)).alias("n")).orderBy("step").collect())
    # one poor and one good document are assumed at the ends, so that no score is certain
    x = np.array([0.0] + [s.step / CALIBRATION_STEPS for s in steps] + [1.0])
    y = np.array([0.0] + [s.y for s in steps] + [1.0])
    model.steps = isotonic(x, y, np.array([1.0] + [float(s.n) for s in steps] + [1.0]))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", keep: Sequence[str] | None = None) -> DataFrame:
    """Probability that each whole text is good, learnt from ``labels``.

    Returns one row per document row: the id and ``score`` from 0 to 1, or,
    with ``keep``, a struct ``row`` of those columns and the score.  Null texts
    count as empty.  Labels that are null are ignored; documents labelled more
    than once count with their mean.  Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    as_statistics = f"id {kind}, statistics array<double>"
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y"))
             .dropna().groupBy("id").agg(F.avg("y").alias("y")))
    if keep is None:
        statistics = stored(rows.mapInArrow(_statistics, as_statistics), "text-statistics")
        model = fit_quality(statistics, known)
        return (statistics.mapInArrow(_scores(model, True), f"id {kind}, score double")
                .withColumnRenamed("id", id_col))
    # only labelled texts are needed for the fit; all rows are scored as they are read again
    model = fit_quality(rows.join(known, "id", "left_semi").mapInArrow(_statistics, as_statistics), known)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(text)))

    return docs.select(F.struct(*keep).alias("row"), score(F.col(text_col)).alias("score"))
