"""Language identification by character language models.

Every language gets an interpolated Kneser-Ney model of character n-grams.
The models share one sorted array of n-gram hashes per order, with a column of
log-probabilities and back-off weights per language, so one search serves all
languages.  A text gets the language whose model needs the fewest nats per
character; a logistic curve over the lead on the second-best language gives
the probability that this is right, and texts below a chosen probability can
be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexatlas.llm.text_arrays import mix

ORDER = 5
UNKNOWN = "und"
SAMPLE_DOCUMENTS = 1500
CALIBRATION_SHARE = 5
CHUNK_CHARACTERS = 1 << 20

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                     0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def letters_of(text: str | None, letters: np.ndarray) -> np.ndarray:
    """Code points of the lower-cased letters, every run of others being one space."""
    if not text:
        return np.zeros(0, dtype=np.uint32)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    kept = letters[codes]
    if not kept.any():
        return np.zeros(0, dtype=np.uint32)
    codes = np.concatenate(([32], np.where(kept, codes, 32), [32])).astype(np.uint32)
    return codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]


def gram_hashes(grams: np.ndarray) -> np.ndarray:
    """Hash of each row of code points."""
    n = grams.shape[1]
    total = np.zeros(len(grams), dtype=np.uint64)
    for k in range(n):
        total += (grams[:, k].astype(np.uint64) + np.uint64(1)) * _FACTORS[n - 1 - k]
    return mix(total + np.uint64(n))


def _find(sorted_hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(sorted_hashes, wanted)
    at[at == len(sorted_hashes)] = 0
    return at, sorted_hashes[at] == wanted


@dataclass
class LanguageModels:
    """``tables[n - 1]`` has the hashes of the n-grams and, per language, log-probabilities
    and the logarithms of the weights that shorter n-grams get after them."""

    languages: list[str]
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    floor: float
    slope: tuple[float, float] = (0.0, 10.0)

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Of each character after the first ``ORDER`` - 1, per language."""
        views = np.lib.stride_tricks.sliding_window_view(codes, ORDER)
        out = np.zeros((len(views), len(self.languages)), dtype=np.float32)
        left = np.arange(len(views))
        for n in range(ORDER, 0, -1):
            hashes, logs, backoff = self.tables[n - 1]
            at, known = _find(hashes, gram_hashes(views[left, ORDER - n:] if len(left) < len(views)
                                                  else views[:, ORDER - n:]))
            out[left[known]] += logs[at[known]]
            left = left[~known]
            if not len(left):
                return out
            if n > 1:
                hashes, _, backoff = self.tables[n - 2]
                at, known = _find(hashes, gram_hashes(views[left, ORDER - n:ORDER - 1]))
                out[left[known]] += backoff[at[known]]
        out[left] += self.floor
        return out

    def cross_entropy(self, codes: np.ndarray) -> np.ndarray:
        """Nats per character under each language's model."""
        codes = np.concatenate((np.full(ORDER - 1, 32, dtype=np.uint32), codes))
        total, n = np.zeros(len(self.languages)), len(codes) - ORDER + 1
        for i in range(0, n, CHUNK_CHARACTERS):
            total -= self.log_probabilities(codes[i:i + CHUNK_CHARACTERS + ORDER - 1]).sum(axis=0, dtype=np.float64)
        return total / n

    def predict(self, codes: np.ndarray) -> tuple[int, float]:
        """The best language and its lead over the second."""
        entropy = self.cross_entropy(codes)
        best = int(entropy.argmin())
        others = np.delete(entropy, best)
        lead = float(others.min() - entropy[best]) if len(others) else 1.0
        return best, lead * min(1.0, np.sqrt(len(codes) / 100))

    def probability(self, lead: float | np.ndarray):
        return 1 / (1 + np.exp(-np.clip(self.slope[0] + self.slope[1] * lead, -30, 30)))


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> tuple[list, float]:
    """Interpolated probabilities of one language, per order.

    ``grams`` holds distinct rows of ``ORDER`` code points.  The longest
    n-grams use their counts, shorter ones the number of characters they
    follow.  Returns for each order the n-grams, their log-probabilities, the
    hashes of contexts and the logarithms of their back-off weights.
    """
    levels = [(grams, counts.astype(np.float64))]
    while levels[0][0].shape[1] > 1:
        shorter, n = np.unique(levels[0][0][:, 1:], axis=0, return_counts=True)
        levels.insert(0, (shorter, n.astype(np.float64)))
    lower, out = None, []
    size = len(levels[0][0]) + 1
    for grams_n, n in levels:
        once, twice = (n == 1).sum(), (n == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        _, context, kinds = np.unique(gram_hashes(grams_n[:, :-1]) if grams_n.shape[1] > 1 else
                                      np.zeros(len(grams_n), np.uint64), return_inverse=True, return_counts=True)
        total = np.bincount(context, weights=n)
        weight = discount * kinds / total
        if lower is None:
            below = np.full(len(grams_n), 1 / size)
            floor = float(np.log(weight[0] / size)) if len(weight) else -20.0
        else:
            at, _ = _find(lower[0], gram_hashes(grams_n[:, 1:]))
            below = lower[1][at]
        probability = np.maximum(n - discount, 0) / total[context] + weight[context] * below
        hashes = gram_hashes(grams_n)
        order = np.argsort(hashes)
        lower = hashes[order], probability[order]
        contexts = np.unique(gram_hashes(grams_n[:, :-1]), return_index=True) if grams_n.shape[1] > 1 else None
        out.append((grams_n, *lower, None if contexts is None else
                    (contexts[0], weight[context[contexts[1]]])))
    return out, floor


def combine(models: dict[str, tuple[list, float]]) -> LanguageModels:
    """One table per order over all languages' n-grams.

    An n-gram that only some languages have gets its backed-off probability in
    the others, so that finding it once answers for all.
    """
    languages = sorted(models)
    floor = min(f for _, f in models.values())
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for n in range(1, ORDER + 1):
        grams = np.unique(np.concatenate([models[x][0][n - 1][0] for x in languages]), axis=0)
        hashes = gram_hashes(grams)
        order = np.argsort(hashes)
        grams, hashes = grams[order], hashes[order]
        logs = np.empty((len(grams), len(languages)), dtype=np.float32)
        backoff = np.zeros_like(logs)
        for k, language in enumerate(languages):
            level = models[language][0]
            _, own, probability, contexts = level[n - 1]
            at, known = _find(own, hashes)
            logs[:, k] = np.where(known, np.log(probability[at]), 0)
            if n == 1:
                logs[~known, k] = floor
            else:
                shorter, _ = _find(tables[-1][0], gram_hashes(grams[:, 1:]))
                before, _ = _find(tables[-1][0], gram_hashes(grams[:, :-1]))
                rest = tables[-1][1][shorter, k] + tables[-1][2][before, k]
                logs[~known, k] = rest[~known]
            if n < ORDER:
                following = level[n][3]
                at, known = _find(following[0], hashes)
                backoff[:, k] = np.where(known, np.log(following[1][at]), 0)
        tables.append((hashes, logs, backoff))
    return LanguageModels(languages, tables, floor)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = _letters()
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for language in sorted(set(languages)):
            codes = [letters_of(t, letters) for t, own in zip(batch.column(1).to_pylist(), languages) if own == language]
            codes = np.concatenate([np.concatenate((np.full(ORDER - 1, 32, np.uint32), c)) for c in codes])
            if len(codes) < ORDER:
                continue
            grams = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(codes, ORDER)).astype("<u4")
            rows, n = np.unique(grams.view(f"V{4 * ORDER}").ravel(), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(rows)), pa.array([r.tobytes() for r in rows], pa.binary()),
                 pa.array(n)], ["language", "gram", "n"])


def fit_languages(samples: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModels | None:
    """Models of every language in ``samples`` (id, text, language).

    The fit uses whole texts of about ``sample_documents`` documents per
    language, chosen by a hash of their ids; that bounds the models' size.  A
    fifth of them calibrates the probabilities.  Without samples there is no
    model.
    """
    sizes = samples.groupBy("language").agg(F.count(F.lit(1)).alias("documents"))
    place = F.pmod(F.xxhash64("id", F.lit("language sample")), F.lit(1_000_000))
    chosen = (samples.join(sizes, "language")
              .filter(place * F.col("documents") < F.lit(1_000_000 * sample_documents))
              .select("language", "text", F.pmod(F.xxhash64("id"), F.lit(CALIBRATION_SHARE)).alias("part")))
    counts = (chosen.filter("part != 0").select("language", "text")
              .mapInArrow(_count_grams, "language string, gram binary, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n"))).toArrow()
    if not counts.num_rows:
        return None
    names = counts.column("language").to_pylist()
    languages, own = np.unique(np.array(names, dtype=object).astype(str), return_inverse=True)
    grams = np.frombuffer(b"".join(counts.column("gram").to_pylist()), dtype="<u4").reshape(-1, ORDER)
    n = counts.column("n").to_numpy()
    models = combine({x: kneser_ney(grams[own == k], n[own == k]) for k, x in enumerate(languages)})
    shared = samples.sparkSession.sparkContext.broadcast(models)

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, known = _letters(), shared.value
        for batch in batches:
            found = [(known.predict(codes), own) for text, own in
                     zip(batch.column(1).to_pylist(), batch.column(0).to_pylist())
                     if len(codes := letters_of(text, letters))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lead for (_, lead), _ in found], pa.float64()),
                 pa.array([known.languages[best] == own for (best, _), own in found], pa.bool_())],
                ["lead", "right"])

    seen = (chosen.filter("part = 0").select("language", "text")
            .mapInArrow(leads, "lead double, right boolean").toArrow())
    models.slope = _logistic(seen.column("lead").to_numpy(), seen.column("right").to_numpy().astype(float))
    return models


def _logistic(x: np.ndarray, right: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the chance of being right, kept from certainty by two assumed cases."""
    x, y = np.concatenate((x, [0.0, 0.0])), np.concatenate((right, [0.0, 1.0]))
    rows, beta = np.stack((np.ones(len(x)), x), 1), np.array([0.0, 5.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        gradient = rows.T @ (y - p) - np.array([0.0, 0.02 * beta[1]])
        beta = beta + np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + np.diag([1e-6, 0.02]), gradient).clip(-5, 5)
    return float(beta[0]), float(max(beta[1], 0.1))


def identify_language(docs: DataFrame, samples: DataFrame, reject_below: float = 0.0, id_col: str = "doc_id",
                      text_col: str = "text", language_col: str = "lang",
                      sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Language of every whole text, learnt from ``samples``, rows with a known language.

    Returns one row per document row: the id, ``lang_pred`` and ``score``, the
    probability that it is right.  The prediction is ``und`` with score 0 for
    null texts, texts without a letter and when nothing could be learnt, and
    ``und`` below the probability ``reject_below``.  Samples with a null text
    or language are ignored, and so are other columns.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    models = fit_languages(samples.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                          F.col(language_col).alias("language")).dropna(), sample_documents)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, known = _letters(), shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                codes = letters_of(text.as_py(), letters)
                name, score = UNKNOWN, 0.0
                if known and len(codes):
                    best, lead = known.predict(codes)
                    score = float(known.probability(lead))
                    name = known.languages[best] if score >= reject_below else UNKNOWN
                names.append(name)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col))
