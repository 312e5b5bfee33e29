"""Quality classifier: a kernel ridge score of document statistics, calibrated to a probability.

Random Fourier features approximate a Gaussian kernel, so the fit is a linear
one: every partition adds up its share of the normal equations, whose size
depends on the number of features only.  Labelled rows kept out of the fit give
the isotonic curve from raw scores to probabilities.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.hashing import text_key

FEATURES = 256
WIDTH = 4.0  # of the kernel, in standard deviations
RIDGE = 1e-3
STEPS = 400  # into which raw scores are sorted for the calibration
ACCEPT = 0.3
SLICE = 512  # rows whose features are held at a time
STATISTICS = ("length", "words", "word_length", "distinct_words", "distinct_lines", "most_used", "runs", "capitals", "digits",
              "symbols", "marks", "bars", "other_letters", "line_length")


def fold(id_: Column) -> Column:
    """The fold of a row, 0 to 4; fold 0 is held out."""
    return F.crc32(id_.cast("string")) % 5


def statistics(data: bytes) -> list[float]:
    """Figures on the form of a UTF-8 text, in the order of ``STATISTICS``; all 0 for a text without words."""
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size, lines = len(words), len(data), data.split(b"\n")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = lambda chars: float(counts[list(chars)].sum()) / size
    seen = dict.fromkeys(words, 0)
    for word in words:
        seen[word] += 1
    return [np.log1p(size), np.log1p(n), size / n, len(seen) / n, len(set(lines)) / len(lines), max(seen.values()) / n,
            sum(a == b for a, b in zip(words, words[1:])) / n, share(range(65, 91)), share(range(48, 58)), share(b"#*$%&<>"),
            share(b"!?"), share(b"|"), share(range(128, 256)), np.log1p(n / len(lines))]


def slices(rows: np.ndarray):
    """``rows`` in parts of at most ``SLICE``."""
    return (rows[start:start + SLICE] for start in range(0, len(rows), SLICE))


class QualityModel:
    """Scores arrays of statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        draw = np.random.default_rng(7)
        self.mean, self.spread = mean, np.where(spread > 0, spread, 1.0)
        self.waves = draw.normal(0, 1 / WIDTH, (len(mean), FEATURES))
        self.shifts = draw.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.curve = np.zeros(0), np.zeros(0)

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos(np.clip((stats - self.mean) / self.spread, -8, 8) @ self.waves + self.shifts)
        return np.column_stack([waves * np.sqrt(2 / FEATURES), np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.concatenate([np.clip(self.features(part) @ self.weights, -0.5, 1.5) for part in slices(stats)])

    def score(self, stats: np.ndarray) -> np.ndarray:
        raw = self.raw(stats)
        return np.interp(raw, *self.curve) if len(self.curve[0]) else np.clip(raw, 0, 1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, u, m), (b, v, n) = pools[-2:]
            pools[-2:] = [[(a * u + b * v) / (u + v), u + v, m + n]]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit(labelled: DataFrame) -> QualityModel | None:
    """Fit on ``(stats, label, fold)``: folds 1 to 3 give the weights, fold 4 the calibration.

    None without a labelled row.  All labelled rows count; the driver gets
    sums of a fixed size.
    """
    moments = labelled.agg(F.count("*"), *[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS))]).first()
    if not moments[0]:
        return None
    model = QualityModel(*np.array(moments[1:], float).reshape(2, -1))

    def sums(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                for part in slices(np.column_stack([np.stack(batch["stats"]), batch["label"]])):
                    x = model.features(part[:, :-1])
                    total += x.T @ np.column_stack([x, part[:, -1]])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = labelled.where("fold between 1 and 3").mapInPandas(sums, "sums binary").rdd.map(lambda r: np.frombuffer(r[0]))
    total = parts.treeReduce(np.add).reshape(FEATURES + 1, -1)
    size = max(1.0, total[-1, -2])
    model.weights = np.linalg.solve(total[:, :-1] / size + RIDGE * np.eye(FEATURES + 1), total[:, -1] / size)

    def steps(batches):
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"step": np.round(model.raw(np.stack(batch["stats"])) * STEPS).astype(int), "label": batch["label"]})

    counts = (labelled.where("fold = 4").mapInPandas(steps, "step int, label double")
              .groupBy("step").agg(F.avg("label"), F.count("*")).orderBy("step").collect())
    if counts:
        at, share, n = np.array(counts, float).T
        model.curve = at / STEPS, isotonic(share, n)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, text_key, held_out, score, predicted)`` for every row: the probability of label 1, from the text alone.

    ``labels`` has the id column and 0 or 1; rows of fold 0 are never learned
    from, nor are null labels.  A null text counts as empty and gets a score like any other.
    Without labels every score is 1.  Repeated rows are all scored; ``text_key``, a hash
    of the text, tells apart rows that share an id.

    ``keep`` names columns of ``docs`` to carry along.  Texts are read once to fit and once
    to score; only their statistics are shuffled.
    """
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("label is not null")
    measured = docs.where(fold(F.col(id_col)) != 0).select(F.col(id_col).alias("id"), measure(data).alias("stats"))
    model = fit(measured.join(known, "id").select("stats", "label", fold(F.col("id")).alias("fold")).checkpoint())

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([statistics(t.as_py()) for t in texts])) if len(texts) else [], pa.float64())

    scored = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"),
                         F.coalesce(fold(F.col(id_col)) == 0, F.lit(False)).alias("held_out"),
                         (score(data) if model else F.lit(1.0)).alias("score"), *keep)
    return scored.select("id", "text_key", "held_out", "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"), *keep)
