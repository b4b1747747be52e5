"""A quality classifier over document statistics.

Random Fourier features stand for a Gaussian kernel over a dozen statistics of
each text. Every partition adds up its share of the normal equations, so ridge
regression fits all labelled documents in one pass. Its scores are then turned
into probabilities by isotonic calibration on documents they were not fitted
to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.calibration import Isotonic, calibrate
from panelspark.llm.staging import stored

#: Random features, width of the kernel in standard deviations, and ridge penalty for each labelled row.
FEATURES, WIDTH, PENALTY = 192, 5.0, 1e-6
#: Tasks that add up the normal equations; each sends one matrix of FEATURES + 1 squared to the driver.
SUMS = 32

_LOWER, _UPPER, _DIGIT, _SPACE, _BREAK, _STOP, _MARK = range(7)


def _kind(char: str) -> int:
    tests = (char in "\r\n", _BREAK), (char.isspace(), _SPACE), (char.isdigit(), _DIGIT), (char.isupper(), _UPPER), (char.isalpha(), _LOWER), (char in ".,;:'\"-", _STOP)
    return next((kind for holds, kind in tests if holds), _MARK)


#: The kind of each character up to U+024F; those above count as letters.
_KINDS = np.array([*map(_kind, map(chr, range(0x250))), _LOWER], np.uint8)
STATISTICS = 12


def statistics(text: str | None) -> np.ndarray:
    """Size, make-up and repetition of a whole text; a null text counts as empty."""
    text = text or ""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    kinds = np.bincount(_KINDS[np.minimum(codes, 0x250)], minlength=7)
    words, lines = text.split(), text.split("\n")
    letters, n = kinds[_LOWER] + kinds[_UPPER] + 1, len(words) + 1
    shares = [kinds[_UPPER] / letters, kinds[_DIGIT] / letters, kinds[_BREAK] / n, kinds[_STOP] / n, kinds[_MARK] / n]
    different = [len(set(words)) / n, len(set(lines)) / len(lines)]
    return np.array([np.log(n), letters / n, np.log(n / len(lines)), *np.sqrt(shares), *different, max(map(len, words), default=0) ** 0.5, np.log(len(set(words)) + 1)])


@dataclass(frozen=True)
class QualityModel:
    """Turns rows of statistics into chances of label 1."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    chances: Isotonic | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(7)
        directions, shifts = rng.standard_normal((STATISTICS, FEATURES)) / WIDTH, rng.uniform(0, 2 * np.pi, FEATURES)
        waves = np.sqrt(2 / FEATURES) * np.cos((statistics - self.mean) / self.spread @ directions + shifts)
        return np.column_stack([waves, np.ones(len(waves))])

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        scores = self.features(statistics) @ self.weights
        return scores if self.chances is None else self.chances(scores)


def describe(docs: DataFrame) -> DataFrame:
    """doc_id and ``statistics`` of every row."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [statistics(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.list_(pa.float64()))], names=["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, statistics array<double>")


def _solved(sums: np.ndarray) -> np.ndarray:
    """Ridge weights from summed products of features (and, last, the label)."""
    products, with_label = sums[:-1, :-1], sums[:-1, -1]
    rows = max(1.0, products[-1, -1])  # the constant feature counts the rows
    return np.linalg.solve(products + PENALTY * rows * np.eye(len(products)), with_label)


def fit_quality(described: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits all rows of ``labels`` (doc_id and label, 0 or 1) that ``described`` has; null labels don't count.

    Without any labels every document has the chance 0.5.
    """
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half")
    known = labels.where("label is not null").select("doc_id", F.col("label").cast("double"))
    rows = stored(described.join(known, "doc_id").select("statistics", "label", half), "labelled")
    moments = rows.agg(*(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS))).first()
    moments = np.array([x or 0.0 for x in moments]).reshape(2, -1)
    model = QualityModel(moments[0], moments[1] + 1e-9, np.zeros(FEATURES + 1))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, FEATURES + 2, FEATURES + 2))
        for batch in batches:
            for own, part in batch.groupby("half"):
                each = np.column_stack([model.features(np.stack(part["statistics"])), part["label"]])
                total[own] += each.T @ each
        yield pd.DataFrame({"sums": [total.tobytes()]})

    total = np.zeros((2, FEATURES + 2, FEATURES + 2))
    for row in rows.repartition(SUMS).mapInPandas(sums, "sums binary").toLocalIterator():
        total += np.frombuffer(row.sums).reshape(total.shape)
    # Each half is scored by the weights of the other, so calibration sees scores of unknown documents.
    others = [QualityModel(model.mean, model.spread, _solved(total[1 - own])) for own in (0, 1)]

    def crossed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, part in batch.groupby("half"):
                yield pd.DataFrame({"score": others[own](np.stack(part["statistics"])), "label": part["label"], "weight": 1.0})

    scored = rows.mapInPandas(crossed, "score double, label double, weight double")
    return QualityModel(model.mean, model.spread, _solved(total.sum(0)), calibrate(scored, low=-1.0, high=2.0))


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score``, the chance of label 1, for every row of ``described``."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model(np.stack(batch["statistics"]))})

    return described.mapInPandas(each, "doc_id long, score double")


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and ``score`` of every row of ``docs``, learned from ``labels`` (doc_id, label).

    Null and empty texts are scored by the statistics of an empty text. Rows
    that share a doc_id are scored each on its own. Other columns are ignored.
    """
    described = stored(describe(docs), "statistics")
    return score_quality(described, fit_quality(described, labels))
