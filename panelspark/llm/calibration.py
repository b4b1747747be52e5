"""Isotonic calibration: scores become probabilities without changing their order."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Isotonic:
    """A rising line through ``scores`` and ``chances``."""

    scores: np.ndarray
    chances: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)


def isotonic(scores: np.ndarray, weight: np.ndarray, positive: np.ndarray) -> Isotonic:
    """The closest rising function to the shares ``positive / weight`` of rising scores; 0.5 everywhere without any."""
    pools: list[list[float]] = []  # weight, positive, weighted score
    for row in zip(weight, positive, weight * scores, strict=True):
        pools.append(list(map(float, row)))
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    if not pools:
        return Isotonic(np.zeros(1), np.full(1, 0.5))
    w, p, s = np.array(pools).T
    return Isotonic(s / w, p / w)


def calibrate(scored: DataFrame, low: float, high: float, steps: int = 4096) -> Isotonic:
    """Fits all rows of ``scored`` (score, label, weight) by counts in ``steps`` steps from ``low`` to ``high``."""
    step = F.round((F.least(F.greatest("score", F.lit(low)), F.lit(high)) - low) * (steps / (high - low)))
    counts = scored.groupBy(step.alias("step")).agg(F.sum("weight"), F.sum(F.col("weight") * F.col("label")))
    rows = np.array(sorted(map(tuple, counts.collect())), float).reshape(-1, 3)
    return isotonic(low + rows[:, 0] * ((high - low) / steps), rows[:, 1], rows[:, 2])
