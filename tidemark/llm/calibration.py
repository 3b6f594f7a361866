"""Isotonic calibration of raw model scores from bounded histograms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1000


@dataclass(frozen=True)
class Isotonic:
    """A rising piecewise linear map from raw scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.scores, self.probabilities)


def fit(scored: DataFrame, raw: Column, label: Column, low: float, high: float) -> Isotonic:
    """Pool adjacent violators over ``BINS`` equal-width bins of the raw scores in [low, high].

    Spark sums the labels by bin, so the driver gets ``BINS`` rows at most.
    Without rows the map is 0.5 everywhere.
    """
    bin_of = F.floor((F.least(F.greatest(raw, F.lit(low)), F.lit(high)) - low) / (high - low) * (BINS - 1))
    rows = (scored.select(bin_of.alias("bin"), label.cast("double").alias("label"))
            .groupBy("bin").agg(F.sum("label").alias("ones"), F.count("label").alias("n"))
            .orderBy("bin").collect())
    pools: list[list[float]] = []
    for row in rows:
        pools.append([row.ones, row.n, row.bin * row.n])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if not pools:
        return Isotonic(np.array([low]), np.array([0.5]))
    ones, n, at = np.array(pools, float).T
    return Isotonic(low + (at / n + 0.5) / (BINS - 1) * (high - low), ones / n)
