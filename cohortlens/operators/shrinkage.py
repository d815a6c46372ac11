"""Shrinking ratios of observed to expected counts towards what is usual.

Each count is taken to be Poisson, with a mean of its expected value times a ratio, and the ratios to
follow one gamma distribution. Its two parameters are those that make all counts together most likely.
Ratios behind small counts then move towards the distribution's mean; large counts hardly move.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.gamma import digamma, gamma_quantile, log_gamma, trigamma

LOWEST, HIGHEST = 0.001, 1000.0
_SUMS = ("likelihood", "d_a", "d_b", "d_aa", "d_ab", "d_bb")


def _likelihoods(counts: DataFrame, points: np.ndarray) -> np.ndarray:
    """For each (shape, rate) the log likelihood of all rows and its first and second derivatives.
    Tasks send one row for each point and batch."""
    def partial(batches):
        for rows in batches:
            n, e = rows["n"].to_numpy(float), rows["e"].to_numpy(float)
            out = []
            for i, (a, b) in enumerate(points):
                total, one = b + e, np.array([a])
                out.append((i, np.sum(log_gamma(a + n) - log_gamma(one) + a * np.log(b / total) - n * np.log(total)),
                            np.sum(digamma(a + n) - digamma(one) + np.log(b / total)), np.sum(a / b - (a + n) / total),
                            np.sum(trigamma(a + n) - trigamma(one)), np.sum(1 / b - 1 / total), np.sum((a + n) / total ** 2 - a / b ** 2)))
            yield pd.DataFrame(out, columns=["point", *_SUMS])
    parts = counts.mapInPandas(partial, "point int, " + ", ".join(f"{s} double" for s in _SUMS))
    rows = parts.groupBy("point").agg(*(F.sum(s).alias(s) for s in _SUMS)).orderBy("point").collect()
    return np.array([[r[s] for s in _SUMS] for r in rows])


def fit_gamma(counts: DataFrame) -> tuple[float, float]:
    """The shape and rate, each from 0.001 to 1000, that make the observed counts ``n`` with expected
    values ``e`` most likely: the best point of a coarse grid, improved by Newton's method on the
    logarithms of both. ``counts`` is read about ten times and should be a stored table."""
    low, high = np.log(LOWEST), np.log(HIGHEST)
    ticks = np.linspace(low, high, 9)
    grid = np.array([(a, b) for a in ticks for b in ticks])
    sums = _likelihoods(counts, np.exp(grid))
    if not len(sums):
        return 1.0, 1.0
    at, now = grid[sums[:, 0].argmax()], sums[sums[:, 0].argmax()]
    for _ in range(60):
        a, b = np.exp(at)
        slope = np.array([a * now[1], b * now[2]])
        bend = np.array([[a * a * now[3] + slope[0], a * b * now[4]], [a * b * now[4], b * b * now[5] + slope[1]]])
        free = ~(((at <= low) & (slope < 0)) | ((at >= high) & (slope > 0)))
        if not free.any():
            break
        own = bend[np.ix_(free, free)]
        step = np.zeros(2)
        step[free] = (np.linalg.solve(-own, slope[free]) if np.all(np.linalg.eigvalsh(own) < 0)
                      else slope[free] / np.abs(slope[free]).max())
        tries = np.clip([at + step / 2 ** i for i in range(8)], low, high)
        sums = _likelihoods(counts, np.exp(tries))
        best = 0 if sums[0, 0] >= sums[:, 0].max() - 1e-12 * abs(now[0]) else int(sums[:, 0].argmax())
        moved = np.abs(tries[best] - at).max()
        at, now = tries[best], sums[best]
        if moved < 1e-10:
            break
    return tuple(float(x) for x in np.exp(at))


def shrunken_ratios(rows: DataFrame, count: str, expected: str, shape: float, rate: float, share: float = 0.05) -> DataFrame:
    """``rows`` with ``shrunken_ratio``, the ratio to be expected after seeing the count, and
    ``lower_bound``, which the ratio exceeds but for a chance of ``share``."""
    @F.pandas_udf("double")
    def bound(n: pd.Series, e: pd.Series) -> pd.Series:
        return pd.Series(gamma_quantile(share, shape + n.to_numpy(float), rate + e.to_numpy(float)))
    return (rows.withColumn("shrunken_ratio", (F.col(count) + shape) / (F.col(expected) + rate))
            .withColumn("lower_bound", bound(count, expected)))
