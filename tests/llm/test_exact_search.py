"""Exact search against a full comparison."""

import numpy as np
import pytest

from cohortlens.llm.exact_search import integer_top_k


def made_up_vectors():
    rng = np.random.default_rng(1)
    rows = [(int(i), (rng.normal(size=8) * rng.choice([0.1, 1, 3])).tolist()) for i in rng.permutation(1500)]
    rows += [(3000 + i, rows[i % 7][1]) for i in range(200)]          # many equal vectors: ties
    rows += [(5000, [0.0] * 8), (5001, None), (5002, [1.0] * 7 + [None]), (5003, [float("nan")] * 8),
             (5100, [float("inf")] * 8), (5200, [0.0] * 8)]
    return rows


def brute_force(rows, every, k):
    good = {i: np.floor(1024 * np.array(v, float)).astype(int) for i, v in rows
            if v and all(x is not None and np.isfinite(x) for x in v)}
    ids = np.array(sorted(good))
    x = np.array([good[i] for i in ids])
    out = []
    for i in ids[ids % every == 0]:
        scores = x @ good[i]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        out += [(i, rank + 1, ids[j], scores[j]) for rank, j in enumerate(order)]
    return out


@pytest.mark.parametrize("size", [None, 6])
def test_equals_brute_force(spark, size):
    rows = made_up_vectors()[:size] + [(100, [0.5] * 8)] * bool(size)
    df = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, slice int, rank int")
    got = sorted(map(tuple, integer_top_k(df, every=50).collect()))
    assert got == brute_force(rows, 50, 10)


def test_empty_table(spark):
    assert integer_top_k(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
