"""Approximate search: recall against a full comparison, exact scores, odd rows."""

import numpy as np

from cohortlens.llm.tree_search import nearest_neighbours


def brute_force(rows, every, k):
    good = {i: np.array(v, float) for i, v in rows
            if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = np.array(sorted(good))
    x = np.array([good[i] for i in ids])
    want = {}
    for i in ids[ids % every == 0]:
        scores = (x * good[i]).sum(1)
        want[i] = [(ids[j], scores[j]) for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
    return want


def test_recall_and_scores(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i), rng.normal(size=24).tolist()) for i in range(6000)]
    rows += [(7000 + i, rows[3][1]) for i in range(900)]              # one very common vector
    rows += [(9000, None), (9020, [0.0] * 24), (9040, [1.0] * 23 + [None]), (9060, [float("nan")] * 24)]
    df = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, leaf int, a int")
    got = {}
    for r in nearest_neighbours(df).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute_force(rows, 20, 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    hits = np.mean([len({s for _, s in got[q]} & {s for _, s in want[q]}) / len({s for _, s in want[q]}) for q in want])
    assert hits >= 0.93
    vectors = {i: np.array(v) for i, v in rows[:6900]}
    assert all(abs(s - vectors[q] @ vectors[i]) < 1e-12 for q in got for i, s in got[q])
    assert got[7000] == want[7000]                                    # ties by id


def test_few_rows_and_none(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, nearest_neighbours(df).collect())) == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
    assert nearest_neighbours(df.limit(0)).collect() == []
