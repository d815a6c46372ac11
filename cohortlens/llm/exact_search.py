"""Exact top-k search by inner product, with a pivot table that rules candidates out.

For pivots ``p`` the distances ``|q - p|`` and ``|x - p|`` are known in advance. The largest
``| |q - p| - |x - p| |`` over all pivots is a lower bound on ``|q - x|`` and so gives an upper
bound on the product: ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``. Candidates are evaluated in order of
their bounds and the search stops as soon as no bound left can reach the k-th best score.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import keep
from cohortlens.llm.vectors import best, matrix, ranked, usable

PIVOTS = 48
SLICE_ROWS, MOST_SLICES, CELL_ROWS = 512, 256, 65_536
STEP = 256                                        # candidates evaluated between two looks at the bounds


def to_integers(vectors: DataFrame, scale: int) -> DataFrame:
    """Each component as ``floor(scale * x)``."""
    return vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))


def _pivots(width: int) -> np.ndarray:
    """Fixed directions, the same in every task, scaled to where the vectors lie."""
    directions = np.random.default_rng(7).normal(size=(PIVOTS, width))
    return directions / np.linalg.norm(directions, axis=1, keepdims=True)


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """``query, id, score`` of each query's ``k`` best rows other than its own id."""
    norms, query_norms = (rows * rows).sum(1), (queries * queries).sum(1)
    pivots = _pivots(rows.shape[1]) * np.sqrt(norms.max(initial=0))
    squares = (pivots * pivots).sum(1)
    distance = lambda x, n: np.sqrt(np.maximum(n[:, None] + squares - 2 * x @ pivots.T, 0))
    table, query_table = distance(rows, norms).T.copy(), distance(queries, query_norms)
    out = []
    for query, query_id, norm, own in zip(queries, query_ids, query_norms, query_table):
        apart = np.abs(table[0] - own[0])
        for row, d in zip(table[1:], own[1:]):
            np.maximum(apart, np.abs(row - d), out=apart)
        # Slack for rounding in the square roots: bounds may be loose but never too tight.
        bound = (norm + norms - apart * apart) / 2 + 1e-9 * (norm + norms) + 1e-6
        bound[ids == query_id] = -np.inf
        order = np.argsort(-bound)
        order = order[:len(order) - np.count_nonzero(ids == query_id)]
        scores, at = np.zeros(0), 0
        while at < len(order) and (at < k or bound[order[at]] >= np.partition(scores, -k)[-k]):
            scores = np.append(scores, rows[order[at:at + STEP]] @ query)
            at += STEP
        top = best(scores, ids[order[:len(scores)]], k)
        out.append((np.full(len(top), query_id), ids[order[top]], scores[top]))
    return [np.concatenate(c) for c in zip(*out)]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the highest inner product,
    other than those with its own ``vec_id``: ``query_id, rank, vec_id, score``.

    Both are ``vec_id, vector`` without NULLs, all vectors of one length whose products are
    exact in double precision. Ties go to the smaller ``vec_id``; rows that repeat count as
    often; with fewer than ``k`` candidates all are returned, and an empty table gives no rows.

    Queries and candidates are dealt to a grid of blocks by hashes of their ids. Each cell
    holds a bounded number of rows and sends on ``k`` results per query."""
    rows, asked = vectors.count(), queries.count()
    slices = max(1, min(-(-rows // SLICE_ROWS), MOST_SLICES), -(-rows // CELL_ROWS))
    groups = max(1, -(-asked // CELL_ROWS))

    def dealt(df, own, parts, other, others):
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>"))))

    both = (dealt(vectors, "slice", slices, "group", groups).withColumn("asks", F.lit(False))
            .unionByName(dealt(queries, "group", groups, "slice", slices).withColumn("asks", F.lit(True))))

    def run(cell: pa.Table) -> pa.Table:
        asks = cell.column("asks").to_numpy()
        x, ids = matrix(cell.column("vector")), cell.column("vec_id").to_numpy()
        found = ([np.zeros(0)] * 3 if asks.all() or not asks.any()
                 else search_block(x[asks], ids[asks], x[~asks], ids[~asks], k))
        return pa.table({"query_id": found[0].astype(np.int64), "vec_id": found[1].astype(np.int64), "score": found[2]})

    found = both.groupBy("slice", "group").applyInArrow(run, "query_id long, vec_id long, score double")
    return ranked(found, k)


def integer_top_k(vectors: DataFrame, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """:func:`exact_top_k` over vectors turned into integers (``floor(scale * x)``), asked by the
    rows whose ``vec_id`` is divisible by ``every``. ``vectors`` has ``vec_id`` and ``embedding``;
    vectors that are NULL or hold NULL or non-finite components take no part."""
    whole = keep(to_integers(usable(vectors), scale), "integers")
    return (exact_top_k(whole, whole.where(F.col("vec_id") % every == 0), k)
            .withColumn("score", F.col("score").cast("long")))
