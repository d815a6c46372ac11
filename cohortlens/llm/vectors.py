"""Blocks of vectors: reading them, and meeting queries with candidates block by block."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding", zero: bool = True) -> DataFrame:
    """``vec_id, vector`` (doubles) for the rows whose vector is not NULL or empty and has no NULL
    or non-finite component; ``zero``: whether a vector of zeros counts."""
    v = F.col(column).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size(v) > 0) & finite)
    if not zero:
        rows = rows.where(F.exists(v, lambda x: x != 0))
    return rows.select(F.col("vec_id").cast("long"), v.alias("vector"))


def matrix(column) -> np.ndarray:
    """The vectors of an Arrow list column as rows; all must have one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids, best first."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of each query's partial results."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
