"""Bounded-memory summaries: heavy hitters with a guaranteed error."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(values: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """``term, approx_count, total`` for every non-NULL value of ``column`` whose estimated
    count is at least ``support`` of all rows.

    Spark's frequent-items sketch tracks a fixed number of terms per task. Its estimates are
    upper bounds within 3.5 / (tracked terms) of all rows, and enough are tracked to keep that
    below ``error``: every value at or above ``support`` appears and none below
    ``support - error`` does."""
    most = math.ceil(1 / (support - error))
    tracked = max(most, math.ceil(2 * 3.5 / error))
    term = F.col(column)
    found = values.where(term.isNotNull()).agg(
        F.call_function("approx_top_k", term, F.lit(most), F.lit(tracked)).alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select(F.explode("top").alias("t"), "total")
            .select(F.col("t.item").alias("term"), F.col("t.count").alias("approx_count"), "total")
            .where(F.col("approx_count") >= F.lit(support) * F.col("total")))
