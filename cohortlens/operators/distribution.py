"""Exact order statistics from per-group histograms.

Ages and stay lengths take few distinct values, so a group's values are first counted per
value (partial aggregation keeps the shuffle small even for a group holding a third of all
rows) and the quantiles are read off a running sum over the sorted histogram. No group's
values are ever gathered into one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, keys, value: str) -> DataFrame:
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))


def quantiles_at_positions(hist: DataFrame, keys, value: str, fractions: dict,
                           extra_aggs=()) -> DataFrame:
    """For each group: ``n`` and, for each ``name -> q``, the value at 1-based position
    ``ceil(q * n)`` of the group's values sorted ascending; ``extra_aggs`` are further
    aggregates over the histogram rows (columns ``value`` and ``n``) in the same pass."""
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*keys)
    cum = (hist.withColumn("upto", F.sum("n").over(w_run))
           .withColumn("total", F.sum("n").over(w_all)))
    aggs = [F.first("total").alias("n"), *extra_aggs]
    for name, qv in fractions.items():
        pos = F.greatest(F.ceil(F.col("total") * F.lit(qv)), F.lit(1))
        aggs.append(F.min(F.when(F.col("upto") >= pos, F.col(value))).alias(name))
    return cum.groupBy(*keys).agg(*aggs)
