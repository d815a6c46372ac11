"""Frequency tables, shares and rankings over aggregated counts.

Windows here always run on rows that are already aggregated (one row per group and term), so
even a cohort holding a third of all reports gives a window partition no larger than the
vocabulary of symptom terms.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.mentions import is_kept_mention


def share_of_total(df: DataFrame, count_col: str, keys, name: str = "freq") -> DataFrame:
    """Add ``count / sum(count)`` within each group of ``keys``."""
    w = Window.partitionBy(*keys)
    return df.withColumn(name, F.col(count_col) / F.sum(count_col).over(w))


def frequency_over_all_slots(cube: DataFrame) -> DataFrame:
    """``cohort, symptom, symptom_count, freq`` over all ages: kept mentions divided by every
    slot of the cohort's joined rows (empty and excluded slots included), so the shares of a
    cohort sum to at most 1."""
    per_term = cube.groupBy("cohort", "symptom").agg(F.sum("mentions").alias("symptom_count"))
    with_total = per_term.withColumn(
        "slots", F.sum("symptom_count").over(Window.partitionBy("cohort")))
    return (with_total.where(is_kept_mention("symptom"))
            .select("cohort", "symptom", "symptom_count",
                    (F.col("symptom_count") / F.col("slots")).alias("freq")))


def frequency_over_kept(cube: DataFrame, key_name: str, drop_null_key: bool = True) -> DataFrame:
    """``cohort, <key>, symptom, symptom_count, freq``: kept mentions per group, divided by all
    kept mentions of the cohort and key, so the shares of each group sum to 1."""
    kept = cube.where(is_kept_mention("symptom"))
    if drop_null_key:
        kept = kept.where(F.col(key_name).isNotNull())
    counts = kept.groupBy("cohort", key_name, "symptom").agg(
        F.sum("mentions").alias("symptom_count"))
    return share_of_total(counts, "symptom_count", ["cohort", key_name])


def rank_within(df: DataFrame, keys, count_col: str = "symptom_count",
                term_col: str = "symptom", name: str = "rank") -> DataFrame:
    """Number rows from 1 within each group: largest count first, then term by code point."""
    w = Window.partitionBy(*keys).orderBy(F.col(count_col).desc(), F.col(term_col).asc())
    return df.withColumn(name, F.row_number().over(w))


def top_k_within(df: DataFrame, keys, k: int, k_for: Column = None,
                 count_col: str = "symptom_count", term_col: str = "symptom") -> DataFrame:
    """Keep the first ``k`` ranked rows of each group, or fewer where ``k_for`` (an int
    column) says so. The literal bound lets Spark cut each group before the full sort."""
    ranked = rank_within(df, keys, count_col, term_col)
    cond = F.col("rank") <= k
    if k_for is not None:
        cond = cond & (F.col("rank") <= k_for)
    return ranked.where(cond)
