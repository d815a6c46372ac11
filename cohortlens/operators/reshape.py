"""Reshaping: wide repeated columns to rows, one-row results to label/value rows, stacking."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_slots(df: DataFrame, ids, slot_columns, slot_name="slot",
                  value_name="symptom") -> DataFrame:
    """One row per input row and slot column, keeping NULL and repeated values. The slot is
    the 1-based position of the column in ``slot_columns``. Runs as a single ``Expand``."""
    ids = list(ids)
    pairs = F.array(*[F.struct(F.lit(i + 1).alias(slot_name), F.col(c).alias(value_name))
                      for i, c in enumerate(slot_columns)])
    return (df.select(*ids, F.inline(pairs)))


def unpivot_symptoms(cohort_rows: DataFrame, slots=("SYMPTOM1", "SYMPTOM2", "SYMPTOM3",
                                                    "SYMPTOM4")) -> DataFrame:
    """Four rows per cohort row: ``cohort, VAERS_ID, age, slot, symptom``."""
    return unpivot_slots(cohort_rows, ["cohort", "VAERS_ID", "age"], slots)


def transpose_metrics(one_row: DataFrame, label="status", value="report_count") -> DataFrame:
    """Turn the columns of a one-row result into ``label, value`` rows, in column order."""
    cols = one_row.columns
    return one_row.unpivot([], cols, label, value)


def stack_results(*tables: DataFrame) -> DataFrame:
    """Append results with the same columns, matching them by name."""
    return reduce(lambda a, b: a.unionByName(b), tables)
