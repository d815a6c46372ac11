"""Joining the three raw tables on ``VAERS_ID``.

The join is many-to-many: a report with ``a`` vaccine rows, ``s`` symptom rows and ``r``
report rows gives ``a*s*r`` joined rows, and every analysis that counts joined rows counts
each of them. The functions here materialise that fan-out and are meant for listings; the
counting analyses in :mod:`cohortlens.operators.mentions` get the same numbers without
materialising it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.age import parse_age
from cohortlens.functions.cohort import cohort_filter, cohort_of
from cohortlens.session import cut_lineage

JOINED_COLUMNS = ("VAERS_ID", "STATE", "CAGE_YR", "SEX", "DIED", "RECOVD", "L_THREAT",
                  "VAX_TYPE", "VAX_MANU", "SYMPTOM1", "SYMPTOM2", "SYMPTOM3", "SYMPTOM4")


# Symptom rows of one report that a single task joins.
ROWS_PER_SHARE = 10_000


def _shared_out(symptoms: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """The tables with a ``share`` number to join on besides ``VAERS_ID``. The symptom rows of a
    report with very many are dealt to several shares, and the other tables' rows of that report
    are repeated in each; all other reports have the one share 0."""
    parts = F.ceil(F.col("n") / ROWS_PER_SHARE).cast("int")
    hot = (symptoms.groupBy("VAERS_ID").agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") > ROWS_PER_SHARE).select("VAERS_ID", parts.alias("shares")))
    hot = cut_lineage(hot)                        # a row for each such report
    shares = F.coalesce("shares", F.lit(1))
    # By content, so that a repeated task deals its rows as before.
    dealt = F.pmod(F.xxhash64(*symptoms.columns), shares).cast("int")
    return [symptoms.join(hot, "VAERS_ID", "left").withColumn("share", dealt).drop("shares"),
            *(t.join(hot, "VAERS_ID", "left").withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))).drop("shares")
              for t in others)]


def report_join(vaccines: DataFrame, symptoms: DataFrame, reports: DataFrame,
                vaccine_where=None, known_age: bool = False) -> DataFrame:
    """Inner join of vaccine, symptom and report rows of the same report, with ``age``.

    Each side is pruned to the columns the output needs and filtered before the join, so the
    filters reach the Parquet scans. A report with very many symptom rows is joined in shares, so
    its rows spread over several tasks.
    """
    v = vaccines.select("VAERS_ID", "VAX_TYPE", "VAX_MANU")
    if vaccine_where is not None:
        v = v.where(vaccine_where)
    s = symptoms.select("VAERS_ID", "SYMPTOM1", "SYMPTOM2", "SYMPTOM3", "SYMPTOM4")
    r = reports.select("VAERS_ID", "STATE", "CAGE_YR", "SEX", "DIED", "RECOVD", "L_THREAT",
                       parse_age("CAGE_YR").alias("age"))
    if known_age:
        r = r.where(F.col("age").isNotNull())
    s, v, r = _shared_out(s, v, r)
    joined = v.join(s, ["VAERS_ID", "share"]).join(r, ["VAERS_ID", "share"])
    return joined.select(*JOINED_COLUMNS, "age")


def vaccine_type_cohort(vaccines, symptoms, reports, vax_type: str = "COVID19") -> DataFrame:
    """Joined rows of one vaccine type with a known age."""
    return report_join(vaccines, symptoms, reports,
                       vaccine_where=F.col("VAX_TYPE") == vax_type, known_age=True)


def manufacturer_cohorts(vaccines, symptoms, reports) -> DataFrame:
    """Joined rows with a known age labelled by manufacturer cohort; other makers drop.
    The filter is written on ``VAX_MANU`` itself so it reaches the scan."""
    joined = report_join(vaccines, symptoms, reports, vaccine_where=cohort_filter(),
                         known_age=True)
    return joined.select(cohort_of().alias("cohort"), *JOINED_COLUMNS, "age")
