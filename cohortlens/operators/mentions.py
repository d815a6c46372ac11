"""Symptom mentions of joined rows, counted without materialising the join fan-out.

A joined row is one (vaccine row, symptom row, report row) combination of a report, and each
joined row carries four symptom slots. The number of joined rows in which a slot holds term
``t`` for a report with cohort ``c`` and band ``b`` is

    vaccine rows in c  x  report rows in b  x  slots holding t over its symptom rows

so each table is first reduced to per-report counts (with map-side combining, which also
defuses a report id that holds a large share of the rows), and only those small per-report
counts are joined. The result is the mention cube ``cohort, key, symptom, mentions`` from
which every symptom table follows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.age import age_band, parse_age
from cohortlens.functions.cohort import cohort_filter, cohort_of
from cohortlens.functions.missing import is_missing

SLOTS_4 = ("SYMPTOM1", "SYMPTOM2", "SYMPTOM3", "SYMPTOM4")
SLOTS_5 = SLOTS_4 + ("SYMPTOM5",)

# Terms that record no adverse event at all; the frequency tables leave them out.
EXCLUDED_TERMS = ("No adverse event", "Product administered to patient of inappropriate age")


def is_kept_mention(c="symptom") -> Column:
    """A mention counts unless it is missing or one of the excluded terms."""
    c = F.col(c) if isinstance(c, str) else c
    return ~is_missing(c) & ~c.isin(*EXCLUDED_TERMS)


def cohort_vaccine_counts(vaccines: DataFrame, vaccine_where=None, vaccine_key: Column = None,
                          vaccine_key_name: str = None) -> DataFrame:
    """``VAERS_ID, cohort, [<vaccine_key_name>,] n_vax``: vaccine rows of each report per
    manufacturer cohort, and per value of an optional vaccine-level key."""
    v = vaccines.where(cohort_filter())
    if vaccine_where is not None:
        v = v.where(vaccine_where)
    keys = ["VAERS_ID", "cohort"] + ([vaccine_key_name] if vaccine_key is not None else [])
    extra = [vaccine_key.alias(vaccine_key_name)] if vaccine_key is not None else []
    return (v.select("VAERS_ID", cohort_of().alias("cohort"), *extra)
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_vax")))


def report_key_counts(reports: DataFrame, key: Column, key_name: str) -> DataFrame:
    """``VAERS_ID, <key_name>, n_rep``: report rows with a known age per value of ``key``.
    ``key`` is evaluated over the report columns plus the parsed ``age``."""
    return (reports.withColumn("age", parse_age("CAGE_YR"))
            .where(F.col("age").isNotNull())
            .select("VAERS_ID", key.alias(key_name))
            .groupBy("VAERS_ID", key_name).agg(F.count(F.lit(1)).alias("n_rep")))


def slot_term_counts(symptoms: DataFrame, slots=SLOTS_4) -> DataFrame:
    """``VAERS_ID, symptom, n_slot``: how many slots of a report's symptom rows hold each
    value, NULL and excluded terms included."""
    return (symptoms.select("VAERS_ID", F.explode(F.array(*slots)).alias("symptom"))
            .groupBy("VAERS_ID", "symptom").agg(F.count(F.lit(1)).alias("n_slot")))


def mention_cube(vaccines: DataFrame, symptoms: DataFrame, reports: DataFrame,
                 key: Column = None, key_name: str = "age_band", slots=SLOTS_4,
                 vaccine_where=None, vaccine_key: Column = None,
                 vaccine_key_name: str = None) -> DataFrame:
    """``cohort, <key_name>, symptom, mentions`` over joined rows with a known age.

    ``key`` is a report-level grouping over the report columns and the parsed ``age`` (the
    age band by default); NULL keys, NULL symptoms,
    missing markers and excluded terms are all kept, so ``mentions`` sums to
    ``len(slots)`` times the cohort's joined rows. An optional ``vaccine_key`` (a column of
    the vaccine rows, such as the dose number) adds a vaccine-level grouping.
    """
    if key is None:
        key = age_band("age")
    v = cohort_vaccine_counts(vaccines, vaccine_where, vaccine_key, vaccine_key_name)
    r = report_key_counts(reports, key, key_name)
    s = slot_term_counts(symptoms, slots)
    groups = ["cohort", key_name] + ([vaccine_key_name] if vaccine_key is not None else [])
    return (v.join(r, "VAERS_ID").join(s, "VAERS_ID")
            .groupBy(*groups, "symptom")
            .agg(F.sum(F.col("n_vax") * F.col("n_rep") * F.col("n_slot")).alias("mentions")))
