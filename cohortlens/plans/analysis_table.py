"""One row per report with its latest details, its vaccines and its symptom terms.

Analyses that start from this table need no join of the three raw tables and can't count a report
twice. It is stored in buckets by report id, so later joins and groupings by ``VAERS_ID`` read it
without a shuffle. Each run replaces the table by a new version; the one before stays readable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.age import parse_age
from cohortlens.functions.dates import parse_mdy_date
from cohortlens.functions.flags import flag_set
from cohortlens.functions.missing import null_if_missing
from cohortlens.operators.mentions import SLOTS_5
from cohortlens.operators.versions import latest_versions
from cohortlens.plans import sql_snippets as q
from cohortlens.plans.refresh import REFRESH_LATEST_REPORTS_SQL
from cohortlens.plans.storage import output_root
from cohortlens.sources.bucketed import publish_bucketed, read_bucketed
from cohortlens.sources.tables import CaseTables, read_case_tables

ANALYSIS_TABLE = "report_analysis"
FLAGS = {"died": "DIED", "life_threat": "L_THREAT", "hospital": "HOSPITAL", "disabled": "DISABLE", "recovered": "RECOVD"}
DETAILS = ("RECVDATE", "STATE", "SEX", "CAGE_YR", *FLAGS.values())


def analysis_rows(t: CaseTables) -> DataFrame:
    """The table's rows. Lists hold a report's distinct values, so a report with very many rows is
    reduced on every task before the shuffle."""
    latest = latest_versions(t.reports)
    details = latest.select(
        "VAERS_ID", parse_mdy_date("RECVDATE").alias("received"), null_if_missing("STATE").alias("state"),
        null_if_missing("SEX").alias("sex"), parse_age("CAGE_YR").alias("age"),
        *(flag_set(stored).alias(name) for name, stored in FLAGS.items()))
    values = lambda *columns: F.array_sort(F.array_distinct(F.concat(*(F.collect_set(null_if_missing(c)) for c in columns))))
    vaccines = t.vaccines.groupBy("VAERS_ID").agg(values("VAX_TYPE").alias("vaccine_types"), values("VAX_MANU").alias("manufacturers"))
    symptoms = t.symptoms.groupBy("VAERS_ID").agg(values(*SLOTS_5).alias("symptoms"))
    lists = [F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("vaccine_types", "manufacturers", "symptoms")]
    return details.join(vaccines, "VAERS_ID", "left").join(symptoms, "VAERS_ID", "left").select(*details.columns, *lists)


def report_analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the table anew, and return it as stored."""
    root = output_root(spark, folder)
    publish_bucketed(analysis_rows(read_case_tables(spark, folder)), root, ANALYSIS_TABLE, "VAERS_ID")
    return read_bucketed(spark, root, ANALYSIS_TABLE)


def _distinct_list(rows: str) -> str:
    return f"""(SELECT VAERS_ID, list_sort(list(DISTINCT v) FILTER (WHERE NOT {q.missing('v')})) AS l FROM ({rows}) GROUP BY VAERS_ID)"""


REPORT_ANALYSIS_TABLE_SQL = f"""
SELECT r.VAERS_ID, {q.mdy_date('RECVDATE')} AS received,
       CASE WHEN NOT {q.missing('STATE')} THEN STATE END AS state, CASE WHEN NOT {q.missing('SEX')} THEN SEX END AS sex,
       {q.age()} AS age, {', '.join(f"coalesce({stored} = 'Y', false) AS {name}" for name, stored in FLAGS.items())},
       coalesce(t.l, []) AS vaccine_types, coalesce(m.l, []) AS manufacturers, coalesce(s.l, []) AS symptoms
FROM ({REFRESH_LATEST_REPORTS_SQL}) r
LEFT JOIN {_distinct_list('SELECT VAERS_ID, VAX_TYPE AS v FROM case_vaccines')} t USING (VAERS_ID)
LEFT JOIN {_distinct_list('SELECT VAERS_ID, VAX_MANU AS v FROM case_vaccines')} m USING (VAERS_ID)
LEFT JOIN {_distinct_list(' UNION ALL '.join(f'SELECT VAERS_ID, {c} FROM case_symptoms' for c in SLOTS_5).replace('SYMPTOM1', 'SYMPTOM1 AS v', 1))} s USING (VAERS_ID)"""
