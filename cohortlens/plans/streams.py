"""The streaming jobs run over an input folder's raw tables, to the end of the input."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import sql_snippets as q
from cohortlens.plans.refresh import REFRESH_LATEST_REPORTS_SQL
from cohortlens.plans.storage import growing_root
from cohortlens.plans.symptom_tables import TOP_SYMPTOMS_SQL
from cohortlens.sources.tables import REPORTS, SYMPTOMS, VACCINES, table_path
from cohortlens.streaming import jobs
from cohortlens.streaming.dashboard import run_dashboard_refresh


def streaming_symptom_counts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_symptom_counts(spark, table_path(folder, SYMPTOMS), growing_root(spark, folder))


def streaming_weekly_reports(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_weekly_reports(spark, table_path(folder, REPORTS), growing_root(spark, folder))


def streaming_death_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_death_alerts(spark, table_path(folder, REPORTS), growing_root(spark, folder))


def streaming_report_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_report_upsert(spark, table_path(folder, REPORTS), growing_root(spark, folder))


def streaming_dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's top symptoms, brought up to date with whatever rows have arrived."""
    return run_dashboard_refresh(spark, table_path(folder, VACCINES), table_path(folder, SYMPTOMS),
                                 table_path(folder, REPORTS), growing_root(spark, folder))


# --- plain-SQL statements of the final results ---------------------------------------------

STREAMING_SYMPTOM_COUNTS_SQL = f"""
WITH m AS (SELECT VAERS_ID, SYMPTOM1 AS symptom FROM case_symptoms
           UNION ALL SELECT VAERS_ID, SYMPTOM2 FROM case_symptoms
           UNION ALL SELECT VAERS_ID, SYMPTOM3 FROM case_symptoms
           UNION ALL SELECT VAERS_ID, SYMPTOM4 FROM case_symptoms
           UNION ALL SELECT VAERS_ID, SYMPTOM5 FROM case_symptoms)
SELECT symptom, CAST(count(*) AS BIGINT) AS mentions, CAST(count(DISTINCT VAERS_ID) AS BIGINT) AS reports
FROM m WHERE NOT {q.missing('symptom')} GROUP BY symptom"""

STREAMING_WEEKLY_REPORTS_SQL = f"""
WITH w AS (SELECT CAST(date_trunc('week', {q.mdy_date('RECVDATE')}) AS DATE) AS week, VAERS_ID, DIED
           FROM case_reports)
SELECT week, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT VAERS_ID) AS BIGINT) AS reports,
       CAST(count(DISTINCT VAERS_ID) FILTER (WHERE DIED = 'Y') AS BIGINT) AS death_reports
FROM w WHERE week IS NOT NULL GROUP BY week"""

STREAMING_DEATH_ALERTS_SQL = f"""
SELECT VAERS_ID, min({q.mdy_date('RECVDATE')}) AS first_received
FROM case_reports WHERE DIED = 'Y' GROUP BY VAERS_ID"""

STREAMING_REPORT_UPSERT_SQL = REFRESH_LATEST_REPORTS_SQL

STREAMING_DASHBOARD_REFRESH_SQL = TOP_SYMPTOMS_SQL
