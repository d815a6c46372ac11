"""How reports spread over time: monthly symptom mix per cohort and reporting delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import parse_mdy_date
from cohortlens.operators.distribution import histogram, quantiles_at_positions
from cohortlens.operators.frequency import frequency_over_kept
from cohortlens.operators.mentions import mention_cube
from cohortlens.plans import sql_snippets as q
from cohortlens.operators.outcomes import covid_cohort_reports
from cohortlens.sources.tables import read_case_tables


def symptom_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """``cohort, month, symptom, symptom_count, freq``: kept mentions of joined rows with a
    known age per cohort and month received (first day of ``RECVDATE``'s month; NULL for
    unreadable dates, its own group), as a share of that cohort-month's kept mentions.

    The month is a report-level key, so it rides on the same per-report counts as every other
    symptom table and the join fan-out is never materialised.
    """
    t = read_case_tables(spark, folder)
    month = F.trunc(parse_mdy_date("RECVDATE"), "month")
    cube = mention_cube(t.vaccines, t.symptoms, t.reports, key=month, key_name="month")
    return frequency_over_kept(cube, "month", drop_null_key=False).select(
        "cohort", "month", "symptom", "symptom_count", "freq")


LAG_QUANTILES = {"median_lag": 0.5, "p90_lag": 0.9}


def report_lag_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """``cohort, reports, median_lag, p90_lag, max_lag``: days from symptom onset to receipt.

    A report's lag is its smallest ``RECVDATE - ONSET_DATE`` over rows where both dates are
    real and the difference is not negative (negative ones are date errors, counted by
    ``date_order_audit``). Each COVID-19 cohort counts its reports once; quantiles are exact,
    read from the cohort's lag histogram.
    """
    t = read_case_tables(spark, folder)
    lag = F.datediff(parse_mdy_date("RECVDATE"), parse_mdy_date("ONSET_DATE"))
    per_report = (t.reports.select("VAERS_ID", lag.alias("lag")).where(F.col("lag") >= 0)
                  .groupBy("VAERS_ID").agg(F.min("lag").alias("lag")))
    hist = histogram(covid_cohort_reports(t.vaccines).join(per_report, "VAERS_ID"), ["cohort"], "lag")
    stats = quantiles_at_positions(hist, ["cohort"], "lag", LAG_QUANTILES,
                                   extra_aggs=(F.max("lag").alias("max_lag"),))
    return stats.select("cohort", F.col("n").cast("long").alias("reports"),
                        *[F.col(c).cast("int").alias(c) for c in LAG_QUANTILES],
                        F.col("max_lag").cast("int").alias("max_lag"))


# --- plain-SQL statements ----------------------------------------------------------------

SYMPTOM_TREND_BY_MONTH_SQL = f"""
WITH base AS (
    SELECT {q.cohort('v.VAX_MANU')} AS cohort,
           CAST(date_trunc('month', {q.mdy_date('r.RECVDATE')}) AS DATE) AS month,
           s.SYMPTOM1, s.SYMPTOM2, s.SYMPTOM3, s.SYMPTOM4
    FROM case_vaccines v JOIN case_symptoms s ON s.VAERS_ID = v.VAERS_ID
    JOIN case_reports r ON r.VAERS_ID = v.VAERS_ID
    WHERE {q.age('r.CAGE_YR')} IS NOT NULL AND {q.cohort('v.VAX_MANU')} IS NOT NULL),
m AS (SELECT cohort, month, SYMPTOM1 AS symptom FROM base
      UNION ALL SELECT cohort, month, SYMPTOM2 FROM base
      UNION ALL SELECT cohort, month, SYMPTOM3 FROM base
      UNION ALL SELECT cohort, month, SYMPTOM4 FROM base),
c AS (SELECT cohort, month, symptom, count(*) AS n FROM m WHERE {q.kept('symptom')}
      GROUP BY cohort, month, symptom)
SELECT cohort, month, symptom, CAST(n AS BIGINT) AS symptom_count,
       n / sum(n) OVER (PARTITION BY cohort, month) AS freq FROM c"""

REPORT_LAG_BY_COHORT_SQL = f"""
WITH ids AS (SELECT DISTINCT VAERS_ID, {q.cohort()} AS cohort FROM case_vaccines
             WHERE VAX_TYPE = 'COVID19' AND {q.cohort()} IS NOT NULL),
lag AS (SELECT VAERS_ID, min({q.mdy_date('RECVDATE')} - {q.mdy_date('ONSET_DATE')}) AS lag
        FROM case_reports WHERE {q.mdy_date('RECVDATE')} - {q.mdy_date('ONSET_DATE')} >= 0
        GROUP BY VAERS_ID),
s AS (SELECT i.cohort, l.lag, row_number() OVER (PARTITION BY i.cohort ORDER BY l.lag) AS pos,
             count(*) OVER (PARTITION BY i.cohort) AS n
      FROM ids i JOIN lag l ON l.VAERS_ID = i.VAERS_ID)
SELECT cohort, CAST(any_value(n) AS BIGINT) AS reports,
       CAST(max(lag) FILTER (WHERE pos = greatest(ceil(n * 0.5), 1)) AS INTEGER) AS median_lag,
       CAST(max(lag) FILTER (WHERE pos = greatest(ceil(n * 0.9), 1)) AS INTEGER) AS p90_lag,
       CAST(max(lag) AS INTEGER) AS max_lag
FROM s GROUP BY cohort"""
