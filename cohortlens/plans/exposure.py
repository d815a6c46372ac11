"""Reports set against the doses given, so that manufacturers can be compared fairly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.age import BAND_NAMES, age_band, parse_age
from cohortlens.functions.cohort import COHORT_NAMES, cohort_filter, cohort_of
from cohortlens.functions.dates import parse_mdy_date
from cohortlens.functions.flags import flag_set
from cohortlens.functions.missing import is_missing
from cohortlens.plans import sql_snippets as q
from cohortlens.plans.analysis_table import REPORT_ANALYSIS_TABLE_SQL, analysis_rows
from cohortlens.plans.trends import week_start
from cohortlens.session import cut_lineage
from cohortlens.sources.tables import DOSES, REPORTS, VACCINES, read_case_tables, read_table

# The age groups of the dose returns that are bands of the reports.
AGE_GROUPS = {"1-14": "children", "15-24": "youth", "25-64": "adults", "65+": "seniors"}
WEEKS_AT_RISK = 6


def covid_cohorts(vaccines: DataFrame) -> DataFrame:
    """Distinct ``VAERS_ID, cohort`` of the COVID-19 vaccine rows."""
    return (vaccines.where((F.col("VAX_TYPE") == "COVID19") & cohort_filter())
            .select("VAERS_ID", cohort_of().alias("cohort")).distinct())


def _per_million(count: str):
    return F.when(F.col("doses") > 0, F.col(count) / F.col("doses") * 1_000_000).alias(f"{count.removesuffix('_reports').replace('death', 'deaths')}_per_million")


def reports_per_million_doses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reports and death reports per million doses, for every cohort and age band."""
    group = F.coalesce(*(F.when(F.col("AGE_GROUP") == g, F.lit(band)) for g, band in AGE_GROUPS.items()))
    doses = (read_table(spark, folder, DOSES).where(cohort_filter())
             .groupBy(cohort_of().alias("cohort"), group.alias("age_band")).agg(F.coalesce(F.sum("DOSES"), F.lit(0)).alias("doses")))
    people = (read_table(spark, folder, REPORTS).select("VAERS_ID", age_band(parse_age("CAGE_YR")).alias("age_band"), flag_set("DIED").alias("died"))
              .where("age_band IS NOT NULL").groupBy("VAERS_ID", "age_band").agg(F.max("died").alias("died")))
    reports = (people.join(covid_cohorts(read_table(spark, folder, VACCINES)), "VAERS_ID").groupBy("cohort", "age_band")
               .agg(F.count(F.lit(1)).alias("reports"), F.count_if("died").alias("death_reports")))
    names = lambda values: F.explode(F.array(*map(F.lit, values)))
    groups = spark.range(1).select(names(COHORT_NAMES).alias("cohort")).select("cohort", names(BAND_NAMES).alias("age_band"))
    return (groups.join(doses, ["cohort", "age_band"], "left").join(reports, ["cohort", "age_band"], "left")
            .fillna(0, ["doses", "reports", "death_reports"])
            .select("cohort", "age_band", "doses", "reports", "death_reports", _per_million("reports"), _per_million("death_reports")))


def reports_in_risk_window(spark: SparkSession, folder: str) -> DataFrame:
    """``week, state, cohort, reports, doses, reports_per_million``: new onsets within six weeks of the
    vaccination, against the doses given in this week and the five before.

    Each return of doses is added to the six weeks that it counts in, so both sides meet in one
    aggregation by week, state and cohort."""
    dated = read_table(spark, folder, REPORTS).where(~is_missing("STATE")).select(
        "VAERS_ID", F.col("STATE").alias("state"), parse_mdy_date("ONSET_DATE").alias("onset"), parse_mdy_date("VAX_DATE").alias("given"))
    at_risk = (dated.where(F.datediff("onset", "given").between(0, 7 * WEEKS_AT_RISK - 1))
               .select("VAERS_ID", "state", week_start(F.col("onset")).alias("week")).distinct())
    reports = (at_risk.join(covid_cohorts(read_table(spark, folder, VACCINES)), "VAERS_ID")
               .groupBy("week", "state", "cohort").agg(F.count(F.lit(1)).alias("reports")))
    returns = (read_table(spark, folder, DOSES).where(cohort_filter() & ~is_missing("STATE"))
               .select(week_start(parse_mdy_date("WEEK_START")).alias("first"), F.col("STATE").alias("state"), cohort_of().alias("cohort"), "DOSES")
               .where("first IS NOT NULL").groupBy("first", "state", "cohort").agg(F.coalesce(F.sum("DOSES"), F.lit(0)).alias("doses")))
    later = F.explode(F.array(*(F.date_add("first", 7 * i) for i in range(WEEKS_AT_RISK))))
    doses = returns.select(later.alias("week"), "state", "cohort", F.lit(0).cast("long").alias("reports"), "doses")
    both = reports.withColumn("doses", F.lit(0).cast("long")).unionByName(doses)
    return (both.groupBy("week", "state", "cohort").agg(F.sum("reports").alias("reports"), F.sum("doses").alias("doses"))
            .select("*", _per_million("reports")))


def adjusted_death_odds(spark: SparkSession, folder: str) -> DataFrame:
    """``cohort, deaths, odds_ratio, low, high``: each cohort's odds of death against the other COVID-19
    reports of equal age, sex and month, pooled over these strata after Mantel and Haenszel, with the
    95 % interval of Robins, Breslow and Greenland."""
    t = read_case_tables(spark, folder)
    covid = t.vaccines.where(F.col("VAX_TYPE") == "COVID19").select("VAERS_ID")
    stratum = F.struct("age", "sex", F.trunc("received", "month").alias("month"))
    reports = cut_lineage(analysis_rows(t).where("age IS NOT NULL").select("VAERS_ID", stratum.alias("stratum"), "died").join(covid, "VAERS_ID", "left_semi"))
    count = lambda rows, n, deaths: rows.agg(F.count(F.lit(1)).cast("double").alias(n), F.count_if("died").cast("double").alias(deaths))
    every = count(reports.groupBy("stratum"), "n", "all_deaths")
    own = count(reports.join(covid_cohorts(t.vaccines), "VAERS_ID").groupBy("cohort", "stratum"), "size", "a")
    cells = (own.join(every, "stratum").withColumns({"b": F.col("size") - F.col("a"), "c": F.col("all_deaths") - F.col("a")})
             .withColumn("d", F.col("n") - F.col("size") - F.col("c"))
             .selectExpr("cohort", "a", "a * d / n AS r", "b * c / n AS s", "(a + d) / n AS p", "(b + c) / n AS q"))
    sums = cells.groupBy("cohort").agg(F.sum("a").cast("long").alias("deaths"), *(F.sum(F.expr(e)).alias(n) for n, e in (
        ("rs", "r"), ("ss", "s"), ("pr", "p * r"), ("mixed", "p * s + q * r"), ("qs", "q * s"))))
    odds = F.when((F.col("rs") > 0) & (F.col("ss") > 0), F.col("rs") / F.col("ss"))
    width = F.expr("1.96D * sqrt(pr / (2 * rs * rs) + mixed / (2 * rs * ss) + qs / (2 * ss * ss))")
    cohorts = spark.range(1).select(F.explode(F.array(*map(F.lit, COHORT_NAMES))).alias("cohort"))
    return (cohorts.join(sums, "cohort", "left").withColumn("odds_ratio", odds)
            .withColumn("spread", F.when(F.col("odds_ratio").isNotNull(), F.exp(width)))
            .select("cohort", F.coalesce("deaths", F.lit(0)).alias("deaths"), "odds_ratio",
                    (F.col("odds_ratio") / F.col("spread")).alias("low"), (F.col("odds_ratio") * F.col("spread")).alias("high")))


# --- plain-SQL statements ----------------------------------------------------------------------

_COVID = f"SELECT DISTINCT VAERS_ID, {q.cohort()} AS cohort FROM case_vaccines WHERE VAX_TYPE = 'COVID19' AND {q.cohort()} IS NOT NULL"
_COHORTS = "(VALUES ('moderna'), ('janssen'), ('pfizer')) c(cohort)"

REPORTS_PER_MILLION_DOSES_SQL = f"""
WITH v AS ({_COVID}),
d AS (SELECT {q.cohort()} AS cohort, CASE AGE_GROUP {' '.join(f"WHEN '{g}' THEN '{b}'" for g, b in AGE_GROUPS.items())} END AS age_band,
             sum(DOSES) AS doses FROM doses_administered GROUP BY ALL),
r AS (SELECT cohort, {q.band(q.age())} AS age_band, count(DISTINCT VAERS_ID) AS reports, count(DISTINCT VAERS_ID) FILTER (WHERE DIED = 'Y') AS death_reports
      FROM case_reports JOIN v USING (VAERS_ID) GROUP BY ALL),
x AS (SELECT c.cohort, b.age_band, CAST(coalesce(doses, 0) AS BIGINT) AS doses, coalesce(reports, 0) AS reports, coalesce(death_reports, 0) AS death_reports
      FROM {_COHORTS} CROSS JOIN (VALUES ('children'), ('youth'), ('adults'), ('seniors')) b(age_band)
      LEFT JOIN d ON d.cohort = c.cohort AND d.age_band = b.age_band LEFT JOIN r ON r.cohort = c.cohort AND r.age_band = b.age_band)
SELECT *, CASE WHEN doses > 0 THEN reports / doses * 1000000 END AS reports_per_million,
       CASE WHEN doses > 0 THEN death_reports / doses * 1000000 END AS deaths_per_million FROM x"""

REPORTS_IN_RISK_WINDOW_SQL = f"""
WITH v AS ({_COVID}),
r AS (SELECT VAERS_ID, STATE AS state, {q.mdy_date('ONSET_DATE')} AS onset, {q.mdy_date('VAX_DATE')} AS given FROM case_reports WHERE NOT {q.missing('STATE')}),
n AS (SELECT CAST(date_trunc('week', onset) AS DATE) AS week, state, cohort, count(DISTINCT VAERS_ID) AS reports
      FROM r JOIN v USING (VAERS_ID) WHERE onset - given BETWEEN 0 AND 41 GROUP BY ALL),
g AS (SELECT CAST(date_trunc('week', {q.mdy_date('WEEK_START')}) AS DATE) AS first, STATE AS state, {q.cohort()} AS cohort, DOSES FROM doses_administered
      WHERE NOT {q.missing('STATE')} AND {q.cohort()} IS NOT NULL AND {q.mdy_date('WEEK_START')} IS NOT NULL),
weeks AS (SELECT week, state, cohort FROM n UNION SELECT CAST(first + CAST(7 * i AS INTEGER) AS DATE), state, cohort FROM g CROSS JOIN range(6) t(i)),
x AS (SELECT w.*, CAST(coalesce((SELECT sum(DOSES) FROM g WHERE g.state = w.state AND g.cohort = w.cohort AND w.week - g.first BETWEEN 0 AND 35), 0) AS BIGINT) AS doses FROM weeks w)
SELECT x.week, x.state, x.cohort, coalesce(n.reports, 0) AS reports, doses, CASE WHEN doses > 0 THEN coalesce(n.reports, 0) / doses * 1000000 END AS reports_per_million
FROM x LEFT JOIN n ON n.week = x.week AND n.state = x.state AND n.cohort = x.cohort"""

ADJUSTED_DEATH_ODDS_SQL = f"""
WITH v AS ({_COVID}),
t AS (SELECT VAERS_ID, died, struct_pack(a := age, s := sex, m := date_trunc('month', received)) AS k FROM ({REPORT_ANALYSIS_TABLE_SQL})
      WHERE age IS NOT NULL AND VAERS_ID IN (SELECT VAERS_ID FROM case_vaccines WHERE VAX_TYPE = 'COVID19')),
cells AS (SELECT c.cohort, k, count(*) AS n, count(*) FILTER (WHERE died AND v.cohort IS NOT NULL) AS a, count(*) FILTER (WHERE NOT died AND v.cohort IS NOT NULL) AS b,
                 count(*) FILTER (WHERE died AND v.cohort IS NULL) AS c, count(*) FILTER (WHERE NOT died AND v.cohort IS NULL) AS d
          FROM t CROSS JOIN {_COHORTS} LEFT JOIN v ON v.VAERS_ID = t.VAERS_ID AND v.cohort = c.cohort GROUP BY ALL),
x AS (SELECT cohort, a, a * d / n AS r, b * c / n AS s, (a + d) / n AS p, (b + c) / n AS q FROM cells),
y AS (SELECT cohort, sum(a) AS deaths, sum(r) AS rs, sum(s) AS ss, sum(p * r) AS pr, sum(p * s + q * r) AS m, sum(q * s) AS qs FROM x GROUP BY cohort),
z AS (SELECT cohort, CAST(deaths AS BIGINT) AS deaths, CASE WHEN rs > 0 AND ss > 0 THEN rs / ss END AS o,
             CASE WHEN rs > 0 AND ss > 0 THEN 1.96 * sqrt(pr / (2 * rs * rs) + m / (2 * rs * ss) + qs / (2 * ss * ss)) END AS w FROM y)
SELECT cohort, deaths, o AS odds_ratio, o * exp(-w) AS low, o * exp(w) AS high FROM z"""
