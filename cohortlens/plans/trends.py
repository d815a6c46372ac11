"""Reporting trends and outcome distributions: by month, week, state, dose, lot, onset
interval, hospital stay and age."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.age import age_band, parse_age
from cohortlens.functions.dates import parse_mdy_date
from cohortlens.functions.flags import flag_set
from cohortlens.functions.missing import is_missing
from cohortlens.operators.distribution import histogram, quantiles_at_positions
from cohortlens.operators.frequency import top_k_within
from cohortlens.operators.outcomes import band_frame, covid_cohort_reports
from cohortlens.plans import sql_snippets as q
from cohortlens.plans.symptom_tables import normalized_state
from cohortlens.sources.tables import REPORTS, read_case_tables, read_table

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def week_start(d):
    """The Monday on or before a date."""
    return F.date_trunc("week", d).cast("date")


def reports_by_received_month(spark: SparkSession, folder: str) -> DataFrame:
    r = read_table(spark, folder, REPORTS)
    month = F.trunc(parse_mdy_date("RECVDATE"), "month")
    return (r.select(month.alias("month"), "VAERS_ID", flag_set("DIED").alias("died"))
            .groupBy("month")
            .agg(F.count_distinct("VAERS_ID").alias("reports"),
                 F.count_distinct(F.when(F.col("died"), F.col("VAERS_ID"))).alias("death_reports")))


ONSET_BUCKETS = (("0", 0, 0), ("1", 1, 1), ("2", 2, 2), ("3-7", 3, 7), ("8-14", 8, 14),
                 ("15-30", 15, 30), ("31-90", 31, 90), ("91+", 91, None))


def onset_bucket(days):
    expr = F.when(days.isNull() | (days < 0), F.lit("unknown"))
    for name, lo, hi in ONSET_BUCKETS:
        expr = expr.when(days >= lo if hi is None else days.between(lo, hi), F.lit(name))
    return expr


def onset_interval_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reports per cohort and days-to-onset bucket."""
    t = read_case_tables(spark, folder)
    r = (t.reports.select("VAERS_ID", parse_age("NUMDAYS").alias("days"))
         .select("VAERS_ID", onset_bucket(F.col("days")).alias("bucket")).distinct())
    return (covid_cohort_reports(t.vaccines).join(r, "VAERS_ID")
            .groupBy("cohort", "bucket").agg(F.count(F.lit(1)).alias("reports")))


def reports_by_dose_series(spark: SparkSession, folder: str) -> DataFrame:
    t = read_case_tables(spark, folder)
    v = (t.vaccines.where(F.col("VAX_TYPE") == "COVID19")
         .select("VAERS_ID", "VAX_MANU", "VAX_DOSE_SERIES").distinct())
    r = t.reports.groupBy("VAERS_ID").agg(F.max(flag_set("DIED")).alias("died"))
    return (v.join(r, "VAERS_ID").groupBy("VAX_MANU", "VAX_DOSE_SERIES")
            .agg(F.count(F.lit(1)).alias("reports"), F.count_if("died").alias("death_reports")))


def normalized_lot(c="VAX_LOT"):
    """Upper case with every space removed; NULL when missing, empty or ``UNKNOWN``."""
    lot = F.upper(F.regexp_replace(F.col(c), " ", ""))
    return F.when(~is_missing(c) & (lot != "") & (lot != "UNKNOWN"), lot)


def lot_report_counts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The lots named on most reports per manufacturer, with their death reports."""
    t = read_case_tables(spark, folder)
    lots = (t.vaccines.where((F.col("VAX_TYPE") == "COVID19") & F.col("VAX_MANU").isNotNull())
            .select("VAX_MANU", normalized_lot().alias("lot"), "VAERS_ID")
            .where(F.col("lot").isNotNull()).distinct())
    died = t.reports.where(flag_set("DIED")).select("VAERS_ID").distinct()
    counts = (lots.join(died.withColumn("died", F.lit(True)), "VAERS_ID", "left")
              .groupBy("VAX_MANU", "lot")
              .agg(F.count(F.lit(1)).alias("reports"), F.count_if("died").alias("death_reports")))
    top = top_k_within(counts, ["VAX_MANU"], k, count_col="reports", term_col="lot")
    return top.select("VAX_MANU", F.col("rank").cast("int").alias("rank"), "lot", "reports",
                      "death_reports")


def state_report_shares(spark: SparkSession, folder: str) -> DataFrame:
    r = read_table(spark, folder, REPORTS)
    per_state = (r.select(normalized_state().alias("state"), "VAERS_ID").distinct()
                 .groupBy("state").agg(F.count(F.lit(1)).alias("reports")))
    all_reports = r.agg(F.count_distinct("VAERS_ID")).scalar()
    return per_state.select("state", "reports", (F.col("reports") / all_reports).alias("share"))


def cumulative_reports_by_week(spark: SparkSession, folder: str) -> DataFrame:
    t = read_case_tables(spark, folder)
    r = (t.reports.select("VAERS_ID", week_start(parse_mdy_date("RECVDATE")).alias("week"))
         .where(F.col("week").isNotNull()).distinct())
    weekly = (covid_cohort_reports(t.vaccines).join(r, "VAERS_ID")
              .groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("reports")))
    w = Window.partitionBy("cohort").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("cumulative_reports", F.sum("reports").over(w))


SERIOUS_FLAGS = ("DIED", "L_THREAT", "HOSPITAL", "DISABLE", "BIRTH_DEFECT")


def serious_outcomes_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    r = read_table(spark, folder, REPORTS)
    serious = F.lit(False)
    for c in SERIOUS_FLAGS:
        serious = serious | flag_set(c)
    per_id = (r.select("VAERS_ID", parse_age("CAGE_YR").alias("age"), serious.alias("serious"))
              .select("VAERS_ID", age_band("age").alias("age_band"), "serious")
              .where(F.col("age_band").isNotNull())
              .groupBy("age_band", "VAERS_ID").agg(F.max("serious").alias("serious")))
    counts = per_id.groupBy("age_band").agg(F.count(F.lit(1)).alias("reports"),
                                            F.count_if("serious").alias("serious"))
    return (band_frame(spark).join(counts, "age_band", "left")
            .select("age_band", F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
                    F.coalesce("serious", F.lit(0)).cast("long").alias("serious"),
                    (F.col("serious") / F.col("reports")).alias("share")))


def cohort_report_ages(spark, folder) -> DataFrame:
    """Distinct ``(cohort, VAERS_ID, age)`` of COVID-19 cohort reports with a known age."""
    t = read_case_tables(spark, folder)
    ages = (t.reports.select("VAERS_ID", parse_age("CAGE_YR").alias("age"))
            .where(F.col("age").isNotNull()).distinct())
    return covid_cohort_reports(t.vaccines).join(ages, "VAERS_ID")


def age_quantiles_by_manufacturer(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of report ages per cohort, from each cohort's age histogram."""
    hist = histogram(cohort_report_ages(spark, folder), ["cohort"], "age")
    out = quantiles_at_positions(hist, ["cohort"], "age", QUARTILES)
    return out.select("cohort", F.col("n").cast("long").alias("n"),
                      *[F.col(c).cast("int").alias(c) for c in QUARTILES])


def whole_number(c):
    """Trimmed text that is a whole number (optionally signed), as an int; else NULL."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def hospital_days(c="HOSPDAYS"):
    """Trimmed text that is a whole number of 0 or more, as an int; else NULL."""
    days = whole_number(c)
    return F.when(days >= 0, days)


def hospital_stay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stay length per cohort over hospitalised reports, each report at its longest stay."""
    t = read_case_tables(spark, folder)
    stays = (t.reports.where(flag_set("HOSPITAL"))
             .select("VAERS_ID", hospital_days().alias("days"))
             .where(F.col("days").isNotNull())
             .groupBy("VAERS_ID").agg(F.max("days").alias("days")))
    per_report = covid_cohort_reports(t.vaccines).join(stays, "VAERS_ID")
    hist = histogram(per_report, ["cohort"], "days")
    stats = quantiles_at_positions(
        hist, ["cohort"], "days", {"median_days": 0.5},
        extra_aggs=(F.min("days").alias("min_days"), F.max("days").alias("max_days"),
                    (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("mean_days")))
    return (stats
            .select("cohort", F.col("n").cast("long").alias("reports"),
                    F.col("min_days").cast("int").alias("min_days"),
                    F.col("max_days").cast("int").alias("max_days"), "mean_days",
                    F.col("median_days").cast("int").alias("median_days")))


def death_report_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every report recording a death, with its age, states, onset interval and COVID-19
    manufacturers, for case review."""
    t = read_case_tables(spark, folder)
    deaths = (t.reports.where(flag_set("DIED"))
              .groupBy("VAERS_ID")
              .agg(F.max(parse_age("CAGE_YR")).alias("age"),
                   F.array_sort(F.collect_set("STATE")).cast("array<string>").alias("states"),
                   F.max(whole_number("NUMDAYS")).alias("numdays")))
    manus = (t.vaccines.where((F.col("VAX_TYPE") == "COVID19") & F.col("VAX_MANU").isNotNull())
             .join(deaths.select("VAERS_ID"), "VAERS_ID", "left_semi")
             .groupBy("VAERS_ID").agg(F.array_sort(F.collect_set("VAX_MANU")).cast("array<string>")
                                      .alias("manufacturers")))
    return (deaths.join(manus, "VAERS_ID", "left")
            .select("VAERS_ID", "age", "states", "numdays",
                    F.coalesce("manufacturers", F.array().cast("array<string>")).alias("manufacturers")))


# --- plain-SQL statements ----------------------------------------------------------------

_COHORT_IDS = f"""cohort_ids AS (
    SELECT DISTINCT VAERS_ID, {q.cohort()} AS cohort FROM case_vaccines
    WHERE VAX_TYPE = 'COVID19' AND {q.cohort()} IS NOT NULL)"""


def _whole(c):
    return f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END)"


REPORTS_BY_RECEIVED_MONTH_SQL = f"""
SELECT date_trunc('month', {q.mdy_date('RECVDATE')}) AS month,
       CAST(count(DISTINCT VAERS_ID) AS BIGINT) AS reports,
       CAST(count(DISTINCT VAERS_ID) FILTER (WHERE DIED = 'Y') AS BIGINT) AS death_reports
FROM case_reports GROUP BY 1"""

ONSET_INTERVAL_HISTOGRAM_SQL = f"""
WITH {_COHORT_IDS},
r AS (SELECT VAERS_ID, {q.age('NUMDAYS')} AS days FROM case_reports),
b AS (SELECT VAERS_ID, CASE WHEN days IS NULL OR days < 0 THEN 'unknown'
        WHEN days = 0 THEN '0' WHEN days = 1 THEN '1' WHEN days = 2 THEN '2'
        WHEN days <= 7 THEN '3-7' WHEN days <= 14 THEN '8-14' WHEN days <= 30 THEN '15-30'
        WHEN days <= 90 THEN '31-90' ELSE '91+' END AS bucket FROM r)
SELECT c.cohort, b.bucket, CAST(count(DISTINCT c.VAERS_ID) AS BIGINT) AS reports
FROM cohort_ids c JOIN b ON b.VAERS_ID = c.VAERS_ID GROUP BY c.cohort, b.bucket"""

REPORTS_BY_DOSE_SERIES_SQL = """
WITH j AS (SELECT v.VAX_MANU, v.VAX_DOSE_SERIES, r.VAERS_ID, r.DIED
           FROM case_vaccines v JOIN case_reports r ON r.VAERS_ID = v.VAERS_ID
           WHERE v.VAX_TYPE = 'COVID19')
SELECT VAX_MANU, VAX_DOSE_SERIES, CAST(count(DISTINCT VAERS_ID) AS BIGINT) AS reports,
       CAST(count(DISTINCT VAERS_ID) FILTER (WHERE DIED = 'Y') AS BIGINT) AS death_reports
FROM j GROUP BY VAX_MANU, VAX_DOSE_SERIES"""

LOT_REPORT_COUNTS_SQL = f"""
WITH l AS (SELECT DISTINCT VAX_MANU, upper(replace(VAX_LOT, ' ', '')) AS lot, VAERS_ID
           FROM case_vaccines
           WHERE VAX_TYPE = 'COVID19' AND VAX_MANU IS NOT NULL AND NOT {q.missing('VAX_LOT')}),
c AS (SELECT VAX_MANU, lot, count(*) AS reports,
             count(*) FILTER (WHERE VAERS_ID IN (SELECT VAERS_ID FROM case_reports WHERE DIED = 'Y'))
               AS death_reports
      FROM l WHERE lot <> '' AND lot <> 'UNKNOWN' GROUP BY VAX_MANU, lot),
r AS (SELECT *, row_number() OVER (PARTITION BY VAX_MANU ORDER BY reports DESC, lot) AS rank FROM c)
SELECT VAX_MANU, CAST(rank AS INTEGER) AS rank, lot, CAST(reports AS BIGINT) AS reports,
       CAST(death_reports AS BIGINT) AS death_reports FROM r WHERE rank <= 20"""

_STATE = f"(CASE WHEN NOT {q.missing('STATE')} THEN upper(trim(STATE)) END)"
STATE_REPORT_SHARES_SQL = f"""
SELECT {_STATE} AS state, CAST(count(DISTINCT VAERS_ID) AS BIGINT) AS reports,
       count(DISTINCT VAERS_ID) / (SELECT count(DISTINCT VAERS_ID) FROM case_reports) AS share
FROM case_reports GROUP BY 1"""

CUMULATIVE_REPORTS_BY_WEEK_SQL = f"""
WITH {_COHORT_IDS},
r AS (SELECT VAERS_ID, CAST(date_trunc('week', {q.mdy_date('RECVDATE')}) AS DATE) AS week
      FROM case_reports),
w AS (SELECT c.cohort, r.week, count(DISTINCT c.VAERS_ID) AS reports
      FROM cohort_ids c JOIN r ON r.VAERS_ID = c.VAERS_ID WHERE r.week IS NOT NULL
      GROUP BY c.cohort, r.week)
SELECT cohort, week, CAST(reports AS BIGINT) AS reports,
       CAST(sum(reports) OVER (PARTITION BY cohort ORDER BY week) AS BIGINT) AS cumulative_reports
FROM w"""

SERIOUS_OUTCOMES_BY_AGE_BAND_SQL = f"""
WITH b AS (SELECT {q.band(q.age())} AS age_band, VAERS_ID,
                  (DIED = 'Y' OR L_THREAT = 'Y' OR HOSPITAL = 'Y' OR DISABLE = 'Y'
                   OR BIRTH_DEFECT = 'Y') AS serious FROM case_reports),
c AS (SELECT age_band, count(DISTINCT VAERS_ID) AS reports,
             count(DISTINCT VAERS_ID) FILTER (WHERE serious) AS serious
      FROM b WHERE age_band IS NOT NULL GROUP BY age_band),
bands(age_band) AS (VALUES ('children'), ('youth'), ('adults'), ('seniors'))
SELECT bands.age_band, CAST(coalesce(reports, 0) AS BIGINT) AS reports,
       CAST(coalesce(serious, 0) AS BIGINT) AS serious, serious / reports AS share
FROM bands LEFT JOIN c ON c.age_band = bands.age_band"""

AGE_QUANTILES_BY_MANUFACTURER_SQL = f"""
WITH {_COHORT_IDS},
a AS (SELECT DISTINCT c.cohort, r.VAERS_ID, {q.age('r.CAGE_YR')} AS age
      FROM cohort_ids c JOIN case_reports r ON r.VAERS_ID = c.VAERS_ID),
s AS (SELECT cohort, age, row_number() OVER (PARTITION BY cohort ORDER BY age) AS pos,
             count(*) OVER (PARTITION BY cohort) AS n FROM a WHERE age IS NOT NULL)
SELECT cohort, CAST(any_value(n) AS BIGINT) AS n,
       CAST(max(age) FILTER (WHERE pos = greatest(ceil(n * 0.25), 1)) AS INTEGER) AS q25,
       CAST(max(age) FILTER (WHERE pos = greatest(ceil(n * 0.5), 1)) AS INTEGER) AS median,
       CAST(max(age) FILTER (WHERE pos = greatest(ceil(n * 0.75), 1)) AS INTEGER) AS q75
FROM s GROUP BY cohort"""

HOSPITAL_STAY_STATS_SQL = f"""
WITH {_COHORT_IDS},
d AS (SELECT c.cohort, r.VAERS_ID, max({_whole('r.HOSPDAYS')}) AS days
      FROM cohort_ids c JOIN case_reports r ON r.VAERS_ID = c.VAERS_ID
      WHERE r.HOSPITAL = 'Y' AND {_whole('r.HOSPDAYS')} >= 0 GROUP BY c.cohort, r.VAERS_ID),
s AS (SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY days) AS pos,
             count(*) OVER (PARTITION BY cohort) AS n FROM d)
SELECT cohort, CAST(any_value(n) AS BIGINT) AS reports, CAST(min(days) AS INTEGER) AS min_days,
       CAST(max(days) AS INTEGER) AS max_days, avg(days) AS mean_days,
       CAST(max(days) FILTER (WHERE pos = greatest(ceil(n * 0.5), 1)) AS INTEGER) AS median_days
FROM s GROUP BY cohort"""

DEATH_REPORT_LISTING_SQL = f"""
WITH d AS (SELECT VAERS_ID, max({q.age()}) AS age,
                  list_sort(list_distinct(list(STATE))) AS states,
                  max({_whole('NUMDAYS')}) AS numdays
           FROM case_reports WHERE DIED = 'Y' GROUP BY VAERS_ID),
m AS (SELECT VAERS_ID, list_sort(list_distinct(list(VAX_MANU))) AS manufacturers
      FROM case_vaccines WHERE VAX_TYPE = 'COVID19' AND VAX_MANU IS NOT NULL GROUP BY VAERS_ID)
SELECT d.VAERS_ID, d.age, d.states, d.numdays,
       coalesce(m.manufacturers, CAST([] AS VARCHAR[])) AS manufacturers
FROM d LEFT JOIN m ON m.VAERS_ID = d.VAERS_ID"""
