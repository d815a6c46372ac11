"""Watching reports over time: late arrivals, clusters of onsets, and deaths beyond chance."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from cohortlens.functions.cohort import COHORT_NAMES, cohort_of
from cohortlens.functions.dates import parse_mdy_date
from cohortlens.functions.flags import flag_set
from cohortlens.operators.scan import Calendar, best_window, chance_of, log_ratio
from cohortlens.plans import sql_snippets as q
from cohortlens.plans.signals import _TERMS, report_terms
from cohortlens.plans.trends import week_start
from cohortlens.session import cut_lineage
from cohortlens.sources.literal import literal_table
from cohortlens.sources.tables import REPORTS, SYMPTOMS, VACCINES, read_table

# --- reports that are still to come -----------------------------------------------------------

LONGEST_DELAY = 180
ARRIVED_SCHEMA = StructType([StructField("lag", IntegerType()), StructField("arrived", DoubleType())])


def delay_corrected_reports(spark: SparkSession, folder: str, cutoff: date = date(2021, 9, 30)) -> DataFrame:
    """``week, known, estimated, eventual``: for each onset week the reports received up to ``cutoff``,
    how many the week should end up with, and how many came.

    A delay can only have been seen by ``cutoff`` if the onset lies far enough back. So the share of
    reports that arrive within d days is a product over the longer delays k, of the share that took
    less than k among those that could have taken k: both counts are sums over the table of delays."""
    first = (read_table(spark, folder, REPORTS).groupBy("VAERS_ID")
             .agg(F.min(parse_mdy_date("ONSET_DATE")).alias("onset"), F.min(parse_mdy_date("RECVDATE")).alias("received")))
    lag = F.datediff(F.lit(cutoff), "onset")
    kept = (first.withColumn("delay", F.datediff("received", "onset")).where(F.col("delay").between(0, LONGEST_DELAY) & (F.col("onset") <= F.lit(cutoff)))
            .select("onset", (F.col("received") <= F.lit(cutoff)).alias("known"), "delay", F.least(lag, F.lit(LONGEST_DELAY)).alias("lag")))
    # A row for each onset day and delay, however many reports there are.
    days = cut_lineage(kept.groupBy("onset", "known", "delay", "lag").agg(F.count(F.lit(1)).alias("n")))
    arrived = literal_table(spark, _arrived(days.where("known")), ARRIVED_SCHEMA)
    estimate = F.when(F.col("known"), F.col("n") / F.nullif("arrived", F.lit(0.0)))
    unknown = F.max(F.col("known") & (F.col("arrived") == 0))
    return (days.join(arrived, "lag").groupBy(week_start(F.col("onset")).alias("week"))
            .agg(F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).alias("known"),
                 F.when(~unknown, F.coalesce(F.sum(estimate), F.lit(0.0))).alias("estimated"), F.sum("n").alias("eventual")))


def _arrived(known: DataFrame) -> list[tuple[int, float]]:
    """For each number of days since the onset, the share of reports that have arrived by then."""
    counts = lambda c: dict(known.groupBy(c).agg(F.sum("n")).collect())      # up to 181 rows
    by_delay, by_lag = ([found.get(d, 0) for d in range(LONGEST_DELAY + 1)] for found in (counts("delay"), counts("lag")))
    shares, share = [(LONGEST_DELAY, 1.0)], 1.0
    for k in range(LONGEST_DELAY, 0, -1):
        able = sum(by_delay[:k + 1]) - sum(by_lag[:k])        # delay up to k, onset at least k days back
        share *= 1 - by_delay[k] / able if able else 1.0
        shares.append((k - 1, share))
    return shares


_LAG = f"least(CAST(DATE '2021-09-30' - onset AS INTEGER), {LONGEST_DELAY})"
DELAY_CORRECTED_REPORTS_SQL = f"""
WITH f AS (SELECT VAERS_ID, min({q.mdy_date('ONSET_DATE')}) AS onset, min({q.mdy_date('RECVDATE')}) AS received FROM case_reports GROUP BY VAERS_ID),
k AS (SELECT *, CAST(received - onset AS INTEGER) AS delay, received <= DATE '2021-09-30' AS known FROM f
      WHERE received - onset BETWEEN 0 AND {LONGEST_DELAY} AND onset <= DATE '2021-09-30'),
factors AS (SELECT i, count(*) FILTER (WHERE delay = i) AS x, count(*) FILTER (WHERE delay <= i AND DATE '2021-09-30' - onset >= i) AS y
            FROM range(1, {LONGEST_DELAY + 1}) t(i) CROSS JOIN (SELECT * FROM k WHERE known) GROUP BY i),
shares AS (SELECT d, coalesce(product(CASE WHEN y = 0 THEN 1 ELSE 1 - x / y END), 1) AS share
           FROM range(0, {LONGEST_DELAY + 1}) s(d) LEFT JOIN factors ON i > d GROUP BY d)
SELECT CAST(date_trunc('week', onset) AS DATE) AS week, CAST(count(*) FILTER (WHERE known) AS BIGINT) AS known,
       CASE WHEN NOT bool_or(known AND share = 0) THEN coalesce(sum(1 / nullif(share, 0)) FILTER (WHERE known), 0) END AS estimated,
       CAST(count(*) AS BIGINT) AS eventual
FROM k JOIN shares ON d = {_LAG} GROUP BY 1"""


# --- clusters of onsets -------------------------------------------------------------------------

def onset_cluster_scan(spark: SparkSession, folder: str, longest: int = 28) -> DataFrame:
    """``symptom, first_day, last_day, reports, expected, llr, p_value``: for each term the days, at most
    ``longest`` in a row, on which its onsets stand out most against those of all reports
    (:mod:`cohortlens.operators.scan`). ``p_value`` is drawn at random, with a fixed seed."""
    onset = parse_mdy_date("ONSET_DATE")
    onsets = cut_lineage(read_table(spark, folder, REPORTS).groupBy("VAERS_ID").agg(F.unix_date(F.min(onset)).alias("day")).where("day IS NOT NULL"))
    all_days = onsets.groupBy("day").agg(F.count(F.lit(1)).alias("n")).orderBy("day").toPandas()      # a row for each day
    calendar = Calendar(all_days["day"].to_numpy(np.int64), all_days["n"].to_numpy(np.int64))
    events = (report_terms(read_table(spark, folder, SYMPTOMS)).join(onsets, "VAERS_ID").groupBy("symptom", "day").agg(F.count(F.lit(1)).alias("n")))

    def scan(term: pd.DataFrame) -> pd.DataFrame:
        term = term.sort_values("day")
        best = best_window(term["day"].to_numpy(np.int64), term["n"].to_numpy(np.int64), calendar, longest)
        rows = [] if best is None else [(term["symptom"].iloc[0], *best, chance_of(best[0], int(term["n"].sum()), calendar, longest))]
        return pd.DataFrame(rows, columns=["symptom", "llr", "first", "last", "reports", "expected", "p_value"])

    # Terms are few rows but much work: each core gets its own.
    spread = events.repartition(4 * spark.sparkContext.defaultParallelism, "symptom")
    found = spread.groupBy("symptom").applyInPandas(scan, "symptom string, llr double, first int, last int, reports long, expected double, p_value double")
    day = lambda c: F.date_from_unix_date(c)
    return found.select("symptom", day("first").alias("first_day"), day("last").alias("last_day"), "reports", "expected", "llr", "p_value")


# The same windows, found by looking at every one; the chances are drawn at random and have no statement.
ONSET_CLUSTERS = f"""
WITH {_TERMS},
o AS (SELECT VAERS_ID, min({q.mdy_date('ONSET_DATE')}) AS day FROM case_reports GROUP BY VAERS_ID HAVING day IS NOT NULL),
e AS (SELECT symptom, day FROM terms JOIN o USING (VAERS_ID)),
t AS (SELECT symptom, count(*) AS total FROM e GROUP BY ALL),
w AS (SELECT DISTINCT day AS first_day, CAST(day + CAST(k AS INTEGER) AS DATE) AS last_day FROM o CROSS JOIN range(0, 28) r(k)),
n AS (SELECT first_day, last_day, count(*) AS n FROM w JOIN o ON day BETWEEN first_day AND last_day GROUP BY ALL),
c AS (SELECT symptom, first_day, last_day, count(*) AS c FROM w JOIN e ON day BETWEEN first_day AND last_day GROUP BY ALL),
x AS (SELECT *, total * n / (SELECT count(*) FROM o) AS e FROM c JOIN n USING (first_day, last_day) JOIN t USING (symptom)),
y AS (SELECT *, c * ln(c / e) + CASE WHEN total > c THEN (total - c) * ln((total - c) / (total - e)) ELSE 0 END AS llr FROM x WHERE c > e)
SELECT symptom, first_day, last_day, CAST(c AS BIGINT) AS reports, e AS expected, llr FROM y
QUALIFY row_number() OVER (PARTITION BY symptom ORDER BY round(llr, 9) DESC, last_day - first_day, first_day) = 1"""


# --- deaths week by week --------------------------------------------------------------------------

DRAWS = 40_000


def weekly_death_monitoring(spark: SparkSession, folder: str, false_alarms: float = 0.05) -> DataFrame:
    """``cohort, week, deaths, expected, llr, critical, alarm``: deaths of COVID-19 reports per cohort up
    to each week against its share of the reports. ``critical`` is what ``llr`` exceeds in some week with
    the chance ``false_alarms`` if deaths fall on the cohorts as reports do; it is drawn at random."""
    vaccines = read_table(spark, folder, VACCINES).where(F.col("VAX_TYPE") == "COVID19").select("VAERS_ID", cohort_of().alias("cohort"))
    reports = (read_table(spark, folder, REPORTS).groupBy("VAERS_ID")
               .agg(week_start(F.min(parse_mdy_date("RECVDATE"))).alias("week"), F.max(flag_set("DIED")).alias("died"))
               .where("week IS NOT NULL").join(vaccines, "VAERS_ID", "left_semi"))
    reports = cut_lineage(reports)
    count = (F.count(F.lit(1)), F.count_if("died"))
    weeks = reports.groupBy("week").agg(count[0].alias("all_reports"), count[1].alias("all_deaths"))
    own = (reports.join(vaccines.where("cohort IS NOT NULL").distinct(), "VAERS_ID").groupBy("cohort", "week")
           .agg(count[0].alias("own_reports"), count[1].alias("own_deaths")))
    cohorts = F.explode(F.array(*map(F.lit, COHORT_NAMES))).alias("cohort")
    rows = weeks.select("*", cohorts).join(own, ["cohort", "week"], "left").fillna(0, ["own_reports", "own_deaths"])

    def watch(cohort: pd.DataFrame) -> pd.DataFrame:
        cohort = cohort.sort_values("week").reset_index(drop=True)          # a row for each week
        deaths, share = cohort["all_deaths"].to_numpy(), (cohort["own_reports"] / cohort["all_reports"]).to_numpy()
        total, expected = deaths.cumsum(), (deaths * share).cumsum()
        drawn = np.random.default_rng(1).binomial(deaths, share, (DRAWS, len(deaths))).cumsum(axis=1)
        highest = np.sort(log_ratio(drawn, expected, total).max(axis=1))
        own_deaths = cohort["own_deaths"].cumsum()
        ratio = log_ratio(own_deaths, expected, total)
        critical = highest[int(np.ceil((1 - false_alarms) * DRAWS)) - 1]
        return pd.DataFrame({"cohort": cohort["cohort"], "week": cohort["week"], "deaths": own_deaths, "expected": expected, "llr": ratio,
                             "critical": critical, "alarm": np.maximum.accumulate(ratio) > critical})

    return rows.groupBy("cohort").applyInPandas(watch, "cohort string, week date, deaths long, expected double, llr double, critical double, alarm boolean")


# The counts behind the alarms; the critical values are drawn at random and have no statement.
DEATHS_BY_WEEK = f"""
WITH v AS (SELECT DISTINCT VAERS_ID, {q.cohort()} AS cohort FROM case_vaccines WHERE VAX_TYPE = 'COVID19'),
r AS (SELECT VAERS_ID, CAST(date_trunc('week', min({q.mdy_date('RECVDATE')})) AS DATE) AS week, coalesce(bool_or(DIED = 'Y'), false) AS died
      FROM case_reports WHERE VAERS_ID IN (SELECT VAERS_ID FROM v) GROUP BY VAERS_ID HAVING week IS NOT NULL),
every AS (SELECT week, count(*) AS n, count(*) FILTER (WHERE died) AS d FROM r GROUP BY week),
own AS (SELECT cohort, week, count(*) AS n, count(*) FILTER (WHERE died) AS d FROM r JOIN v USING (VAERS_ID) WHERE cohort IS NOT NULL GROUP BY ALL),
joined AS (SELECT c.cohort, w.week, coalesce(o.n, 0) AS n, coalesce(o.d, 0) AS d, w.n AS all_n, w.d AS all_d
           FROM every w CROSS JOIN (VALUES ('moderna'), ('janssen'), ('pfizer')) c(cohort) LEFT JOIN own o ON o.cohort = c.cohort AND o.week = w.week)
SELECT cohort, week, CAST(sum(d) OVER w AS BIGINT) AS deaths, sum(all_d * n / all_n) OVER w AS expected
FROM joined WINDOW w AS (PARTITION BY cohort ORDER BY week)"""
