"""Signal detection over report terms: disproportionality scores per cohort and term, and
term co-occurrence across reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortlens.functions.age import age_band, parse_age
from cohortlens.functions.cohort import cohort_of
from cohortlens.functions.dates import parse_mdy_date
from cohortlens.operators.mentions import SLOTS_5, is_kept_mention
from cohortlens.operators.shrinkage import fit_gamma, shrunken_ratios
from cohortlens.plans import sql_snippets as q
from cohortlens.plans.trends import normalized_lot
from cohortlens.session import cut_lineage
from cohortlens.sources.literal import literal_table
from cohortlens.sources.tables import CaseTables, SYMPTOMS, read_case_tables, read_table


def report_terms(symptoms: DataFrame, slots=SLOTS_5) -> DataFrame:
    """Distinct ``(VAERS_ID, symptom)``: the kept terms of each report over all its rows."""
    return (symptoms.select("VAERS_ID", F.explode(F.array(*slots)).alias("symptom"))
            .where(is_kept_mention("symptom")).distinct())


def disproportionality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Proportional reporting ratio and reporting odds ratio per cohort and term, each cohort
    compared with the other COVID-19 reports.

    Two per-report fact tables are built once and checkpointed: the cohorts of each COVID-19
    report in the universe, and its distinct kept terms. The 2x2 table is then four counts --
    reports of the cohort with the term, reports with the term, reports of the cohort, all
    reports -- so no report-by-term matrix is ever formed.
    """
    t = read_case_tables(spark, folder)
    covid = (t.vaccines.where(F.col("VAX_TYPE") == "COVID19")
             .select("VAERS_ID", cohort_of().alias("cohort")).distinct()
             .join(t.symptoms.select("VAERS_ID"), "VAERS_ID", "left_semi"))
    covid = cut_lineage(covid)
    universe = covid.select("VAERS_ID").distinct()
    members = covid.where(F.col("cohort").isNotNull())
    terms = cut_lineage(report_terms(t.symptoms).join(universe, "VAERS_ID", "left_semi"))
    a = members.join(terms, "VAERS_ID").groupBy("cohort", "symptom").agg(
        F.count(F.lit(1)).alias("a"))
    with_term = terms.groupBy("symptom").agg(F.count(F.lit(1)).alias("n_term"))
    cohort_size = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("n_cohort"))
    n_all = universe.agg(F.count(F.lit(1))).scalar()
    cells = (a.join(with_term, "symptom").join(cohort_size, "cohort")
             .select("cohort", "symptom", "a",
                     (F.col("n_cohort") - F.col("a")).alias("b"),
                     (F.col("n_term") - F.col("a")).alias("c"),
                     (n_all - F.col("n_cohort") - F.col("n_term") + F.col("a")).alias("d")))
    return _ratios(cells).select("cohort", "symptom", "a", "b", "c", "d", "prr", "ror")


def signal_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Every signal score with its continuity-corrected chi-square, and whether it deserves review:
    at least 3 reports, a proportional reporting ratio of at least 2 and a chi-square of at least 4.
    A term that no other report names passes the ratio test."""
    return screened(disproportionality_scores(spark, folder))


def screened(scores: DataFrame) -> DataFrame:
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    n = a + b + c + d
    gap = F.greatest(F.lit(0.0), F.abs(a * d - b * c) - n / 2)
    chi = F.try_divide(n * gap * gap, (a + b) * (c + d) * (a + c) * (b + d))
    # The ratio test without dividing, so that exactly 2 passes.
    whole = lambda x: F.col(x).cast("decimal(19,0)")
    double = whole("a") * (whole("c") + whole("d")) >= 2 * whole("c") * (whole("a") + whole("b"))
    return (scores.select("cohort", "symptom", "a", "b", "c", "d", "prr", chi.alias("chi_square"))
            .withColumn("signal", (F.col("a") >= 3) & double & F.coalesce(F.col("chi_square") >= 4, F.lit(False))))


def _ratios(cells: DataFrame) -> DataFrame:
    a_, b_, c_, d_ = (F.col(x).cast("double") for x in "abcd")
    prr = F.try_divide(F.try_divide(a_, a_ + b_), F.try_divide(c_, c_ + d_))
    ror = F.try_divide(a_ * d_, b_ * c_)
    return cells.withColumn("prr", prr).withColumn("ror", ror)


GROUP_SCHEMA = StructType([StructField("cohort", StringType()), StructField("age_band", StringType()),
                           StructField("size", LongType())])


def shrunken_signal_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How far each term is over-reported per cohort and age band, with small counts drawn towards
    what is usual over all of them (:mod:`cohortlens.operators.shrinkage`)."""
    counts = cut_lineage(group_term_counts(read_case_tables(spark, folder)))
    shape, rate = fit_gamma(counts.select(F.col("reports").alias("n"), F.col("expected").alias("e")))
    return shrunken_ratios(counts, "reports", "expected", shape, rate)


def group_term_counts(t: CaseTables) -> DataFrame:
    """``cohort, age_band, symptom, reports, expected`` for each cohort and age band with COVID-19
    reports and each term that such reports name, 0 reports included. A report counts in every pair of
    cohort and band that its rows give; ``expected`` is what its share of all reports would give."""
    ages = t.reports.select("VAERS_ID", age_band(parse_age("CAGE_YR")).alias("age_band")).distinct()
    members = cut_lineage(
        t.vaccines.where(F.col("VAX_TYPE") == "COVID19").select("VAERS_ID", cohort_of().alias("cohort")).distinct()
        .join(t.symptoms.select("VAERS_ID"), "VAERS_ID", "left_semi").join(ages, "VAERS_ID"))
    universe = members.select("VAERS_ID").distinct()
    groups = members.where("cohort IS NOT NULL AND age_band IS NOT NULL")
    terms = cut_lineage(report_terms(t.symptoms).join(universe, "VAERS_ID", "left_semi"))
    # At most one row for each pair of cohort and band.
    sizes = literal_table(t.reports.sparkSession, [tuple(r) for r in groups.groupBy("cohort", "age_band").count().collect()], GROUP_SCHEMA)
    listed = sizes.agg(F.collect_list(F.struct("*"))).scalar()
    with_term = terms.groupBy("symptom").agg(F.count(F.lit(1)).alias("n_term"))
    named = groups.join(terms, "VAERS_ID").groupBy("cohort", "age_band", "symptom").agg(F.count(F.lit(1)).alias("reports"))
    n_all = universe.agg(F.count(F.lit(1))).scalar()
    return (with_term.select("symptom", "n_term", F.inline(listed)).join(named, ["cohort", "age_band", "symptom"], "left")
            .select("cohort", "age_band", "symptom", F.coalesce("reports", F.lit(0)).alias("reports"),
                    (F.col("size") * F.col("n_term") / n_all).alias("expected")))


def lot_disproportionality(spark: SparkSession, folder: str, min_reports: int = 3) -> DataFrame:
    """``VAX_MANU, lot, symptom, a, b, c, d, prr, ror``: each COVID-19 lot against the other
    lots of the same manufacturer. Reports are those naming the lot (normalised as in
    ``lot_report_counts``) with a symptom row; ``a`` counts the lot's reports with the term,
    ``c`` the maker's other reports with it. Cells with fewer than ``min_reports`` reports
    (``a``) are left out, the usual minimum for a reporting-ratio signal."""
    t = read_case_tables(spark, folder)
    lots = cut_lineage(
        t.vaccines.where((F.col("VAX_TYPE") == "COVID19") & F.col("VAX_MANU").isNotNull())
        .select("VAX_MANU", normalized_lot().alias("lot"), "VAERS_ID")
        .where(F.col("lot").isNotNull()).distinct()
        .join(t.symptoms.select("VAERS_ID"), "VAERS_ID", "left_semi"))
    makers = lots.select("VAX_MANU", "VAERS_ID").distinct()
    terms = report_terms(t.symptoms)
    a = (lots.join(terms, "VAERS_ID").groupBy("VAX_MANU", "lot", "symptom")
         .agg(F.count(F.lit(1)).alias("a")).where(F.col("a") >= min_reports))
    n_lot = lots.groupBy("VAX_MANU", "lot").agg(F.count(F.lit(1)).alias("n_lot"))
    n_maker_term = (makers.join(terms, "VAERS_ID").groupBy("VAX_MANU", "symptom")
                    .agg(F.count(F.lit(1)).alias("n_maker_term")))
    n_maker = makers.groupBy("VAX_MANU").agg(F.count(F.lit(1)).alias("n_maker"))
    cells = (a.join(n_lot, ["VAX_MANU", "lot"]).join(n_maker_term, ["VAX_MANU", "symptom"])
             .join(n_maker, "VAX_MANU")
             .select("VAX_MANU", "lot", "symptom", "a",
                     (F.col("n_lot") - F.col("a")).alias("b"),
                     (F.col("n_maker_term") - F.col("a")).alias("c"),
                     (F.col("n_maker") - F.col("n_lot") - F.col("n_maker_term") + F.col("a"))
                     .alias("d")))
    return _ratios(cells)


def term_pairs(terms: DataFrame, terms_per_task: int = 256) -> DataFrame:
    """``VAERS_ID, term_a, term_b`` with ``term_a < term_b`` for every pair of a report's
    distinct terms.

    A report naming ``m`` terms has ``m^2/2`` pairs. So that one report with very many terms
    does not form them all in one task, its left-hand terms are split into
    ``ceil(m / terms_per_task)`` salt groups and its right-hand terms are copied once per
    group; the join on (report, salt) then spreads its pairs over that many tasks. Reports
    with up to ``terms_per_task`` terms get one group and are not copied.
    """
    salts = (terms.groupBy("VAERS_ID").agg(F.count(F.lit(1)).alias("m"))
             .select("VAERS_ID", F.greatest(F.ceil(F.col("m") / F.lit(terms_per_task)),
                                            F.lit(1)).cast("int").alias("n_salt")))
    salted = terms.join(salts, "VAERS_ID")
    left = salted.select("VAERS_ID", F.col("symptom").alias("term_a"),
                         F.pmod(F.xxhash64("symptom"), F.col("n_salt")).cast("int").alias("salt"))
    right = salted.select("VAERS_ID", F.col("symptom").alias("term_b"),
                          F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)).alias("salt"))
    return (left.join(right, ["VAERS_ID", "salt"]).where(F.col("term_a") < F.col("term_b"))
            .select("VAERS_ID", "term_a", "term_b"))


def signal_trend_by_quarter(spark: SparkSession, folder: str, min_reports: int = 3) -> DataFrame:
    """``quarter, cohort, symptom, a, b, c, d, prr, ror``: the cohort-against-other-COVID-19
    scores of :func:`disproportionality_scores`, computed within each received quarter.

    A report belongs to the quarter of its earliest readable ``RECVDATE``; reports without
    one are left out. Cells with fewer than ``min_reports`` reports (``a``) are left out.
    """
    t = read_case_tables(spark, folder)
    first = (t.reports.select("VAERS_ID", parse_mdy_date("RECVDATE").alias("received"))
             .where(F.col("received").isNotNull())
             .groupBy("VAERS_ID").agg(F.trunc(F.min("received"), "quarter").alias("quarter")))
    covid = cut_lineage(
        t.vaccines.where(F.col("VAX_TYPE") == "COVID19")
        .select("VAERS_ID", cohort_of().alias("cohort")).distinct()
        .join(t.symptoms.select("VAERS_ID"), "VAERS_ID", "left_semi")
        .join(first, "VAERS_ID"))
    universe = covid.select("VAERS_ID", "quarter").distinct()
    members = covid.where(F.col("cohort").isNotNull())
    terms = cut_lineage(report_terms(t.symptoms).join(universe, "VAERS_ID"))
    a = (members.join(terms, ["VAERS_ID", "quarter"]).groupBy("quarter", "cohort", "symptom")
         .agg(F.count(F.lit(1)).alias("a")).where(F.col("a") >= min_reports))
    n_term = terms.groupBy("quarter", "symptom").agg(F.count(F.lit(1)).alias("n_term"))
    n_cohort = members.groupBy("quarter", "cohort").agg(F.count(F.lit(1)).alias("n_cohort"))
    n_all = universe.groupBy("quarter").agg(F.count(F.lit(1)).alias("n_all"))
    cells = (a.join(n_term, ["quarter", "symptom"]).join(n_cohort, ["quarter", "cohort"])
             .join(n_all, "quarter")
             .select("quarter", "cohort", "symptom", "a",
                     (F.col("n_cohort") - F.col("a")).alias("b"),
                     (F.col("n_term") - F.col("a")).alias("c"),
                     (F.col("n_all") - F.col("n_cohort") - F.col("n_term") + F.col("a")).alias("d")))
    return _ratios(cells)


def symptom_cooccurrence_pairs(spark: SparkSession, folder: str, min_reports: int = 2,
                               terms_per_task: int = 256) -> DataFrame:
    """Unordered pairs of different terms named together on at least ``min_reports`` reports.

    A pair can only reach the threshold if each of its terms does, so terms on fewer reports
    are dropped before pairing; pairs are then formed within each report (a report's own
    term list, de-duplicated, salted when it is long) and counted with partial aggregation.
    """
    terms = report_terms(read_table(spark, folder, SYMPTOMS))
    frequent = (terms.groupBy("symptom").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_reports).select("symptom"))
    kept = terms.join(frequent, "symptom", "left_semi")
    pairs = term_pairs(kept, terms_per_task)
    return (pairs.groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("reports"))
            .where(F.col("reports") >= min_reports))


# --- plain-SQL statements ----------------------------------------------------------------

_TERMS = f"""terms AS (
    SELECT DISTINCT VAERS_ID, symptom FROM (
        SELECT VAERS_ID, SYMPTOM1 AS symptom FROM case_symptoms
        UNION ALL SELECT VAERS_ID, SYMPTOM2 FROM case_symptoms
        UNION ALL SELECT VAERS_ID, SYMPTOM3 FROM case_symptoms
        UNION ALL SELECT VAERS_ID, SYMPTOM4 FROM case_symptoms
        UNION ALL SELECT VAERS_ID, SYMPTOM5 FROM case_symptoms)
    WHERE {q.kept('symptom')})"""

DISPROPORTIONALITY_SCORES_SQL = f"""
WITH {_TERMS},
universe AS (SELECT DISTINCT VAERS_ID FROM case_vaccines WHERE VAX_TYPE = 'COVID19'
             AND VAERS_ID IN (SELECT VAERS_ID FROM case_symptoms)),
members AS (SELECT DISTINCT VAERS_ID, {q.cohort()} AS cohort FROM case_vaccines
            WHERE VAX_TYPE = 'COVID19' AND {q.cohort()} IS NOT NULL
              AND VAERS_ID IN (SELECT VAERS_ID FROM universe)),
ut AS (SELECT * FROM terms WHERE VAERS_ID IN (SELECT VAERS_ID FROM universe)),
cells AS (
    SELECT m.cohort, t.symptom,
           count(*) AS a,
           any_value((SELECT count(*) FROM members m2 WHERE m2.cohort = m.cohort)) - count(*) AS b,
           any_value((SELECT count(*) FROM ut t2 WHERE t2.symptom = t.symptom)) - count(*) AS c
    FROM members m JOIN ut t ON t.VAERS_ID = m.VAERS_ID GROUP BY m.cohort, t.symptom),
full_cells AS (SELECT *, (SELECT count(*) FROM universe) - a - b - c AS d FROM cells)
SELECT cohort, symptom, CAST(a AS BIGINT) AS a, CAST(b AS BIGINT) AS b, CAST(c AS BIGINT) AS c,
       CAST(d AS BIGINT) AS d,
       CASE WHEN c = 0 OR c + d = 0 THEN NULL ELSE (a / (a + b)) / (c / (c + d)) END AS prr,
       CASE WHEN b * c = 0 THEN NULL ELSE (a * d) / (b * c) END AS ror
FROM full_cells"""

# The counts that the shrunken scores start from.
GROUP_TERM_COUNTS = f"""
WITH {_TERMS},
ages AS (SELECT DISTINCT VAERS_ID, {q.band(q.age())} AS age_band FROM case_reports),
members AS (SELECT DISTINCT VAERS_ID, {q.cohort()} AS cohort, age_band FROM case_vaccines JOIN ages USING (VAERS_ID)
            WHERE VAX_TYPE = 'COVID19' AND VAERS_ID IN (SELECT VAERS_ID FROM case_symptoms)),
ut AS (SELECT * FROM terms WHERE VAERS_ID IN (SELECT VAERS_ID FROM members)),
sizes AS (SELECT cohort, age_band, count(*) AS size FROM members WHERE cohort IS NOT NULL AND age_band IS NOT NULL GROUP BY ALL),
with_term AS (SELECT symptom, count(*) AS n_term FROM ut GROUP BY ALL),
named AS (SELECT cohort, age_band, symptom, count(*) AS reports FROM members JOIN ut USING (VAERS_ID) GROUP BY ALL)
SELECT s.cohort, s.age_band, t.symptom, CAST(coalesce(n.reports, 0) AS BIGINT) AS reports,
       size * n_term / (SELECT count(DISTINCT VAERS_ID) FROM members) AS expected
FROM sizes s CROSS JOIN with_term t
LEFT JOIN named n ON n.cohort = s.cohort AND n.age_band = s.age_band AND n.symptom = t.symptom"""

SYMPTOM_COOCCURRENCE_PAIRS_SQL = f"""
WITH {_TERMS}
SELECT x.symptom AS term_a, y.symptom AS term_b, CAST(count(*) AS BIGINT) AS reports
FROM terms x JOIN terms y ON x.VAERS_ID = y.VAERS_ID AND x.symptom < y.symptom
GROUP BY x.symptom, y.symptom HAVING count(*) >= 2"""

LOT_DISPROPORTIONALITY_SQL = f"""
WITH {_TERMS},
lots AS (SELECT DISTINCT VAX_MANU, upper(replace(VAX_LOT, ' ', '')) AS lot, VAERS_ID
         FROM case_vaccines
         WHERE VAX_TYPE = 'COVID19' AND VAX_MANU IS NOT NULL AND NOT {q.missing('VAX_LOT')}
           AND upper(replace(VAX_LOT, ' ', '')) NOT IN ('', 'UNKNOWN')
           AND VAERS_ID IN (SELECT VAERS_ID FROM case_symptoms)),
makers AS (SELECT DISTINCT VAX_MANU, VAERS_ID FROM lots),
a AS (SELECT l.VAX_MANU, l.lot, t.symptom, count(*) AS a FROM lots l JOIN terms t ON t.VAERS_ID = l.VAERS_ID
      GROUP BY l.VAX_MANU, l.lot, t.symptom HAVING count(*) >= 3),
n_lot AS (SELECT VAX_MANU, lot, count(*) AS n FROM lots GROUP BY VAX_MANU, lot),
n_mt AS (SELECT m.VAX_MANU, t.symptom, count(*) AS n FROM makers m JOIN terms t ON t.VAERS_ID = m.VAERS_ID
         GROUP BY m.VAX_MANU, t.symptom),
n_m AS (SELECT VAX_MANU, count(*) AS n FROM makers GROUP BY VAX_MANU),
cells AS (
    SELECT a.VAX_MANU, a.lot, a.symptom, a.a, n_lot.n - a.a AS b, n_mt.n - a.a AS c,
           n_m.n - n_lot.n - n_mt.n + a.a AS d
    FROM a JOIN n_lot USING (VAX_MANU, lot) JOIN n_mt USING (VAX_MANU, symptom) JOIN n_m USING (VAX_MANU))
SELECT VAX_MANU, lot, symptom, CAST(a AS BIGINT) AS a, CAST(b AS BIGINT) AS b, CAST(c AS BIGINT) AS c,
       CAST(d AS BIGINT) AS d,
       CASE WHEN c = 0 OR c + d = 0 THEN NULL ELSE (a / (a + b)) / (c / (c + d)) END AS prr,
       CASE WHEN b * c = 0 THEN NULL ELSE (a * d) / (b * c) END AS ror
FROM cells"""

SIGNAL_TREND_BY_QUARTER_SQL = f"""
WITH {_TERMS},
first AS (SELECT VAERS_ID, CAST(date_trunc('quarter', min({q.mdy_date('RECVDATE')})) AS DATE) AS quarter
          FROM case_reports WHERE {q.mdy_date('RECVDATE')} IS NOT NULL GROUP BY VAERS_ID),
covid AS (SELECT DISTINCT v.VAERS_ID, {q.cohort('v.VAX_MANU')} AS cohort, f.quarter
          FROM case_vaccines v JOIN first f ON f.VAERS_ID = v.VAERS_ID
          WHERE v.VAX_TYPE = 'COVID19' AND v.VAERS_ID IN (SELECT VAERS_ID FROM case_symptoms)),
universe AS (SELECT DISTINCT VAERS_ID, quarter FROM covid),
members AS (SELECT * FROM covid WHERE cohort IS NOT NULL),
ut AS (SELECT t.VAERS_ID, t.symptom, u.quarter FROM terms t JOIN universe u ON u.VAERS_ID = t.VAERS_ID),
a AS (SELECT m.quarter, m.cohort, t.symptom, count(*) AS a
      FROM members m JOIN ut t ON t.VAERS_ID = m.VAERS_ID AND t.quarter = m.quarter
      GROUP BY m.quarter, m.cohort, t.symptom HAVING count(*) >= 3),
n_term AS (SELECT quarter, symptom, count(*) AS n FROM ut GROUP BY quarter, symptom),
n_cohort AS (SELECT quarter, cohort, count(*) AS n FROM members GROUP BY quarter, cohort),
n_all AS (SELECT quarter, count(*) AS n FROM universe GROUP BY quarter),
cells AS (
    SELECT a.quarter, a.cohort, a.symptom, a.a, n_cohort.n - a.a AS b, n_term.n - a.a AS c,
           n_all.n - n_cohort.n - n_term.n + a.a AS d
    FROM a JOIN n_term USING (quarter, symptom) JOIN n_cohort USING (quarter, cohort)
    JOIN n_all USING (quarter))
SELECT quarter, cohort, symptom, CAST(a AS BIGINT) AS a, CAST(b AS BIGINT) AS b, CAST(c AS BIGINT) AS c,
       CAST(d AS BIGINT) AS d,
       CASE WHEN c = 0 OR c + d = 0 THEN NULL ELSE (a / (a + b)) / (c / (c + d)) END AS prr,
       CASE WHEN b * c = 0 THEN NULL ELSE (a * d) / (b * c) END AS ror
FROM cells"""

SIGNAL_THRESHOLDS_SQL = f"""
WITH s AS (SELECT *, CAST(a + b + c + d AS DOUBLE) AS n FROM ({DISPROPORTIONALITY_SCORES_SQL})),
x AS (SELECT *, n * pow(greatest(0, abs(CAST(a AS DOUBLE) * d - CAST(b AS DOUBLE) * c) - n / 2), 2)
             / nullif(CAST(a + b AS DOUBLE) * (c + d) * (a + c) * (b + d), 0) AS chi_square FROM s)
SELECT cohort, symptom, a, b, c, d, prr, chi_square,
       a >= 3 AND a * (c + d) >= 2 * c * (a + b) AND coalesce(chi_square >= 4, false) AS signal
FROM x"""
