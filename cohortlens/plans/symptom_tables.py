"""Symptom frequency tables per manufacturer cohort: the dashboard's core answer to
"which adverse events are reported most for this vaccine and this age group?".

All of them derive from the mention cube (:func:`cohortlens.operators.mentions.mention_cube`),
which counts joined-row mentions without materialising the join fan-out.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortlens.functions.age import parse_age
from cohortlens.functions.cohort import cohort_filter, cohort_of
from cohortlens.functions.missing import is_missing
from cohortlens.operators import joins, reshape
from cohortlens.operators.frequency import (frequency_over_all_slots, frequency_over_kept,
                                            rank_within, top_k_within)
from cohortlens.operators.mentions import (EXCLUDED_TERMS, SLOTS_4, SLOTS_5, is_kept_mention,
                                           mention_cube)
from cohortlens.plans.storage import output_root
from cohortlens.sources.published import publish, read_published
from cohortlens.sources.tables import CaseTables, read_case_tables
from cohortlens.plans import sql_snippets as q

# Dashboard cut-offs: 30 terms per chart, 10 for the children's charts.
TOP_K = 30
TOP_K_CHILDREN = 10


def _cube(spark: SparkSession, folder: str, **kw) -> DataFrame:
    t = read_case_tables(spark, folder)
    return mention_cube(t.vaccines, t.symptoms, t.reports, **kw)


# --- joined rows -------------------------------------------------------------------------

def report_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every (vaccine row, symptom row, report row) combination of the same report."""
    t = read_case_tables(spark, folder)
    return joins.report_join(t.vaccines, t.symptoms, t.reports)


def vaccine_type_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Joined COVID-19 rows with a known age: the base of the death and age-group counts."""
    t = read_case_tables(spark, folder)
    return joins.vaccine_type_cohort(t.vaccines, t.symptoms, t.reports)


def manufacturer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows with a known age, labelled moderna, janssen or pfizer."""
    t = read_case_tables(spark, folder)
    return joins.manufacturer_cohorts(t.vaccines, t.symptoms, t.reports)


def unpivot_symptoms(spark: SparkSession, folder: str) -> DataFrame:
    """Four rows per cohort row, one per symptom slot, empty slots kept."""
    return reshape.unpivot_symptoms(manufacturer_cohorts(spark, folder))


# --- the cube and the tables that follow from it -----------------------------------------

CUBE = "cohort_mention_cube"
CUBE_SCHEMA = StructType([StructField("cohort", StringType()), StructField("age_band", StringType()),
                          StructField("symptom", StringType()), StructField("mentions", LongType())])


def persisted_cube(tables: CaseTables, root: str) -> DataFrame:
    """Compute the mention cube once, write it under ``root`` and return the written table,
    which cuts the lineage back to the raw scans for everything derived from it."""
    cube = mention_cube(tables.vaccines, tables.symptoms, tables.reports)
    publish(cube, root, CUBE, fmt="parquet")
    return read_published(tables.reports.sparkSession, root, CUBE, CUBE_SCHEMA, fmt="parquet")


def cohort_mention_cube(spark: SparkSession, folder: str) -> DataFrame:
    """``cohort, age_band, symptom, mentions`` with NULL bands, NULL symptoms and excluded
    terms kept: the small table every symptom table is computed from. It is written to the
    results folder, so the published tables can reuse it."""
    return persisted_cube(read_case_tables(spark, folder), output_root(spark, folder))


def symptom_frequency_from_cube(cube: DataFrame) -> DataFrame:
    return frequency_over_all_slots(cube)


def symptom_frequency_by_age_from_cube(cube: DataFrame) -> DataFrame:
    return frequency_over_kept(cube, "age_band")


def symptom_tables_from_cube(cube: DataFrame) -> DataFrame:
    """All-ages rows (``age_band = 'all'``) and per-band rows in one table.

    Both levels come from one pass over the cube (grouping sets), and the kept-term filter is
    applied after the shares are computed, so the cube -- and the raw scans under it -- appear
    once in the plan.
    """
    levels = cube.groupingSets(
        [["cohort", "symptom"], ["cohort", "age_band", "symptom"]], "cohort", "age_band", "symptom",
    ).agg(F.sum("mentions").alias("symptom_count"), F.grouping_id().alias("level"))
    all_ages = F.col("level") != 0
    kept = is_kept_mention("symptom")
    counted = all_ages | (kept & F.col("age_band").isNotNull())
    total = F.sum(F.when(counted, F.col("symptom_count"))).over(
        Window.partitionBy("cohort", "level", "age_band"))
    return (levels.withColumn("total", total)
            .where(kept & (all_ages | F.col("age_band").isNotNull()))
            .select("cohort",
                    F.when(all_ages, F.lit("all")).otherwise(F.col("age_band")).alias("age_band"),
                    "symptom", "symptom_count",
                    (F.col("symptom_count") / F.col("total")).alias("freq")))


def top_symptoms_from_cube(cube: DataFrame) -> DataFrame:
    k_for = F.when(F.col("age_band") == "children", F.lit(TOP_K_CHILDREN)).otherwise(TOP_K)
    top = top_k_within(symptom_tables_from_cube(cube), ["cohort", "age_band"], TOP_K, k_for)
    return top.select("cohort", "age_band", "symptom", "symptom_count", "freq",
                      F.col("rank").cast("int").alias("rank"))


def slot_totals_from_cube(cube: DataFrame) -> DataFrame:
    """One pass over the cube: every slot per cohort, kept mentions per cohort and band."""
    kept = is_kept_mention("symptom") & F.col("age_band").isNotNull()
    levels = cube.groupingSets([["cohort"], ["cohort", "age_band"]], "cohort", "age_band").agg(
        F.sum("mentions").alias("slots"),
        F.sum(F.when(kept, F.col("mentions"))).alias("kept"),
        F.grouping_id().alias("level"))
    all_ages = F.col("level") != 0
    return (levels.where(all_ages | (F.col("age_band").isNotNull() & (F.col("kept") > 0)))
            .select("cohort",
                    F.when(all_ages, F.lit("all")).otherwise(F.col("age_band")).alias("age_band"),
                    F.when(all_ages, F.col("slots")).otherwise(F.col("kept")).alias("total")))


def symptom_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort over all ages: kept mentions and their share of all symptom slots."""
    return symptom_frequency_from_cube(_cube(spark, folder))


def symptom_frequency_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort and age band: kept mentions and their share of the band's kept mentions."""
    return symptom_frequency_by_age_from_cube(_cube(spark, folder))


def slot_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The denominators behind both frequency tables."""
    return slot_totals_from_cube(_cube(spark, folder))


def top_symptoms(spark: SparkSession, folder: str) -> DataFrame:
    """Top 30 terms per cohort and age group (10 for children), ranked by count."""
    return top_symptoms_from_cube(_cube(spark, folder))


def sort_by_count(spark: SparkSession, folder: str, cohort: str = "moderna") -> DataFrame:
    """One cohort's all-ages table in dashboard order, numbered from 1."""
    freq = symptom_frequency(spark, folder).where(F.col("cohort") == cohort)
    ranked = rank_within(freq, ["cohort"], name="position")
    return (ranked.select(F.col("position").cast("int").alias("position"), "symptom",
                          "symptom_count", "freq")
            .orderBy("position"))


def excluded_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions each cohort's tables leave out: ``missing`` slots and each excluded term."""
    cube = _cube(spark, folder)
    reason = (F.when(is_missing("symptom"), F.lit("missing"))
              .when(F.col("symptom").isin(*EXCLUDED_TERMS), F.col("symptom")))
    return (cube.select("cohort", reason.alias("reason"), "mentions")
            .where(F.col("reason").isNotNull())
            .groupBy("cohort", "reason").agg(F.sum("mentions").alias("mentions")))


# --- variants ----------------------------------------------------------------------------

def symptom_frequency_covid_only(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`symptom_frequency`, counting only COVID-19 vaccine rows."""
    cube = _cube(spark, folder, vaccine_where=F.col("VAX_TYPE") == "COVID19")
    return frequency_over_all_slots(cube)


def symptom_frequency_all_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort over all five symptom slots; shares of the cohort's kept mentions."""
    cube = _cube(spark, folder, key=F.lit(None).cast("string"), key_name="all_ages",
                 slots=SLOTS_5)
    return frequency_over_kept(cube, "all_ages", drop_null_key=False).drop("all_ages")


def symptom_frequency_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort and stored ``SEX`` (NULL its own group); shares of that group's kept
    mentions."""
    cube = _cube(spark, folder, key=F.col("SEX"), key_name="sex")
    return frequency_over_kept(cube, "sex", drop_null_key=False)


def symptom_frequency_by_dose(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort and stored dose number (``VAX_DOSE_SERIES`` of the vaccine row, NULL its own
    group): kept mentions and their share of that cohort-dose's kept mentions. Shows whether
    later doses shift the reported terms."""
    cube = _cube(spark, folder, key=F.lit(None).cast("string"), key_name="all_ages",
                 vaccine_key=F.col("VAX_DOSE_SERIES"), vaccine_key_name="dose")
    return (frequency_over_kept(cube.drop("all_ages"), "dose", drop_null_key=False)
            .select("cohort", "dose", "symptom", "symptom_count", "freq"))


def normalized_state(c="STATE"):
    """``STATE`` trimmed and upper-cased; NULL when missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~is_missing(c), F.upper(F.trim(c)))


def top_symptoms_by_state(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top terms per state over the three cohorts pooled."""
    cube = _cube(spark, folder, key=normalized_state(), key_name="state")
    counts = (cube.where(is_kept_mention("symptom"))
              .groupBy("state", "symptom").agg(F.sum("mentions").alias("symptom_count")))
    top = top_k_within(counts, ["state"], k)
    return top.select("state", F.col("rank").cast("int").alias("rank"), "symptom",
                      "symptom_count")


def symptom_frequency_distinct_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort: distinct reports naming each kept term, as a share of the cohort's
    distinct reports. Repeated rows and the join fan-out change nothing.

    Each table is read once: the report's distinct terms carry a NULL term for reports whose
    symptom rows hold no kept term, so one join gives both the per-term report counts and
    the cohort sizes.
    """
    t = read_case_tables(spark, folder)
    with_age = t.reports.where(parse_age("CAGE_YR").isNotNull()).select("VAERS_ID")
    cohort_ids = (t.vaccines.where(cohort_filter())
                  .select("VAERS_ID", cohort_of().alias("cohort")).distinct()
                  .join(with_age, "VAERS_ID", "left_semi"))
    term = F.explode(F.array(*SLOTS_4))
    terms = (t.symptoms.select("VAERS_ID", term.alias("symptom"))
             .select("VAERS_ID", F.when(is_kept_mention("symptom"), F.col("symptom")).alias("symptom"))
             .distinct())
    joined = cohort_ids.join(terms, "VAERS_ID")
    levels = joined.groupingSets([["cohort", "symptom"], ["cohort"]], "cohort", "symptom").agg(
        F.count_distinct("VAERS_ID").alias("reports"), F.grouping_id().alias("level"))
    totals = (levels.where(F.col("level") != 0)
              .select("cohort", F.col("reports").alias("cohort_reports")))
    counts = levels.where((F.col("level") == 0) & F.col("symptom").isNotNull())
    return (counts.join(totals, "cohort")
            .select("cohort", "symptom", "reports",
                    (F.col("reports") / F.col("cohort_reports")).alias("share")))


# --- plain-SQL statements of the same results (see cohortlens.plans.sql_snippets) ---------


_BASE = q.with_ctes(q.JOINED_CTE, q.COHORT_ROWS_CTE, q.SLOTS_CTE)

REPORT_JOIN_SQL = q.with_ctes(q.JOINED_CTE) + """
SELECT VAERS_ID, STATE, CAGE_YR, SEX, DIED, RECOVD, L_THREAT, VAX_TYPE, VAX_MANU,
       SYMPTOM1, SYMPTOM2, SYMPTOM3, SYMPTOM4, age FROM joined"""

VACCINE_TYPE_COHORT_SQL = q.with_ctes(q.JOINED_CTE) + """
SELECT VAERS_ID, STATE, CAGE_YR, SEX, DIED, RECOVD, L_THREAT, VAX_TYPE, VAX_MANU,
       SYMPTOM1, SYMPTOM2, SYMPTOM3, SYMPTOM4, age FROM joined
WHERE VAX_TYPE = 'COVID19' AND age IS NOT NULL"""

MANUFACTURER_COHORTS_SQL = q.with_ctes(q.JOINED_CTE, q.COHORT_ROWS_CTE) + """
SELECT cohort, VAERS_ID, STATE, CAGE_YR, SEX, DIED, RECOVD, L_THREAT, VAX_TYPE, VAX_MANU,
       SYMPTOM1, SYMPTOM2, SYMPTOM3, SYMPTOM4, age FROM cohort_rows"""

UNPIVOT_SYMPTOMS_SQL = q.with_ctes(q.JOINED_CTE, q.COHORT_ROWS_CTE) + """
SELECT cohort, VAERS_ID, age, 1 AS slot, SYMPTOM1 AS symptom FROM cohort_rows
UNION ALL SELECT cohort, VAERS_ID, age, 2, SYMPTOM2 FROM cohort_rows
UNION ALL SELECT cohort, VAERS_ID, age, 3, SYMPTOM3 FROM cohort_rows
UNION ALL SELECT cohort, VAERS_ID, age, 4, SYMPTOM4 FROM cohort_rows"""

COHORT_MENTION_CUBE_SQL = _BASE + """
SELECT cohort, age_band, symptom, CAST(count(*) AS BIGINT) AS mentions
FROM slots GROUP BY cohort, age_band, symptom"""

SYMPTOM_FREQUENCY_SQL = _BASE + f""",
totals AS (SELECT cohort, count(*) AS n FROM slots GROUP BY cohort)
SELECT s.cohort, s.symptom, CAST(count(*) AS BIGINT) AS symptom_count,
       count(*) / any_value(t.n) AS freq
FROM slots s JOIN totals t ON t.cohort = s.cohort
WHERE {q.kept('s.symptom')}
GROUP BY s.cohort, s.symptom"""

SYMPTOM_FREQUENCY_BY_AGE_SQL = _BASE + f""",
kept AS (SELECT * FROM slots WHERE age_band IS NOT NULL AND {q.kept('symptom')}),
counts AS (SELECT cohort, age_band, symptom, count(*) AS c FROM kept
           GROUP BY cohort, age_band, symptom)
SELECT cohort, age_band, symptom, CAST(c AS BIGINT) AS symptom_count,
       c / sum(c) OVER (PARTITION BY cohort, age_band) AS freq
FROM counts"""

SLOT_TOTALS_SQL = _BASE + f"""
SELECT cohort, 'all' AS age_band, CAST(count(*) AS BIGINT) AS total FROM slots GROUP BY cohort
UNION ALL
SELECT cohort, age_band, CAST(count(*) AS BIGINT) FROM slots
WHERE age_band IS NOT NULL AND {q.kept('symptom')} GROUP BY cohort, age_band"""

_TABLES = f""",
totals AS (SELECT cohort, count(*) AS n FROM slots GROUP BY cohort),
all_ages AS (
    SELECT s.cohort, 'all' AS age_band, s.symptom, count(*) AS symptom_count,
           count(*) / any_value(t.n) AS freq
    FROM slots s JOIN totals t ON t.cohort = s.cohort
    WHERE {q.kept('s.symptom')} GROUP BY s.cohort, s.symptom),
band_counts AS (
    SELECT cohort, age_band, symptom, count(*) AS symptom_count FROM slots
    WHERE age_band IS NOT NULL AND {q.kept('symptom')} GROUP BY cohort, age_band, symptom),
tables AS (
    SELECT * FROM all_ages
    UNION ALL
    SELECT cohort, age_band, symptom, symptom_count,
           symptom_count / sum(symptom_count) OVER (PARTITION BY cohort, age_band)
    FROM band_counts),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cohort, age_band
                                 ORDER BY symptom_count DESC, symptom) AS rank
    FROM tables)"""

SYMPTOM_TABLES_SQL = _BASE + _TABLES + """
SELECT cohort, age_band, symptom, CAST(symptom_count AS BIGINT) AS symptom_count, freq
FROM tables"""

TOP_SYMPTOMS_SQL = _BASE + _TABLES + """
SELECT cohort, age_band, symptom, CAST(symptom_count AS BIGINT) AS symptom_count, freq,
       CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= CASE WHEN age_band = 'children' THEN 10 ELSE 30 END"""

SORT_BY_COUNT_SQL = _BASE + f""",
totals AS (SELECT cohort, count(*) AS n FROM slots GROUP BY cohort),
freq AS (
    SELECT s.symptom, count(*) AS symptom_count, count(*) / any_value(t.n) AS freq
    FROM slots s JOIN totals t ON t.cohort = s.cohort
    WHERE s.cohort = 'moderna' AND {q.kept('s.symptom')} GROUP BY s.symptom)
SELECT CAST(row_number() OVER (ORDER BY symptom_count DESC, symptom) AS INTEGER) AS position,
       symptom, CAST(symptom_count AS BIGINT) AS symptom_count, freq
FROM freq"""

EXCLUDED_MENTION_COUNTS_SQL = _BASE + f"""
SELECT cohort, reason, CAST(count(*) AS BIGINT) AS mentions FROM (
    SELECT cohort, CASE WHEN {q.missing('symptom')} THEN 'missing'
                        WHEN symptom IN ({q.EXCLUDED_LIST}) THEN symptom END AS reason
    FROM slots) WHERE reason IS NOT NULL GROUP BY cohort, reason"""

SYMPTOM_FREQUENCY_COVID_ONLY_SQL = _BASE + f""",
covid AS (SELECT * FROM slots WHERE VAX_TYPE = 'COVID19'),
totals AS (SELECT cohort, count(*) AS n FROM covid GROUP BY cohort)
SELECT s.cohort, s.symptom, CAST(count(*) AS BIGINT) AS symptom_count,
       count(*) / any_value(t.n) AS freq
FROM covid s JOIN totals t ON t.cohort = s.cohort
WHERE {q.kept('s.symptom')} GROUP BY s.cohort, s.symptom"""

SYMPTOM_FREQUENCY_ALL_SLOTS_SQL = q.with_ctes(q.JOINED_CTE, q.COHORT_ROWS_CTE) + f""",
five AS (
    SELECT cohort, SYMPTOM1 AS symptom FROM cohort_rows
    UNION ALL SELECT cohort, SYMPTOM2 FROM cohort_rows
    UNION ALL SELECT cohort, SYMPTOM3 FROM cohort_rows
    UNION ALL SELECT cohort, SYMPTOM4 FROM cohort_rows
    UNION ALL SELECT cohort, SYMPTOM5 FROM cohort_rows),
counts AS (SELECT cohort, symptom, count(*) AS c FROM five WHERE {q.kept('symptom')}
           GROUP BY cohort, symptom)
SELECT cohort, symptom, CAST(c AS BIGINT) AS symptom_count,
       c / sum(c) OVER (PARTITION BY cohort) AS freq FROM counts"""

SYMPTOM_FREQUENCY_BY_SEX_SQL = _BASE + f""",
counts AS (SELECT cohort, SEX AS sex, symptom, count(*) AS c FROM slots
           WHERE {q.kept('symptom')} GROUP BY cohort, SEX, symptom)
SELECT cohort, sex, symptom, CAST(c AS BIGINT) AS symptom_count,
       c / sum(c) OVER (PARTITION BY cohort, sex) AS freq FROM counts"""

TOP_SYMPTOMS_BY_STATE_SQL = _BASE + f""",
counts AS (
    SELECT CASE WHEN NOT {q.missing('STATE')} THEN upper(trim(STATE)) END AS state,
           symptom, count(*) AS symptom_count
    FROM slots WHERE {q.kept('symptom')} GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY state
                                        ORDER BY symptom_count DESC, symptom) AS rank
           FROM counts)
SELECT state, CAST(rank AS INTEGER) AS rank, symptom, CAST(symptom_count AS BIGINT) AS symptom_count
FROM ranked WHERE rank <= 5"""

SYMPTOM_FREQUENCY_DISTINCT_REPORTS_SQL = q.with_ctes(q.JOINED_CTE, q.COHORT_ROWS_CTE) + f""",
terms AS (
    SELECT cohort, VAERS_ID, SYMPTOM1 AS symptom FROM cohort_rows
    UNION SELECT cohort, VAERS_ID, SYMPTOM2 FROM cohort_rows
    UNION SELECT cohort, VAERS_ID, SYMPTOM3 FROM cohort_rows
    UNION SELECT cohort, VAERS_ID, SYMPTOM4 FROM cohort_rows),
totals AS (SELECT cohort, count(DISTINCT VAERS_ID) AS n FROM cohort_rows GROUP BY cohort)
SELECT t.cohort, t.symptom, CAST(count(DISTINCT t.VAERS_ID) AS BIGINT) AS reports,
       count(DISTINCT t.VAERS_ID) / any_value(n.n) AS share
FROM terms t JOIN totals n ON n.cohort = t.cohort
WHERE {q.kept('t.symptom')} GROUP BY t.cohort, t.symptom"""

SYMPTOM_FREQUENCY_BY_DOSE_SQL = f"""
WITH base AS (
    SELECT {q.cohort('v.VAX_MANU')} AS cohort, v.VAX_DOSE_SERIES AS dose,
           s.SYMPTOM1, s.SYMPTOM2, s.SYMPTOM3, s.SYMPTOM4
    FROM case_vaccines v JOIN case_symptoms s ON s.VAERS_ID = v.VAERS_ID
    JOIN case_reports r ON r.VAERS_ID = v.VAERS_ID
    WHERE {q.age('r.CAGE_YR')} IS NOT NULL AND {q.cohort('v.VAX_MANU')} IS NOT NULL),
m AS (SELECT cohort, dose, SYMPTOM1 AS symptom FROM base
      UNION ALL SELECT cohort, dose, SYMPTOM2 FROM base
      UNION ALL SELECT cohort, dose, SYMPTOM3 FROM base
      UNION ALL SELECT cohort, dose, SYMPTOM4 FROM base),
c AS (SELECT cohort, dose, symptom, count(*) AS n FROM m WHERE {q.kept('symptom')}
      GROUP BY cohort, dose, symptom)
SELECT cohort, dose, symptom, CAST(n AS BIGINT) AS symptom_count,
       n / sum(n) OVER (PARTITION BY cohort, dose) AS freq FROM c"""
