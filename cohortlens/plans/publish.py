"""Publishing the dashboard's results.

Each result is written as a new committed version (:mod:`cohortlens.sources.published`), so a
rerun replaces it atomically and a failed run never leaves a partial result. Symptom tables
are partitioned into one folder per cohort and age band, which lets the dashboard read only
the band it shows.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from cohortlens.operators import outcomes as ops
from cohortlens.operators.reshape import transpose_metrics
from cohortlens.plans.ingest import ingest_case_reports, ingest_case_symptoms, ingest_case_vaccines
from cohortlens.plans.outcomes import AGE_BAND_COUNTS_SQL, DEATH_PERCENTAGE_SQL
from cohortlens.plans.outcomes import RECORDS_BY_MANUFACTURER_SQL, OUTCOME_STATUS_SQL
from cohortlens.plans.storage import output_root
from cohortlens.plans.symptom_tables import (SYMPTOM_TABLES_SQL, TOP_SYMPTOMS_SQL, persisted_cube,
                                            symptom_tables_from_cube,
                                            top_symptoms_from_cube)
from cohortlens.sources.literal import literal_table
from cohortlens.sources.published import is_published, publish, read_published
from cohortlens.sources.tables import CaseTables, read_case_tables

_S, _L, _D = StringType(), LongType(), DoubleType()

SYMPTOM_TABLE_FILE_SCHEMA = StructType([
    StructField("symptom", _S), StructField("symptom_count", _L), StructField("freq", _D),
    StructField("cohort", _S), StructField("age_band", _S)])
TOP_SYMPTOM_FILE_SCHEMA = StructType([
    StructField("symptom", _S), StructField("symptom_count", _L), StructField("freq", _D),
    StructField("rank", IntegerType()), StructField("cohort", _S), StructField("age_band", _S)])
DEATH_PERCENTAGE_SCHEMA = StructType([
    StructField("VAX_MANU", _S), StructField("death_count", _L), StructField("record_count", _L),
    StructField("pct", _D), StructField("pct_label", _S)])
VACCINE_RECORDS_SCHEMA = StructType([StructField("VAX_MANU", _S),
                                     StructField("record_count", _L)])
OUTCOME_STATUS_SCHEMA = StructType([StructField("status", _S), StructField("report_count", _L)])
AGE_GROUPS_SCHEMA = StructType([StructField("age_band", _S), StructField("row_count", _L)])
RESULT_COUNTS_SCHEMA = StructType([StructField("result", _S), StructField("rows", _L)])

SYMPTOM_TABLE_COLUMNS = ("cohort", "age_band", "symptom", "symptom_count", "freq")
TOP_SYMPTOM_COLUMNS = SYMPTOM_TABLE_COLUMNS + ("rank",)

# Result folder names.
SYMPTOM_TABLES = "symptom_tables"
TOP_SYMPTOMS = "top_symptoms"
DEATH_PERCENTAGES = "death_percentages"
VACCINE_RECORDS = "vaccine_records"
OUTCOME_STATUS = "outcome_status"
AGE_GROUPS = "age_groups"


# --- one writer per result ---------------------------------------------------------------

def write_symptom_tables(cube: DataFrame, root: str) -> DataFrame:
    tables = symptom_tables_from_cube(cube)
    publish(tables.repartition("cohort", "age_band"), root, SYMPTOM_TABLES,
            partition_by=("cohort", "age_band"))
    spark = cube.sparkSession
    return read_published(spark, root, SYMPTOM_TABLES, SYMPTOM_TABLE_FILE_SCHEMA).select(
        *SYMPTOM_TABLE_COLUMNS)


def write_top_symptoms(cube: DataFrame, root: str) -> DataFrame:
    top = top_symptoms_from_cube(cube)
    publish(top.repartition("cohort", "age_band"), root, TOP_SYMPTOMS,
            partition_by=("cohort", "age_band"))
    return read_top_symptoms(cube.sparkSession, root)


def read_top_symptoms(spark: SparkSession, root: str) -> DataFrame:
    return read_published(spark, root, TOP_SYMPTOMS, TOP_SYMPTOM_FILE_SCHEMA).select(
        *TOP_SYMPTOM_COLUMNS)


def _write_single(df: DataFrame, root: str, name: str, schema: StructType) -> DataFrame:
    # One small file with one header row: these results have a row per manufacturer,
    # band or status, so a single writer task is enough.
    publish(df.repartition(1), root, name)
    return read_published(df.sparkSession, root, name, schema)


def write_death_percentages(t: CaseTables, root: str) -> DataFrame:
    aligned = ops.deaths_and_records(t.vaccines, t.symptoms, t.reports)
    return _write_single(ops.death_percentage(aligned), root, DEATH_PERCENTAGES,
                         DEATH_PERCENTAGE_SCHEMA)


def write_vaccine_records(t: CaseTables, root: str) -> DataFrame:
    return _write_single(ops.records_by_manufacturer(t.vaccines), root, VACCINE_RECORDS,
                         VACCINE_RECORDS_SCHEMA)


def write_outcome_status(t: CaseTables, root: str) -> DataFrame:
    return _write_single(transpose_metrics(ops.life_threat_counts(t.reports)), root,
                         OUTCOME_STATUS, OUTCOME_STATUS_SCHEMA)


def write_age_groups(t: CaseTables, root: str) -> DataFrame:
    return _write_single(ops.age_band_counts(t.vaccines, t.symptoms, t.reports), root,
                         AGE_GROUPS, AGE_GROUPS_SCHEMA)


# --- the named analyses ------------------------------------------------------------------

def publish_symptom_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every symptom frequency table (all ages and each band, per cohort), one folder each."""
    root = output_root(spark, folder)
    return write_symptom_tables(persisted_cube(read_case_tables(spark, folder), root), root)


def publish_top_symptoms(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's ranked top terms per cohort and age group."""
    root = output_root(spark, folder)
    return write_top_symptoms(persisted_cube(read_case_tables(spark, folder), root), root)


def publish_death_percentages(spark: SparkSession, folder: str) -> DataFrame:
    return write_death_percentages(read_case_tables(spark, folder), output_root(spark, folder))


def publish_vaccine_records(spark: SparkSession, folder: str) -> DataFrame:
    return write_vaccine_records(read_case_tables(spark, folder), output_root(spark, folder))


def publish_outcome_status(spark: SparkSession, folder: str) -> DataFrame:
    return write_outcome_status(read_case_tables(spark, folder), output_root(spark, folder))


def publish_age_groups(spark: SparkSession, folder: str) -> DataFrame:
    return write_age_groups(read_case_tables(spark, folder), output_root(spark, folder))


def dashboard_age_group_view(spark: SparkSession, folder: str, choice: str = "youth") -> DataFrame:
    """The three cohorts' published top terms for one age group (``all``, ``children``,
    ``youth``, ``adults`` or ``seniors``). Publishes the table first if it never was; the
    filter on the partition column means only that band's folders are read."""
    root = output_root(spark, folder)
    if not is_published(spark, root, TOP_SYMPTOMS):
        publish_top_symptoms(spark, folder)
    return read_top_symptoms(spark, root).where(F.col("age_band") == choice)


def publish_all_results(spark: SparkSession, folder: str, parallelism: int = 4) -> DataFrame:
    """Ingest the three raw tables and publish every dashboard result in one run.

    The mention cube is computed and written once and both symptom results are derived from
    the written cube. Independent steps are submitted as concurrent Spark jobs, so small
    results do not leave the cluster idle while they wait their turn. Returns one row per
    published result with its row count.
    """
    root = output_root(spark, folder)
    t = read_case_tables(spark, folder)

    def counted(write):
        return lambda: write().count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        ingests = [pool.submit(fn, spark, folder) for fn in
                   (ingest_case_reports, ingest_case_vaccines, ingest_case_symptoms)]
        cube = pool.submit(persisted_cube, t, root)
        steps = {
            "publish_death_percentages": pool.submit(counted(lambda: write_death_percentages(t, root))),
            "publish_vaccine_records": pool.submit(counted(lambda: write_vaccine_records(t, root))),
            "publish_outcome_status": pool.submit(counted(lambda: write_outcome_status(t, root))),
            "publish_age_groups": pool.submit(counted(lambda: write_age_groups(t, root))),
        }
        written = cube.result()
        steps["publish_symptom_tables"] = pool.submit(
            counted(lambda: write_symptom_tables(written, root)))
        steps["publish_top_symptoms"] = pool.submit(
            counted(lambda: write_top_symptoms(written, root)))
        for f in ingests:
            f.result()
        counts = [(name, steps[name].result()) for name in RESULT_ORDER]
    return literal_table(spark, counts, RESULT_COUNTS_SCHEMA)


RESULT_ORDER = ("publish_symptom_tables", "publish_top_symptoms", "publish_death_percentages",
                "publish_vaccine_records", "publish_outcome_status", "publish_age_groups")


# --- plain-SQL statements ----------------------------------------------------------------

PUBLISH_SYMPTOM_TABLES_SQL = SYMPTOM_TABLES_SQL
PUBLISH_TOP_SYMPTOMS_SQL = TOP_SYMPTOMS_SQL
PUBLISH_DEATH_PERCENTAGES_SQL = DEATH_PERCENTAGE_SQL
PUBLISH_VACCINE_RECORDS_SQL = RECORDS_BY_MANUFACTURER_SQL
PUBLISH_OUTCOME_STATUS_SQL = OUTCOME_STATUS_SQL
PUBLISH_AGE_GROUPS_SQL = AGE_BAND_COUNTS_SQL
DASHBOARD_AGE_GROUP_VIEW_SQL = f"SELECT * FROM ({TOP_SYMPTOMS_SQL}) WHERE age_band = 'youth'"

PUBLISH_ALL_RESULTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS result, CAST(count(*) AS BIGINT) AS rows FROM ({sql})"
    for name, sql in (("publish_symptom_tables", SYMPTOM_TABLES_SQL),
                      ("publish_top_symptoms", TOP_SYMPTOMS_SQL),
                      ("publish_death_percentages", DEATH_PERCENTAGE_SQL),
                      ("publish_vaccine_records", RECORDS_BY_MANUFACTURER_SQL),
                      ("publish_outcome_status", OUTCOME_STATUS_SQL),
                      ("publish_age_groups", AGE_BAND_COUNTS_SQL)))
