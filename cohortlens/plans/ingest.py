"""Typed ingest, validation and CSV exchange of the raw tables."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.age import parse_decimal
from cohortlens.functions.dates import parse_mdy_date
from cohortlens.functions.missing import is_missing
from cohortlens.plans import sql_snippets as q
from cohortlens.plans.storage import output_root
from cohortlens.sources import ingest as typed
from cohortlens.sources.csv_io import csv_scan
from cohortlens.sources.published import publish, read_published
from cohortlens.sources.schemas import (REPORT_COLUMNS, REPORTS_SCHEMA, SYMPTOMS_SCHEMA,
                                        VACCINES_SCHEMA)
from cohortlens.sources.tables import REPORTS, SYMPTOMS, VACCINES, read_table
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, StringType, StructField,
                               StructType)

TYPED_REPORTS_SCHEMA = StructType(REPORTS_SCHEMA.fields + [StructField("age", IntegerType())])


def _ingest(spark, folder, raw_name, fn, schema, result_name) -> DataFrame:
    root = output_root(spark, folder)
    publish(fn(read_table(spark, folder, raw_name)), root, result_name, fmt="parquet")
    return read_published(spark, root, result_name, schema, fmt="parquet")


def ingest_case_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed report table with missing markers made NULL and the whole-year ``age``."""
    return _ingest(spark, folder, REPORTS, typed.ingest_reports, TYPED_REPORTS_SCHEMA,
                   "typed_case_reports")


def ingest_case_vaccines(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, VACCINES, typed.ingest_vaccines, VACCINES_SCHEMA,
                   "typed_case_vaccines")


def ingest_case_symptoms(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, SYMPTOMS, typed.ingest_symptoms, SYMPTOMS_SCHEMA,
                   "typed_case_symptoms")


def ingest_csv_folder(spark: SparkSession, folder: str, root: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Load ``case_reports.csv``, ``case_vaccines.csv`` and ``case_symptoms.csv`` (files or folders of
    files) into the three typed tables under ``root``, and return the report table. A missing column
    in any of the files stops the job before anything is written."""
    loads = {"typed_case_reports": (REPORTS, typed.ingest_reports), "typed_case_vaccines": (VACCINES, typed.ingest_vaccines),
             "typed_case_symptoms": (SYMPTOMS, typed.ingest_symptoms)}
    tables = {name: fn(csv_scan(spark, f"{folder.rstrip('/')}/{raw}.csv", encoding=encoding)) for name, (raw, fn) in loads.items()}
    for name, table in tables.items():
        publish(table, root, name, fmt="parquet")
    return read_published(spark, root, "typed_case_reports", TYPED_REPORTS_SCHEMA, fmt="parquet")


# --- validation --------------------------------------------------------------------------

DATE_COLUMNS = ("RECVDATE", "VAX_DATE", "ONSET_DATE", "DATEDIED", "TODAYS_DATE")
FLAG_COLUMNS = ("DIED", "L_THREAT", "HOSPITAL", "DISABLE", "ER_VISIT")
# Rule names, in ascending order so the reasons array comes out sorted.
RULES = ("bad_age", "bad_date", "bad_flag", "missing_received", "onset_before_vaccination")


def present(c):
    """True when the value is neither NULL nor a missing marker."""
    return ~is_missing(c)


def rule_checks(reports: DataFrame) -> dict:
    """Boolean column per rule name; each is true when the row breaks the rule."""
    age = parse_decimal("CAGE_YR")
    bad_date = F.lit(False)
    for c in DATE_COLUMNS:
        bad_date = bad_date | (present(c) & parse_mdy_date(c).isNull())
    bad_flag = F.lit(False)
    for c in FLAG_COLUMNS:
        bad_flag = bad_flag | (present(c) & (F.col(c) != "Y"))
    onset, vax = parse_mdy_date("ONSET_DATE"), parse_mdy_date("VAX_DATE")
    return {
        "bad_age": present("CAGE_YR") & F.coalesce(~age.between(0, 120), F.lit(True)),
        "bad_date": bad_date,
        "bad_flag": bad_flag,
        "missing_received": is_missing("RECVDATE"),
        "onset_before_vaccination": F.coalesce(onset < vax, F.lit(False)),
    }


def with_reasons(reports: DataFrame) -> DataFrame:
    checks = rule_checks(reports)
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]))
    return reports.select(*REPORT_COLUMNS, reasons.alias("reasons"))


VALIDATED_SCHEMA = StructType(REPORTS_SCHEMA.fields + [
    StructField("reasons", ArrayType(StringType())), StructField("quarantined", BooleanType())])


def quarantine_bad_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows breaking at least one validation rule, with the sorted rule names.

    One pass writes every row once into a table partitioned by ``quarantined``, so the
    quarantined rows and the clean rows are separate folders of one committed result; the
    count per rule is published from the (small) quarantined folder.
    """
    root = output_root(spark, folder)
    checked = with_reasons(read_table(spark, folder, REPORTS))
    validated = checked.withColumn("quarantined", F.size("reasons") > 0)
    publish(validated, root, "validated_reports", fmt="parquet", partition_by=("quarantined",))
    stored = read_published(spark, root, "validated_reports", VALIDATED_SCHEMA, fmt="parquet")
    bad = stored.where(F.col("quarantined")).drop("quarantined")
    counts = (bad.select(F.explode("reasons").alias("rule")).groupBy("rule")
              .agg(F.count(F.lit(1)).alias("rows")))
    publish(counts.coalesce(1), root, "quarantine_rule_counts")
    return bad


def clean_reports(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the last validation that broke no rule."""
    stored = read_published(spark, root, "validated_reports", VALIDATED_SCHEMA, fmt="parquet")
    return stored.where(~F.col("quarantined")).drop("reasons", "quarantined")


# --- CSV exchange and previews -----------------------------------------------------------

def csv_export_reimport(spark: SparkSession, folder: str) -> DataFrame:
    """Write the symptom table as CSV with a header and read it back with declared types."""
    root = output_root(spark, folder)
    publish(read_table(spark, folder, SYMPTOMS), root, "case_symptoms_csv")
    return read_published(spark, root, "case_symptoms_csv", SYMPTOMS_SCHEMA)


def _smallest_ids(n: int):
    def per_task(batches):
        best = None
        for pdf in batches:
            ids = pd.Series(pdf["VAERS_ID"].unique())
            best = ids if best is None else pd.Series(pd.concat([best, ids]).unique())
            best = best.nsmallest(n)
        if best is not None:
            yield pd.DataFrame({"VAERS_ID": best.astype("int64").values})
    return per_task


def preview_reports(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Every row of the ``n`` smallest report ids, ordered by id.

    Each task keeps only its own ``n`` smallest distinct ids, so at most ``n`` ids per task
    leave it (the global ``n`` smallest are always among them) instead of a shuffle of every
    id. The final list is at most ``n`` long, so broadcasting it is safe at any input size.
    """
    reports = read_table(spark, folder, REPORTS)
    candidates = reports.select("VAERS_ID").mapInPandas(_smallest_ids(n), "VAERS_ID long")
    first_ids = candidates.distinct().orderBy("VAERS_ID").limit(n)
    return (reports.join(F.broadcast(first_ids), "VAERS_ID", "left_semi")
            .orderBy("VAERS_ID"))


# --- plain-SQL statements ----------------------------------------------------------------

def _typed_select(schema, extra=""):
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, StringType):
            cols.append(f"CASE WHEN {f.name} IN ({q.MARKER_LIST}) THEN NULL ELSE {f.name} END AS {f.name}")
        else:
            cols.append(f.name)
    return ", ".join(cols) + extra


INGEST_CASE_REPORTS_SQL = (f"SELECT {_typed_select(REPORTS_SCHEMA, ', ' + q.age() + ' AS age')} "
                           f"FROM case_reports")
INGEST_CASE_VACCINES_SQL = f"SELECT {_typed_select(VACCINES_SCHEMA)} FROM case_vaccines"
INGEST_CASE_SYMPTOMS_SQL = f"SELECT {_typed_select(SYMPTOMS_SCHEMA)} FROM case_symptoms"

def _PRESENT(c):
    return f"NOT {q.missing(c)}"


_AGE_NUM = ("(CASE WHEN regexp_full_match(trim(CAGE_YR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            "THEN TRY_CAST(trim(CAGE_YR) AS DOUBLE) END)")
QUARANTINE_BAD_REPORTS_SQL = f"""
WITH checked AS (
    SELECT *, list_filter([
        CASE WHEN {_PRESENT('CAGE_YR')} AND coalesce(NOT ({_AGE_NUM} BETWEEN 0 AND 120), true)
             THEN 'bad_age' END,
        CASE WHEN {' OR '.join(f"({_PRESENT(c)} AND {q.mdy_date(c)} IS NULL)" for c in DATE_COLUMNS)}
             THEN 'bad_date' END,
        CASE WHEN {' OR '.join(f"({_PRESENT(c)} AND {c} <> 'Y')" for c in FLAG_COLUMNS)}
             THEN 'bad_flag' END,
        CASE WHEN {q.missing('RECVDATE')} THEN 'missing_received' END,
        CASE WHEN coalesce({q.mdy_date('ONSET_DATE')} < {q.mdy_date('VAX_DATE')}, false)
             THEN 'onset_before_vaccination' END], lambda x: x IS NOT NULL) AS reasons
    FROM case_reports)
SELECT * FROM checked WHERE len(reasons) > 0"""

CSV_EXPORT_REIMPORT_SQL = "SELECT * FROM case_symptoms"

PREVIEW_REPORTS_SQL = """
SELECT * FROM case_reports
WHERE VAERS_ID IN (SELECT DISTINCT VAERS_ID FROM case_reports ORDER BY VAERS_ID LIMIT 10)"""
