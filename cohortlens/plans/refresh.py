"""Keeping a table of the latest version of every report, batch by batch.

Report files arrive as batches (files or folders). Each refresh merges the batches the table
does not yet contain, touching only the id ranges those batches hold
(:mod:`cohortlens.operators.upsert`). Rerunning after success changes nothing; rerunning
after a stop finishes the work.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.upsert import merge_rows, read_latest_table, unmerged
from cohortlens.operators.versions import latest_versions
from cohortlens.plans.storage import growing_root
from cohortlens.sources.schemas import REPORTS_SCHEMA
from cohortlens.sources.tables import REPORTS, table_path

LATEST_REPORTS = "latest_reports"


def refresh_latest(spark: SparkSession, batch_paths, root: str, name: str = LATEST_REPORTS) -> DataFrame:
    """Merge the not-yet-merged Parquet batches in ``batch_paths`` into the latest-version
    table ``name`` under ``root`` and return the table."""
    if new := unmerged(spark, root, name, batch_paths):
        merge_rows(spark.read.schema(REPORTS_SCHEMA).parquet(*new), new, root, name, REPORTS_SCHEMA, latest_versions)
    return read_latest_table(spark, root, name, REPORTS_SCHEMA)


def refresh_latest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each report in the folder's report table. Each of the table's files is
    a batch, so a later run merges only files that have arrived since."""
    files = spark.read.schema(REPORTS_SCHEMA).parquet(table_path(folder, REPORTS)).inputFiles()
    return refresh_latest(spark, sorted(files), growing_root(spark, folder))


_ORDER_TEXT = ", ".join(
    f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in REPORTS_SCHEMA.fieldNames())
REFRESH_LATEST_REPORTS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY VAERS_ID
        ORDER BY CASE WHEN regexp_full_match(TODAYS_DATE, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                      THEN try_strptime(TODAYS_DATE, '%m/%d/%Y') END DESC NULLS LAST,
                 {_ORDER_TEXT}) AS rn
    FROM case_reports)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1"""
