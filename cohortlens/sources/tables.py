"""Raw input tables.

Each raw table is a Parquet file (or folder of files) named after the table inside one input
folder: ``<folder>/case_reports.parquet`` and so on. Reads are lazy, so Catalyst prunes the
columns each analysis does not use and pushes its filters into the scan.

Folders of raw CSV report files (``<folder>/case_reports.csv``, a file or a folder of files)
are read when the session sets ``cohortlens.input.format`` to ``csv``; their encoding is
``cohortlens.input.encoding`` (Latin-1 unless set). Columns bind by name to the declared
types and text is kept as stored.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

REPORTS = "case_reports"
VACCINES = "case_vaccines"
SYMPTOMS = "case_symptoms"
RAW_TABLES = (REPORTS, VACCINES, SYMPTOMS)
# Tables that come from elsewhere.
DOSES = "doses_administered"
FOLLOWUPS = "case_followups"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


INPUT_FORMAT_CONF = "cohortlens.input.format"
INPUT_ENCODING_CONF = "cohortlens.input.encoding"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if spark.conf.get(INPUT_FORMAT_CONF, "parquet") == "csv":
        from cohortlens.sources.csv_io import csv_scan
        from cohortlens.sources.ingest import cast_by_name
        from cohortlens.sources.schemas import SCHEMAS
        raw = csv_scan(spark, f"{folder.rstrip('/')}/{name}.csv",
                       encoding=spark.conf.get(INPUT_ENCODING_CONF, "ISO-8859-1"))
        return cast_by_name(raw, SCHEMAS[name])
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class CaseTables:
    """The three raw tables of one reporting period."""
    reports: DataFrame
    vaccines: DataFrame
    symptoms: DataFrame


def read_case_tables(spark: SparkSession, folder: str) -> CaseTables:
    return CaseTables(
        reports=read_table(spark, folder, REPORTS),
        vaccines=read_table(spark, folder, VACCINES),
        symptoms=read_table(spark, folder, SYMPTOMS),
    )
