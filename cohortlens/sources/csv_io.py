"""CSV files in and out.

Raw report files are Latin-1 CSV with a header, and free-text fields may hold quoted commas,
doubled quotes, backslashes and line breaks. Results are written as UTF-8 CSV with one header
row, no index column and text unchanged: leading and trailing spaces are kept, and an empty
string stays distinct from NULL (NULL is written as an unquoted empty field, the empty string
as ``""``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Reads map only this token to NULL, so a quoted empty field stays an empty string while an
# unquoted empty field (how NULL is written) still reads as NULL.
_READ_NULL_TOKEN = "\u0000"

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": _READ_NULL_TOKEN, "mode": "FAILFAST",
}


def csv_scan(spark: SparkSession, path: str, schema: StructType = None,
             encoding: str = "ISO-8859-1", multi_line: bool = True) -> DataFrame:
    """Read raw CSV files (a file, folder or glob) with a header row.

    With no schema every column is text, which :mod:`cohortlens.sources.ingest` then types
    by name. ``multi_line`` keeps quoted line breaks inside one record; it makes each file a
    single split, so large inputs should arrive as many files.
    """
    reader = spark.read.options(**{**READ_OPTIONS, "encoding": encoding,
                                   "multiLine": str(multi_line).lower()})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=()) -> None:
    """Write ``df`` as UTF-8 CSV files with a header. Results that replace earlier ones go
    through :mod:`cohortlens.sources.published` instead, which never deletes."""
    writer = df.write.mode(mode).options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, base_path: str = None) -> DataFrame:
    """Read CSV files written by :func:`write_csv` back with their declared types."""
    reader = spark.read.options(**{**READ_OPTIONS, "encoding": "UTF-8"}).schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.csv(path)
