"""Typed ingest of the raw report, vaccine and symptom tables.

Columns bind by name, so reordered files and files with extra columns load; a missing column
fails the job before any data is read. Missing markers become NULL in text columns and every
other value is kept byte for byte. Numeric columns accept both typed input (Parquet) and text
(CSV); text that does not parse becomes NULL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cohortlens.functions.age import parse_age
from cohortlens.functions.missing import null_if_missing
from cohortlens.sources.schemas import REPORTS_SCHEMA, SYMPTOMS_SCHEMA, VACCINES_SCHEMA


class MissingColumnsError(ValueError):
    pass


def bind_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in its order, cast to its types, with missing
    markers made NULL. Extra input columns are dropped; absent ones raise."""
    present = set(df.columns)
    absent = [f.name for f in schema.fields if f.name not in present]
    if absent:
        raise MissingColumnsError(f"input lacks columns {absent}; it has {sorted(present)}")
    source_types = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if source_types[f.name] == "string":
            c = null_if_missing(c)
        if not isinstance(f.dataType, StringType) or source_types[f.name] != "string":
            if source_types[f.name] != f.dataType.simpleString():
                c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def cast_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name and cast them to its types, keeping text exactly
    as stored (missing markers included); absent columns raise."""
    present = set(df.columns)
    absent = [f.name for f in schema.fields if f.name not in present]
    if absent:
        raise MissingColumnsError(f"input lacks columns {absent}; it has {sorted(present)}")
    types = dict(df.dtypes)
    return df.select(*[
        (F.col(f.name) if types[f.name] == f.dataType.simpleString()
         else F.col(f.name).try_cast(f.dataType)).alias(f.name) for f in schema.fields])


def ingest_reports(raw: DataFrame) -> DataFrame:
    """Typed report table plus the derived whole-year ``age``."""
    typed = bind_columns(raw, REPORTS_SCHEMA)
    return typed.withColumn("age", parse_age("CAGE_YR"))


def ingest_vaccines(raw: DataFrame) -> DataFrame:
    return bind_columns(raw, VACCINES_SCHEMA)


def ingest_symptoms(raw: DataFrame) -> DataFrame:
    return bind_columns(raw, SYMPTOMS_SCHEMA)
