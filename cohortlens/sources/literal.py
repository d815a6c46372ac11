"""Small tables written as literals.

A table built from literal expressions is planned as a local relation inside the JVM, unlike
``createDataFrame`` on Python objects, which ships the rows through Python workers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def literal(value, dtype: DataType):
    """A literal column of type ``dtype``; arrays and structs are built element by element."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, ArrayType):
        if not value:
            return F.array().cast(dtype)
        return F.array(*[literal(v, dtype.elementType) for v in value])
    if isinstance(dtype, StructType):
        return F.struct(*[literal(v, f.dataType).alias(f.name) for v, f in zip(value, dtype.fields)])
    return F.lit(value).cast(dtype)


def literal_table(spark: SparkSession, rows, schema: StructType) -> DataFrame:
    """A DataFrame holding ``rows`` (tuples in ``schema`` order) with exactly ``schema``."""
    structs = [F.struct(*[literal(v, f.dataType).alias(f.name)
                          for v, f in zip(row, schema.fields)]) for row in rows]
    if not structs:
        empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        return spark.range(1).select(F.inline(F.array(empty))).limit(0)
    return spark.range(1).select(F.inline(F.array(*structs)))
