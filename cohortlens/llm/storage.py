"""Reading corpus tables and keeping intermediate ones."""

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import shared_dir


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_paths = WeakKeyDictionary()                      # where each kept table lies


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def keep(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` once, as compressed Parquet under the cluster's shared folder, and return
    the written table: later steps neither recompute it nor lose it with an executor.

    The tables stay under ``<spark.checkpoint.dir>/corpus-work`` because the results returned
    to callers read them lazily; expire that folder as any other scratch space.

    With ``free_shuffles`` the shuffle files of this write go as soon as it ends. Otherwise they
    stay until a garbage collection finds them unused, beside those of the steps that follow."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-work/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES, None)
    if free_shuffles:
        spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if free_shuffles:
            spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)
    kept = spark.read.schema(df.schema).parquet(path)
    _paths[kept] = path
    return kept


def discard(kept: DataFrame) -> None:
    """Remove a table that :func:`keep` has written in this process, once everything made from it is
    written too."""
    path = kept.sparkSession._jvm.org.apache.hadoop.fs.Path(_paths.pop(kept))
    path.getFileSystem(kept.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
