"""Published results: all-or-nothing replacement.

A result named ``name`` under ``root`` is a set of immutable versions::

    <root>/<name>/data/version=<id>/...   the files of one run, written by Spark
    <root>/<name>/_commits/               one JSON record per completed run

A run writes its files into a new version folder and, only after Spark has committed them,
appends its commit record. Readers take the newest committed version, so a run that stops
midway leaves the previous result in place (or no result), never a partial one, and a
rerun simply becomes the newest version. Older versions stay until they are expired
(:mod:`cohortlens.sources.expiry`).
"""

import time
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cohortlens.sources.csv_io import WRITE_OPTIONS, read_csv
from cohortlens.sources.literal import literal_table

COMMIT_SCHEMA = StructType([
    StructField("version", StringType()), StructField("format", StringType()),
    StructField("rows", LongType()), StructField("committed_at", StringType()),
    StructField("batches", ArrayType(StringType())),
    StructField("parts", ArrayType(StructType([StructField("part", LongType()),
                                               StructField("path", StringType())]))),
    StructField("buckets", LongType()), StructField("key", StringType()), StructField("columns", StringType()),
])


class NotPublishedError(FileNotFoundError):
    pass


# The versions that this process has committed, for each result; only these may be removed again.
_written = defaultdict(list)


def written_here(root: str, name: str) -> list[str]:
    return _written[root.rstrip("/"), name]


def _new_version() -> str:
    # Sortable by time first, unique by the random suffix.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def version_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/data/version={version}"


def publish(df: DataFrame, root: str, name: str, fmt: str = "csv", partition_by=(),
            rows: int = None, batches=None) -> str:
    """Write ``df`` as a new version of result ``name`` and commit it; return the version.
    ``batches`` optionally records which input batches the version contains."""
    spark = df.sparkSession
    version = _new_version()
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version_path(root, name, version))
    commit(spark, root, name, version, fmt, rows=rows, batches=batches)
    return version


def new_version() -> str:
    return _new_version()


def commit(spark: SparkSession, root: str, name: str, version: str, fmt: str, rows: int = None,
           batches=None, parts=None, buckets: int = None, key: str = None, columns: str = None) -> None:
    """Append the commit record that makes ``version`` the newest committed one. ``parts``
    optionally maps part numbers to the folders holding them (for results assembled from
    folders of several versions); ``buckets``, ``key`` and ``columns`` describe a bucketed table."""
    record = literal_table(
        spark, [(version, fmt, rows, time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()),
                 sorted(batches) if batches is not None else None,
                 [(k, v) for k, v in sorted(parts.items())] if parts is not None else None,
                 buckets, key, columns)],
        COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{name}/_commits")
    written_here(root, name).append(version)


def latest_commit(spark: SparkSession, root: str, name: str):
    """The newest commit record of ``name`` (a Row), or None when it was never published.
    The commit log holds one small record per run, so reading it is cheap."""
    path = f"{root.rstrip('/')}/{name}/_commits"
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(path)
        return commits.orderBy(F.col("version").desc()).limit(1).first()
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise


def is_published(spark: SparkSession, root: str, name: str) -> bool:
    return latest_commit(spark, root, name) is not None


def latest_version(spark: SparkSession, root: str, name: str) -> str:
    """The newest committed version of ``name``."""
    commit = latest_commit(spark, root, name)
    if commit is None:
        raise NotPublishedError(f"{name} has never been published under {root}")
    return commit["version"]


def read_published(spark: SparkSession, root: str, name: str, schema: StructType,
                   fmt: str = "csv") -> DataFrame:
    """The newest committed version of ``name``. ``schema`` lists the file columns followed
    by any partition columns; filters on partition columns prune folders at planning time."""
    path = version_path(root, name, latest_version(spark, root, name))
    if fmt == "csv":
        return read_csv(spark, path, schema, base_path=path)
    return spark.read.schema(schema).option("basePath", path).format(fmt).load(path)


# --- append-only results ------------------------------------------------------------------

def is_committed(spark: SparkSession, root: str, name: str, batch_id: str) -> bool:
    """Whether batch ``batch_id`` is already committed to ``name`` (a filtered scan of the
    commit log; nothing but the answer comes back)."""
    path = f"{root.rstrip('/')}/{name}/_commits"
    try:
        hits = (spark.read.schema(COMMIT_SCHEMA).json(path)
                .where(F.array_contains("batches", batch_id)).limit(1).count())
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return False
        raise
    return hits > 0


def append_batch(df: DataFrame, root: str, name: str, batch_id: str, fmt: str = "parquet") -> bool:
    """Append ``df`` to the append-only result ``name`` as batch ``batch_id``, unless that
    batch is already committed (a replay). Returns whether anything was written."""
    if is_committed(df.sparkSession, root, name, batch_id):
        return False
    publish(df, root, name, fmt=fmt, batches=[batch_id])
    return True


def read_appended(spark: SparkSession, root: str, name: str, schema: StructType,
                  fmt: str = "parquet", batch_id: str = None) -> DataFrame:
    """Every committed batch of an append-only result (the first commit of each batch id), or only
    the batch ``batch_id``."""
    path = f"{root.rstrip('/')}/{name}/_commits"
    try:
        commits = (spark.read.schema(COMMIT_SCHEMA).json(path)
                   .select("version", F.explode("batches").alias("b"))
                   .where(F.lit(True) if batch_id is None else F.col("b") == batch_id)
                   .groupBy("b").agg(F.min("version").alias("version")).collect())
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            commits = []
        else:
            raise
    paths = [version_path(root, name, r["version"]) for r in commits]
    if not paths:
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).format(fmt).load(paths)
