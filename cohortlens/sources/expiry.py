"""Removing old versions of published results.

A reader that needs a version for longer opens it (:class:`OpenVersion`), which leaves a small marker
file beside the result. Expiry first marks a version as expired and only then looks for such readers;
a reader first leaves its marker and only then looks whether the version is expired. Whichever comes
second sees the other, so no version goes while it is read, and none is opened that is on its way out.

Only versions that this process has written are ever removed. Those of earlier runs stay until the
storage's own rules for old files take them.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.sources.csv_io import read_csv
from cohortlens.sources.published import COMMIT_SCHEMA, NotPublishedError, version_path, written_here


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def _mark(spark: SparkSession, path: str) -> None:
    fs, file = _file_system(spark, path)
    fs.create(file, True).close()


def _unmark(spark: SparkSession, path: str) -> None:
    fs, file = _file_system(spark, path)
    fs.delete(file, False)


def _marks(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _file_system(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []


class OpenVersion:
    """A version that a reader keeps open: expiry leaves it alone until :meth:`close`, or for
    ``hours`` if the reader is lost. Also works in a ``with`` statement."""

    def __init__(self, spark: SparkSession, root: str, name: str, version: str, hours: float = 24):
        self.spark, self.path = spark, version_path(root, name, version)
        self._marker = f"{root.rstrip('/')}/{name}/_open/{version}_{int(time.time() + hours * 3600)}_{uuid.uuid4().hex}"
        _mark(spark, self._marker)
        if version in _marks(spark, f"{root.rstrip('/')}/{name}/_expired"):
            self.close()
            raise NotPublishedError(f"version {version} of {name} has expired")

    def read(self, schema: StructType, fmt: str = "csv") -> DataFrame:
        if fmt == "csv":
            return read_csv(self.spark, self.path, schema, base_path=self.path)
        return self.spark.read.schema(schema).option("basePath", self.path).format(fmt).load(self.path)

    def close(self) -> None:
        _unmark(self.spark, self._marker)

    def __enter__(self):
        return self

    def __exit__(self, *error):
        self.close()


def _open_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    marks = [m.rsplit("_", 2) for m in _marks(spark, f"{root.rstrip('/')}/{name}/_open")]
    return sorted({version for version, until, _ in marks if int(until) > time.time()})


def versions(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The commit records of the versions that can be read, in no order."""
    expired = _marks(spark, f"{root.rstrip('/')}/{name}/_expired")
    commits = spark.read.schema(COMMIT_SCHEMA).json(f"{root.rstrip('/')}/{name}/_commits")
    return commits.where(~F.col("version").isin(expired)) if expired else commits


def expire_versions(spark: SparkSession, root: str, name: str, keep: int = 2) -> list[str]:
    """Remove what this process has written of result ``name``, except for the ``keep`` newest
    versions, those that are open, and files that a version which stays still refers to. Returns the
    versions removed. After a stop halfway, the next call removes the rest."""
    if keep < 1:
        raise ValueError("the newest version always stays")
    candidates = written_here(root, name)
    if len(candidates) <= keep:
        return []
    newest = [r["version"] for r in versions(spark, root, name).select("version").orderBy(F.col("version").desc()).limit(keep).collect()]
    needed = _needed(spark, root, name, newest)
    old = [v for v in candidates if v not in needed]
    expired = f"{root.rstrip('/')}/{name}/_expired"
    for version in old:
        _mark(spark, f"{expired}/{version}")
    needed = _needed(spark, root, name, _open_versions(spark, root, name)) if old else set()
    for version in old:
        if version in needed:
            _unmark(spark, f"{expired}/{version}")
            continue
        fs, data = _file_system(spark, version_path(root, name, version))
        fs.delete(data, True)
        candidates.remove(version)
    return [v for v in old if v not in needed]


def _needed(spark: SparkSession, root: str, name: str, read: list[str]) -> set[str]:
    """The versions ``read`` and those that hold files which these refer to."""
    if not read:
        return set()
    commits = spark.read.schema(COMMIT_SCHEMA).json(f"{root.rstrip('/')}/{name}/_commits").where(F.col("version").isin(*read))
    holding = commits.select(F.explode("parts.path").alias("path")).select(F.regexp_extract("path", "/version=([^/]+)/", 1)).distinct()
    return {*read, *(r[0] for r in holding.collect())}
