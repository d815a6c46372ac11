"""Where the named analyses publish for a given input folder."""

import hashlib
import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from cohortlens import __version__
from cohortlens.session import results_dir
from cohortlens.sources.literal import literal_table
from cohortlens.sources.published import latest_commit, new_version, publish, read_published
from cohortlens.sources.tables import INPUT_FORMAT_CONF, RAW_TABLES

FILES_SCHEMA = StructType([StructField("path", StringType()), StructField("modificationTime", TimestampType()),
                           StructField("length", LongType())])
SEEN_FILES = "seen_files"


def input_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, modificationTime, length`` of every file of the folder's raw tables. Files are listed,
    not read."""
    kind = spark.conf.get(INPUT_FORMAT_CONF, "parquet")
    listed = [literal_table(spark, [], FILES_SCHEMA)]
    for name in RAW_TABLES:
        try:
            listed.append(spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                          .load(f"{folder.rstrip('/')}/{name}.{kind}").select("path", "modificationTime", "length"))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
    return reduce(DataFrame.unionByName, listed)


def input_fingerprint(spark: SparkSession, folder: str) -> str:
    """A short text that changes when any file of the folder's raw tables is added, removed or
    replaced."""
    one = F.conv(F.substring(F.sha2(F.concat_ws("|", "path", F.unix_micros("modificationTime"), "length"), 256), 1, 12), 16, 10)
    files, total = input_files(spark, folder).agg(F.count(F.lit(1)), F.sum(one.cast("decimal(38,0)"))).first()
    return f"{files}-{total}"


def _folder_for(spark: SparkSession, folder: str, told_apart_by: str = "") -> str:
    tag = hashlib.sha1(f"{folder}\n{told_apart_by}".encode("utf-8")).hexdigest()[:10]
    return f"{results_dir(spark)}/{os.path.basename(folder) or 'input'}-{tag}/v{__version__}"


def output_root(spark: SparkSession, folder: str) -> str:
    """A results folder of its own for each input and library version, under the session's results
    folder. The input is known by its path and its files, so results of files that have been replaced
    are never taken for those of the new ones."""
    clean = folder.rstrip("/")
    return _folder_for(spark, clean, input_fingerprint(spark, clean))


def growing_root(spark: SparkSession, folder: str) -> str:
    """Where jobs that continue from their last run keep results and progress for ``folder``.

    The place stays the same while files are only added. If a file seen before has changed or gone,
    what was made of it can't be taken back, so the jobs start afresh in a new place."""
    base = _folder_for(spark, folder.rstrip("/"))
    listed = input_files(spark, folder).persist()
    seen = latest_commit(spark, base, SEEN_FILES)
    place = None
    if seen is not None:
        before = read_published(spark, base, SEEN_FILES, FILES_SCHEMA, fmt="parquet")
        if before.join(listed, FILES_SCHEMA.fieldNames(), "left_anti").isEmpty():
            place = seen["batches"][0]
    n = listed.count()
    if place is None or n != seen["rows"]:
        place = place or new_version()
        publish(listed, base, SEEN_FILES, fmt="parquet", rows=n, batches=[place])
    listed.unpersist()
    return f"{base}/since-{place}"
