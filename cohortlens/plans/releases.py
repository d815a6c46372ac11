"""Bringing the stored reports in line with a newly published release.

A release holds one row per report. Compared with the store it adds reports, changes some and
withdraws others. What it replaces or withdraws is kept in a history table. The changes are committed
first, then the history, then the release itself, each once for every release; a run that stops in
between is finished by the next one, and a release that equals the store changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cohortlens.sources.literal import literal_table
from cohortlens.sources.published import (NotPublishedError, append_batch, commit, is_committed, is_published, new_version,
                                          read_appended, read_published, version_path)
from cohortlens.sources.schemas import REPORTS_SCHEMA

STORE, CHANGES, HISTORY = "stored_reports", "release_changes", "replaced_reports"
CHANGES_SCHEMA = StructType([StructField("VAERS_ID", LongType()), StructField("change", StringType()),
                             StructField("changed_columns", ArrayType(StringType()))])
COMPARED_SCHEMA = StructType([*CHANGES_SCHEMA.fields, StructField("old", StructType([f for f in REPORTS_SCHEMA.fields if f.name != "VAERS_ID"]))])
HISTORY_SCHEMA = StructType([*REPORTS_SCHEMA.fields, StructField("change", StringType()), StructField("release", StringType())])


def stored_reports(spark: SparkSession, root: str) -> DataFrame:
    try:
        return read_published(spark, root, STORE, REPORTS_SCHEMA, fmt="parquet")
    except NotPublishedError:
        return literal_table(spark, [], REPORTS_SCHEMA)


def replaced_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every row that a release has replaced or withdrawn, with that release's name."""
    return read_appended(spark, root, HISTORY, HISTORY_SCHEMA)


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``VAERS_ID, change, changed_columns, old`` of every report that differs, NULLs being equal. ``old``
    holds the other columns of the old row. Both tables have one row per report."""
    columns = sorted(c for c in REPORTS_SCHEMA.fieldNames() if c != "VAERS_ID")
    row = lambda df, name: df.select("VAERS_ID", F.struct(*columns).alias(name))
    both = row(old, "old").join(row(new, "new"), "VAERS_ID", "full")
    differing = F.filter(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns)), lambda c: c.isNotNull())
    kept = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    return (both.select("VAERS_ID", change.alias("change"), F.when(kept, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"), "old")
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))


def first_changes(new: DataFrame) -> DataFrame:
    """The same for the first release, which adds all of its reports."""
    return new.select("VAERS_ID", F.lit("added").alias("change"), F.array().cast("array<string>").alias("changed_columns"))


def publish(spark: SparkSession, root: str, version: str, name: str) -> None:
    """Make ``version``, which holds the whole release ``name``, the stored reports."""
    commit(spark, root, STORE, version, "parquet", batches=[name])


def sync_release(release: DataFrame, root: str, name: str) -> DataFrame:
    """Make the store under ``root`` equal to ``release``, whose ``name`` tells it from others, and
    return what it changed. Doing the same release again returns the same and changes nothing."""
    spark = release.sparkSession
    release = release.select(*REPORTS_SCHEMA.fieldNames())
    old = stored_reports(spark, root)
    stored = is_committed(spark, root, STORE, name)
    if not stored:
        # The release may be costly to compute: it is written once, compared as written, and committed last.
        version = new_version()
        release.write.parquet(version_path(root, STORE, version))
        release = spark.read.schema(REPORTS_SCHEMA).parquet(version_path(root, STORE, version))
    compared = not is_committed(spark, root, CHANGES, name)
    if compared:
        append_batch(release_changes(old, release) if is_published(spark, root, STORE) else first_changes(release), root, CHANGES, name)
    changes = read_appended(spark, root, CHANGES, CHANGES_SCHEMA, batch_id=name)
    if not stored:
        if compared:
            gone = read_appended(spark, root, CHANGES, COMPARED_SCHEMA, batch_id=name).where("change != 'added'").select("VAERS_ID", "old.*", "change")
        else:                                     # an earlier run stopped here, maybe one that kept no old rows with the changes
            gone = old.join(changes.where("change != 'added'").select("VAERS_ID", "change"), "VAERS_ID")
        append_batch(gone.withColumn("release", F.lit(name)).select(*HISTORY_SCHEMA.fieldNames()), root, HISTORY, name)
        publish(spark, root, version, name)
    return changes
