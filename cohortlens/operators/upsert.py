"""Merging batches of rows into a table kept per report, such as the latest version of each.

The table is split into id ranges (``part = VAERS_ID div width``). Each merge reads only the
parts its batch touches, combines their old and new rows (to the latest version per report,
or to sums), and writes just those parts into a new version folder; the commit record carries the manifest
that maps every part to the folder holding its current rows. New reports carry new ids, so
most merges touch only the newest parts and the cost of a merge follows the batch, not the
table. Nothing is rewritten in place or deleted: a merge that stops before its commit leaves
an unreferenced folder and the previous table in force, and the batch ids in the commit make
a rerun skip what is already merged.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.operators.versions import latest_versions
from cohortlens.sources.literal import literal_table
from cohortlens.sources.published import commit, latest_commit, new_version, version_path

DEFAULT_PART_WIDTH = 100_000


def _manifest(record) -> dict:
    return {p["part"]: p["path"] for p in (record["parts"] or [])} if record is not None else {}


def read_latest_table(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """The current table: the folders its newest commit lists, one per part."""
    paths = list(_manifest(latest_commit(spark, root, name)).values())
    if not paths:
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths)


def merge_latest(spark: SparkSession, batches, root: str, name: str, schema: StructType,
                 key: str = "VAERS_ID", part_width: int = DEFAULT_PART_WIDTH,
                 sequential: bool = False) -> bool:
    """Merge the not-yet-merged ``(batch_id, DataFrame)`` pairs into table ``name`` under
    ``root``, keeping the latest version of each report; returns whether anything was merged."""
    pending = dict(batches)
    new = unmerged(spark, root, name, pending, sequential)
    if not new:
        return False
    columns = schema.fieldNames()
    rows = reduce(DataFrame.unionByName, [pending[b].select(*columns) for b in new])
    merge_rows(rows, new, root, name, schema, latest_versions, key, part_width, sequential)
    return True


def unmerged(spark: SparkSession, root: str, name: str, batch_ids, sequential: bool = False) -> list:
    """The ids of ``batch_ids`` that table ``name`` does not hold yet. With ``sequential`` the ids
    are increasing integers (micro-batch numbers), and any id at or below the latest one merged
    counts as merged."""
    done = merged_batches(spark, root, name)
    if sequential:
        last = max((int(b) for b in done), default=-1)
        return [b for b in batch_ids if int(b) > last]
    return [b for b in batch_ids if b not in done]


def _part(key: str, part_width: int):
    return F.floor(F.col(key) / F.lit(part_width)).cast("long")


def touched_rows(rows: DataFrame, root: str, name: str, schema: StructType, key: str = "VAERS_ID",
                 part_width: int = DEFAULT_PART_WIDTH) -> DataFrame:
    """The stored rows of table ``name`` in the id ranges that ``rows`` touch."""
    spark = rows.sparkSession
    manifest = _manifest(latest_commit(spark, root, name))
    # The touched part numbers: at most one per id range in the batch.
    touched = [r["part"] for r in rows.select(_part(key, part_width).alias("part")).distinct().collect()]
    old = [manifest[p] for p in touched if p in manifest]
    return spark.read.schema(schema).parquet(*old) if old else literal_table(spark, [], schema)


def merge_rows(rows: DataFrame, batch_ids, root: str, name: str, schema: StructType, combine,
               key: str = "VAERS_ID", part_width: int = DEFAULT_PART_WIDTH, sequential: bool = False) -> None:
    """Add ``rows``, which hold the batches ``batch_ids``, to table ``name``. ``combine`` turns all
    old and new rows of an id range into the ones to keep, in any order of batches.

    Batch ids are remembered in the commit record; with ``sequential`` only the latest one, so the
    record stays one id long however long a stream runs.
    """
    spark = rows.sparkSession
    record = latest_commit(spark, root, name)
    manifest = _manifest(record)
    rows = rows.persist()                         # read for its part numbers and again for the merge
    merged = rows.unionByName(touched_rows(rows, root, name, schema, key, part_width))
    version = new_version()
    out = version_path(root, name, version)
    # One task and one file for each part, which holds a bounded range of ids.
    part = _part(key, part_width)
    combine(merged).withColumn("part", part).repartition("part").write.partitionBy("part").parquet(out)
    touched = [r["part"] for r in rows.select(part.alias("part")).distinct().collect()]
    rows.unpersist()
    manifest.update({p: f"{out}/part={p}" for p in touched})
    done = set(record["batches"] or []) if record is not None else set()
    ids = {str(max(int(b) for b in batch_ids))} if sequential else done | set(batch_ids)
    commit(spark, root, name, version, "parquet", batches=sorted(ids), parts=manifest)


def merged_batches(spark: SparkSession, root: str, name: str) -> set:
    record = latest_commit(spark, root, name)
    return set(record["batches"] or []) if record is not None else set()
