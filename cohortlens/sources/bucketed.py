"""Published tables in buckets, which joins and groupings by the bucket column read without a shuffle.

The files lie in version folders like those of every published result. What Spark must know of the
buckets is kept in the session's catalog, in a table named after the version; a session that doesn't
have it yet gets it from the commit record.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.expiry import expire_versions
from cohortlens.sources.published import NotPublishedError, commit, latest_commit, new_version, version_path


def _catalog_name(name: str, version: str) -> str:
    return f"{name}_{version.replace('-', '_')}"


def publish_bucketed(df: DataFrame, root: str, name: str, key: str, buckets: int = None, keep: int = 2) -> str:
    """Write ``df`` as the new version of ``name`` in ``buckets`` by ``key`` (by default as many as
    the session's shuffle partitions), each sorted by ``key``; of the versions that this process wrote,
    the ``keep`` newest stay."""
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    version = new_version()
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", version_path(root, name, version)).saveAsTable(_catalog_name(name, version)))
    commit(spark, root, name, version, "parquet", buckets=buckets, key=key, columns=df.schema.toDDL())
    for old in expire_versions(spark, root, name, keep):
        spark.sql(f"DROP TABLE IF EXISTS {_catalog_name(name, old)}")
    return version


def read_bucketed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest version of ``name``."""
    made = latest_commit(spark, root, name)
    if made is None:
        raise NotPublishedError(f"{name} has never been published under {root}")
    table = _catalog_name(name, made["version"])
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} ({made['columns']}) USING parquet CLUSTERED BY ({made['key']}) SORTED BY ({made['key']}) "
                  f"INTO {made['buckets']} BUCKETS LOCATION '{version_path(root, name, made['version'])}'")
    return spark.table(table)
