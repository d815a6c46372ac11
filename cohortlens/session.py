"""Session-level settings the library reads.

The library never invents storage locations on its own. Intermediate tables that cut lineage
and published results live under the shared folder the cluster names in
``spark.checkpoint.dir``; a different results folder can be named with
``cohortlens.results.dir``.
"""

import uuid

from pyspark.sql import SparkSession

RESULTS_CONF = "cohortlens.results.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir``, or else the folder
    already given to ``SparkContext.setCheckpointDir``."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach "
            "(HDFS, object store or a shared mount) before running jobs that persist tables")
    return d.rstrip("/")


def results_dir(spark: SparkSession) -> str:
    """Where the named analyses publish: ``cohortlens.results.dir``, else
    ``<spark.checkpoint.dir>/cohortlens-results``."""
    d = spark.conf.get(RESULTS_CONF, None)
    return d.rstrip("/") if d else shared_dir(spark) + "/cohortlens-results"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write to the shared folder named in
    ``spark.checkpoint.dir`` and return that folder."""
    folder = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df):
    """Checkpoint ``df`` to the shared folder and return the checkpointed DataFrame.

    The rows are persisted first so the checkpoint writes what was computed instead of
    computing the plan a second time; the persisted copy is released once the checkpoint
    files exist. The result survives the loss of any executor.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def write_once(df, name: str):
    """Write ``df`` as Parquet under the shared folder and return the written table, for large
    tables that later steps read a few columns of."""
    path = f"{shared_dir(df.sparkSession)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cluster_settings(input_bytes: int, total_cores: int,
                     target_partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Spark settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions start at about one per ``target_partition_bytes`` of input (never
    fewer than two waves of tasks); adaptive execution then coalesces small partitions,
    splits skewed ones in joins and turns joins into broadcasts only when the measured
    size of one side is below the broadcast threshold.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
    }
