"""Starting a streaming job over Parquet files and running it to the end of its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def as_glob(path: str) -> str:
    """The same path written as a glob. File stream sources take directories and globs
    only; a one-character class on the last character turns the path of a single file (or
    folder) into a glob that matches exactly it."""
    clean = path.rstrip("/")
    if any(ch in clean for ch in "*?[{"):
        return clean
    return f"{clean[:-1]}[{clean[-1]}]"


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int = None) -> DataFrame:
    """Parquet files under ``path`` (a folder, a glob or one file) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_glob(path))


def run_to_end(writer, checkpoint: str):
    """Process everything available now (in as many micro-batches as the source allows),
    then stop. The checkpoint records progress, so a later call continues from there."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
