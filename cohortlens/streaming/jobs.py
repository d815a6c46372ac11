"""The streaming jobs.

* symptom counts -- running mentions and distinct reports per term;
* weekly reports -- rows, distinct reports and death reports per received week, late rows
  included, with unreadable dates sent to a side table;
* death alerts -- one alert per report that any version marks as died;
* report upsert -- the latest version of every report.

Distinct counts come from streaming de-duplication: the de-duplicated branch and the raw
branch are unioned and summed in one aggregation, so one query and one state store answer
both. Small results (terms, weeks) are emitted whole each micro-batch; per-report results are
merged into the published table with operations that are idempotent (``min``, ``max``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import parse_mdy_date
from cohortlens.functions.flags import flag_set
from cohortlens.functions.missing import is_missing
from cohortlens.operators.mentions import SLOTS_5
from cohortlens.operators.upsert import (merge_latest, merge_rows, read_latest_table, touched_rows,
                                         unmerged)
from cohortlens.plans.trends import week_start
from cohortlens.sources.published import append_batch, publish, read_appended, read_published
from cohortlens.sources.schemas import REPORTS_SCHEMA, SYMPTOMS_SCHEMA
from cohortlens.streaming.runner import run_to_end, stream_parquet
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

SYMPTOM_COUNTS_SCHEMA = StructType([StructField("symptom", StringType()),
                                    StructField("mentions", LongType()),
                                    StructField("reports", LongType())])
WEEKLY_SCHEMA = StructType([StructField("week", DateType()), StructField("rows", LongType()),
                            StructField("reports", LongType()),
                            StructField("death_reports", LongType())])
ALERTS_SCHEMA = StructType([StructField("VAERS_ID", LongType()),
                            StructField("first_received", DateType())])


def _checkpoint(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/streams/{name}/checkpoint"


def _replace_each_batch(root: str, name: str, fmt: str = "parquet"):
    """foreachBatch sink publishing the micro-batch's (complete) result as the new table."""
    def write(batch: DataFrame, epoch: int):
        publish(batch, root, name, fmt=fmt, batches=[f"epoch-{epoch}"])
    return write


# --- running symptom counts --------------------------------------------------------------

def symptom_count_stream(symptoms: DataFrame) -> DataFrame:
    """Per term: mentions (every non-missing slot of every row) and distinct reports."""
    mentions = (symptoms.select("VAERS_ID", F.explode(F.array(*SLOTS_5)).alias("symptom"))
                .where(~is_missing("symptom")))
    every = mentions.select("symptom", F.lit(1).alias("m"), F.lit(0).alias("r"))
    first = (mentions.dropDuplicates(["symptom", "VAERS_ID"])
             .select("symptom", F.lit(0).alias("m"), F.lit(1).alias("r")))
    return (every.unionByName(first).groupBy("symptom")
            .agg(F.sum("m").cast("long").alias("mentions"), F.sum("r").cast("long").alias("reports")))


def run_symptom_counts(spark: SparkSession, source: str, root: str,
                       max_files_per_trigger: int = None, name: str = "symptom_counts") -> DataFrame:
    stream = stream_parquet(spark, source, SYMPTOMS_SCHEMA, max_files_per_trigger)
    writer = (symptom_count_stream(stream).writeStream.outputMode("complete")
              .foreachBatch(_replace_each_batch(root, name)))
    run_to_end(writer, _checkpoint(root, name))
    return read_published(spark, root, name, SYMPTOM_COUNTS_SCHEMA, fmt="parquet")


# --- weekly report counts ----------------------------------------------------------------

def weekly_report_stream(reports: DataFrame) -> DataFrame:
    dated = reports.select("VAERS_ID", week_start(parse_mdy_date("RECVDATE")).alias("week"),
                           flag_set("DIED").alias("died")).where(F.col("week").isNotNull())
    rows = dated.select("week", F.lit(1).alias("n"), F.lit(0).alias("r"), F.lit(0).alias("d"))
    ids = (dated.dropDuplicates(["week", "VAERS_ID"])
           .select("week", F.lit(0).alias("n"), F.lit(1).alias("r"), F.lit(0).alias("d")))
    deaths = (dated.where("died").dropDuplicates(["week", "VAERS_ID"])
              .select("week", F.lit(0).alias("n"), F.lit(0).alias("r"), F.lit(1).alias("d")))
    return (rows.unionByName(ids).unionByName(deaths).groupBy("week")
            .agg(F.sum("n").cast("long").alias("rows"), F.sum("r").cast("long").alias("reports"),
                 F.sum("d").cast("long").alias("death_reports")))


def run_weekly_reports(spark: SparkSession, source: str, root: str,
                       max_files_per_trigger: int = None, name: str = "weekly_reports") -> DataFrame:
    """Weekly counts (every late row still updates its week: no watermark drops state) and
    a side table of rows whose received date cannot be read, written by the file sink's
    exactly-once log."""
    stream = stream_parquet(spark, source, REPORTS_SCHEMA, max_files_per_trigger)
    main = (weekly_report_stream(stream).writeStream.outputMode("complete")
            .foreachBatch(_replace_each_batch(root, name)))
    run_to_end(main, _checkpoint(root, name))
    unreadable = stream.where(parse_mdy_date("RECVDATE").isNull())
    side = (unreadable.writeStream.outputMode("append").format("parquet")
            .option("path", f"{root.rstrip('/')}/{name}_unreadable_dates"))
    run_to_end(side, _checkpoint(root, f"{name}_unreadable_dates"))
    return read_published(spark, root, name, WEEKLY_SCHEMA, fmt="parquet")


# --- death alerts ------------------------------------------------------------------------

def death_alert_stream(reports: DataFrame) -> DataFrame:
    """Per report with a died row: the earliest readable received date seen so far."""
    return (reports.where(flag_set("DIED"))
            .select("VAERS_ID", parse_mdy_date("RECVDATE").alias("received"))
            .groupBy("VAERS_ID").agg(F.min("received").alias("first_received")))


def _earliest(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("VAERS_ID").agg(F.min("first_received").alias("first_received"))


def _merge_alerts(root: str, name: str):
    """Per micro-batch: append the ids never alerted before to the alert log (once per
    epoch, so a replay appends nothing), then fold the batch's earliest dates into the
    one-row-per-report alert table, of which only the id ranges in the batch are rewritten."""
    def write(updates: DataFrame, epoch: int):
        if not unmerged(updates.sparkSession, root, name, [str(epoch)], sequential=True):
            return
        updates = updates.persist()
        known = touched_rows(updates, root, name, ALERTS_SCHEMA)
        append_batch(updates.join(known.select("VAERS_ID"), "VAERS_ID", "left_anti"), root, f"{name}_log", f"epoch-{epoch}")
        merge_rows(updates, [str(epoch)], root, name, ALERTS_SCHEMA, _earliest, sequential=True)
        updates.unpersist()
    return write


def read_alert_log(spark: SparkSession, root: str, name: str = "death_alerts") -> DataFrame:
    """The append-only log: one row per report, in the micro-batch that first alerted it."""
    return read_appended(spark, root, f"{name}_log", ALERTS_SCHEMA)


def run_death_alerts(spark: SparkSession, source: str, root: str,
                     max_files_per_trigger: int = None, name: str = "death_alerts") -> DataFrame:
    """One alert row per report id, whichever versions or repeats arrive, across restarts."""
    stream = stream_parquet(spark, source, REPORTS_SCHEMA, max_files_per_trigger)
    writer = (death_alert_stream(stream).writeStream.outputMode("update")
              .foreachBatch(_merge_alerts(root, name)))
    run_to_end(writer, _checkpoint(root, name))
    return read_latest_table(spark, root, name, ALERTS_SCHEMA)


# --- latest-version upsert ---------------------------------------------------------------

def _merge_latest(root: str, name: str):
    def write(batch: DataFrame, epoch: int):
        merge_latest(batch.sparkSession, [(str(epoch), batch)], root, name, REPORTS_SCHEMA,
                     sequential=True)
    return write


def run_report_upsert(spark: SparkSession, source: str, root: str,
                      max_files_per_trigger: int = None, name: str = "latest_reports_stream") -> DataFrame:
    """Merge each micro-batch into the latest-version table, rewriting only the id ranges the
    batch touches; replays merge to the same table because the choice of version is a
    ``max`` and each epoch is logged once merged."""
    stream = stream_parquet(spark, source, REPORTS_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.outputMode("append").foreachBatch(_merge_latest(root, name))
    run_to_end(writer, _checkpoint(root, name))
    return read_latest_table(spark, root, name, REPORTS_SCHEMA)
