"""Keeping the dashboard's top-symptom table current while the three report tables keep growing.

The table counts joined rows: every vaccine row of a report with every report row and every filled
symptom slot. A new row therefore changes counts that earlier rows of the other tables take part in.
The job keeps, for each report, how many rows it has of each kind (:data:`COUNTS_SCHEMA`). A
micro-batch reads these only for the id ranges it touches, computes the mentions of its reports
before and after, and passes on the difference. The cube of mentions by cohort, age band and term
takes that difference up, and the ranked table follows from the small cube.

Cube, ranked table and counts each remember the micro-batch they last took in, in this order. If a
run stops in between, the repeated micro-batch finds the counts still as they were before it, and
whatever has taken it in already is left alone.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from cohortlens.functions.age import age_band, parse_age
from cohortlens.functions.cohort import cohort_of
from cohortlens.operators.mentions import SLOTS_4
from cohortlens.operators.upsert import merge_rows, touched_rows, unmerged
from cohortlens.plans.publish import TOP_SYMPTOMS, read_top_symptoms
from cohortlens.plans.symptom_tables import top_symptoms_from_cube
from cohortlens.sources.expiry import expire_versions
from cohortlens.sources.literal import literal_table
from cohortlens.sources.published import NotPublishedError, publish, read_published
from cohortlens.sources.schemas import REPORTS_SCHEMA, SYMPTOMS_SCHEMA, VACCINES_SCHEMA
from cohortlens.streaming.runner import run_to_end, stream_parquet

# ``value`` is a vaccine row's cohort, a report row's age band or a symptom slot's term.
COUNTS_SCHEMA = StructType([StructField("VAERS_ID", LongType()), StructField("kind", StringType()),
                            StructField("value", StringType()), StructField("n", LongType())])
CUBE_SCHEMA = StructType([StructField("cohort", StringType()), StructField("age_band", StringType()),
                          StructField("symptom", StringType()), StructField("mentions", LongType())])
COUNTS, CUBE = "dashboard_counts", "dashboard_cube"
VERSIONS_KEPT = 3


def counted_rows(vaccines: DataFrame, reports: DataFrame, symptoms: DataFrame) -> DataFrame:
    """Every row that can take part in a joined row, as a count of 1. Works on streams too."""
    one = lambda rows, kind, value: rows.select("VAERS_ID", F.lit(kind).alias("kind"), value.alias("value"), F.lit(1).cast("long").alias("n"))
    cohorts = vaccines.select("VAERS_ID", cohort_of().alias("cohort")).where(F.col("cohort").isNotNull())
    ages = reports.select("VAERS_ID", parse_age("CAGE_YR").alias("age")).where(F.col("age").isNotNull())
    slots = symptoms.select("VAERS_ID", F.explode(F.array(*SLOTS_4)).alias("symptom"))
    return reduce(DataFrame.unionByName, [one(cohorts, "vaccine", F.col("cohort")), one(ages, "report", age_band("age")),
                                          one(slots, "slot", F.col("symptom"))])


def summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("VAERS_ID", "kind", "value").agg(F.sum("n").alias("n"))


def changed_mentions(before: DataFrame, new: DataFrame) -> DataFrame:
    """How the cube changes when the counts ``new`` join the counts ``before`` of the same reports."""
    own = before.join(new.select("VAERS_ID").distinct(), "VAERS_ID", "left_semi")
    states = (own.withColumn("sign", F.lit(-1)).unionByName(summed(own.unionByName(new)).withColumn("sign", F.lit(1))))
    side = lambda kind, value, n: (states.where(F.col("kind") == kind)
                                   .select("VAERS_ID", "sign", F.col("value").alias(value), F.col("n").alias(n)))
    joined = (side("vaccine", "cohort", "n_vax").join(side("report", "age_band", "n_rep"), ["VAERS_ID", "sign"])
              .join(side("slot", "symptom", "n_slot"), ["VAERS_ID", "sign"]))
    return (joined.groupBy("cohort", "age_band", "symptom")
            .agg(F.sum(F.col("sign") * F.col("n_vax") * F.col("n_rep") * F.col("n_slot")).alias("mentions"))
            .where(F.col("mentions") != 0))


def _stored_cube(spark: SparkSession, root: str) -> DataFrame:
    try:
        return read_published(spark, root, CUBE, CUBE_SCHEMA, fmt="parquet")
    except NotPublishedError:
        return literal_table(spark, [], CUBE_SCHEMA)


def _take_in(root: str):
    def write(batch: DataFrame, epoch: int):
        spark, number = batch.sparkSession, [str(epoch)]
        new = summed(batch).persist()
        if unmerged(spark, root, CUBE, number, sequential=True):
            change = changed_mentions(touched_rows(new, root, COUNTS, COUNTS_SCHEMA), new)
            cube = (_stored_cube(spark, root).unionByName(change).groupBy("cohort", "age_band", "symptom")
                    .agg(F.sum("mentions").alias("mentions")))
            publish(cube, root, CUBE, fmt="parquet", batches=number)
        if unmerged(spark, root, TOP_SYMPTOMS, number, sequential=True):
            top = top_symptoms_from_cube(_stored_cube(spark, root))
            publish(top.repartition("cohort", "age_band"), root, TOP_SYMPTOMS, partition_by=("cohort", "age_band"), batches=number)
        if unmerged(spark, root, COUNTS, number, sequential=True):
            merge_rows(new, number, root, COUNTS, COUNTS_SCHEMA, summed, sequential=True)
        new.unpersist()
        for name in (CUBE, TOP_SYMPTOMS, COUNTS):
            expire_versions(spark, root, name, keep=VERSIONS_KEPT)
    return write


def run_dashboard_refresh(spark: SparkSession, vaccines: str, symptoms: str, reports: str, root: str,
                          max_files_per_trigger: int = None) -> DataFrame:
    """Take in everything that has arrived in the three folders and return the current table."""
    read = lambda path, schema: stream_parquet(spark, path, schema, max_files_per_trigger)
    rows = counted_rows(read(vaccines, VACCINES_SCHEMA), read(reports, REPORTS_SCHEMA), read(symptoms, SYMPTOMS_SCHEMA))
    run_to_end(rows.writeStream.outputMode("append").foreachBatch(_take_in(root)), f"{root.rstrip('/')}/streams/dashboard/checkpoint")
    return read_top_symptoms(spark, root)
