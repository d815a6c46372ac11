"""Outcome counts: deaths, vaccine rows, life-threatening illnesses and age-group sizes.

Distinct-report counts are written as semi-joins over de-duplicated ``(VAERS_ID, group)``
pairs instead of ``count(DISTINCT)`` over the joined fan-out: a report's death is counted once
however many vaccine and symptom rows it has, and no joined row is ever materialised.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.age import BAND_NAMES, age_band, parse_age
from cohortlens.functions.cohort import cohort_filter, cohort_of
from cohortlens.functions.flags import flag_set
from cohortlens.functions.percent import format_percent, round_percent
from cohortlens.sources.literal import literal_table
from pyspark.sql.types import StringType, StructField, StructType

BAND_SCHEMA = StructType([StructField("age_band", StringType())])


def covid_rows(vaccines: DataFrame, vax_type: str = "COVID19") -> DataFrame:
    return vaccines.where(F.col("VAX_TYPE") == vax_type)


def covid_cohort_reports(vaccines: DataFrame) -> DataFrame:
    """Distinct ``(VAERS_ID, cohort)`` of COVID-19 vaccine rows in the three cohorts."""
    return (vaccines.where((F.col("VAX_TYPE") == "COVID19") & cohort_filter())
            .select("VAERS_ID", cohort_of().alias("cohort")).distinct())


def death_reports(vaccines, symptoms, reports, group="VAX_MANU") -> DataFrame:
    """Distinct ``(VAERS_ID, group)`` pairs of joined COVID-19 rows with a known age and
    ``DIED = 'Y'``. A joined row exists for a report exactly when it has a COVID-19 vaccine
    row, a symptom row and such a report row, so three semi-joins suffice."""
    died = reports.where(flag_set("DIED") & parse_age("CAGE_YR").isNotNull())
    cols = ["VAERS_ID"] + ([group] if group else [])
    return (covid_rows(vaccines).select(*cols).distinct()
            .join(symptoms.select("VAERS_ID"), "VAERS_ID", "left_semi")
            .join(died.select("VAERS_ID"), "VAERS_ID", "left_semi"))


def death_total(vaccines, symptoms, reports) -> DataFrame:
    return death_reports(vaccines, symptoms, reports, group=None).agg(
        F.count(F.lit(1)).alias("death_count"))


def deaths_by_manufacturer(vaccines, symptoms, reports) -> DataFrame:
    return death_reports(vaccines, symptoms, reports).groupBy("VAX_MANU").agg(
        F.count(F.lit(1)).alias("death_count"))


def records_by_manufacturer(vaccines: DataFrame) -> DataFrame:
    """COVID-19 vaccine rows per stored manufacturer name, with no join."""
    return covid_rows(vaccines).groupBy("VAX_MANU").agg(F.count(F.lit(1)).alias("record_count"))


def deaths_and_records(vaccines, symptoms, reports) -> DataFrame:
    """``VAX_MANU, death_count, record_count`` from one scan of the vaccine rows: COVID-19
    rows are counted per (report, manufacturer) once, and both the row totals and the death
    reports follow from those counts."""
    pairs = (covid_rows(vaccines).groupBy("VAERS_ID", "VAX_MANU")
             .agg(F.count(F.lit(1)).alias("n")))
    records = pairs.groupBy("VAX_MANU").agg(F.sum("n").alias("record_count"))
    died = reports.where(flag_set("DIED") & parse_age("CAGE_YR").isNotNull())
    deaths = (pairs.join(symptoms.select("VAERS_ID"), "VAERS_ID", "left_semi")
              .join(died.select("VAERS_ID"), "VAERS_ID", "left_semi")
              .groupBy("VAX_MANU").agg(F.count(F.lit(1)).alias("death_count")))
    return align_aggregates(deaths, records)


def align_aggregates(deaths: DataFrame, records: DataFrame) -> DataFrame:
    """Pair two per-manufacturer results by name (NULL matching NULL), not by row position.
    Both sides have one row per manufacturer; adaptive execution broadcasts whichever side
    its runtime statistics show to be small."""
    d, r = deaths.alias("d"), records.alias("r")
    return (d.join(r, F.col("d.VAX_MANU").eqNullSafe(F.col("r.VAX_MANU")))
            .select(F.col("d.VAX_MANU").alias("VAX_MANU"), "d.death_count", "r.record_count"))


def death_percentage(aligned: DataFrame) -> DataFrame:
    pct = round_percent("death_count", "record_count")
    return aligned.withColumn("pct", pct).withColumn("pct_label", format_percent("pct"))


def band_frame(spark) -> DataFrame:
    """The four age-band names, so counts can report empty bands as 0."""
    return literal_table(spark, [(b,) for b in BAND_NAMES], BAND_SCHEMA)


def age_band_counts(vaccines, symptoms, reports) -> DataFrame:
    """Joined COVID-19 rows with a known age per band, as
    ``sum over reports of vaccine rows x symptom rows x report rows in the band``."""
    v = covid_rows(vaccines).groupBy("VAERS_ID").agg(F.count(F.lit(1)).alias("n_vax"))
    s = symptoms.groupBy("VAERS_ID").agg(F.count(F.lit(1)).alias("n_sym"))
    r = (reports.select("VAERS_ID", parse_age("CAGE_YR").alias("age"))
         .select("VAERS_ID", age_band("age").alias("age_band"))
         .where(F.col("age_band").isNotNull())
         .groupBy("VAERS_ID", "age_band").agg(F.count(F.lit(1)).alias("n_rep")))
    counts = (v.join(s, "VAERS_ID").join(r, "VAERS_ID").groupBy("age_band")
              .agg(F.sum(F.col("n_vax") * F.col("n_sym") * F.col("n_rep")).alias("row_count")))
    spark = vaccines.sparkSession
    return (band_frame(spark).join(counts, "age_band", "left")
            .select("age_band", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def life_threat_counts(reports: DataFrame) -> DataFrame:
    """One row: report rows with a life-threatening illness and recovery, and with death."""
    lt = flag_set("L_THREAT")
    return reports.agg(
        F.count_if(lt & flag_set("RECOVD")).alias("Recovered"),
        F.count_if(lt & flag_set("DIED")).alias("Died"))
