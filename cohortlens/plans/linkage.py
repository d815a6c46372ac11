"""Reports that probably describe the same case, found by their details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.age import parse_age
from cohortlens.functions.dates import parse_mdy_date
from cohortlens.functions.missing import null_if_missing
from cohortlens.operators.linkage import Detail, link_records
from cohortlens.operators.mentions import SLOTS_5
from cohortlens.operators.versions import latest_versions
from cohortlens.sources.tables import CaseTables

# Days since the vaccination tell more than the onset date, which mostly follows from it; the date
# itself counts where a vaccination date is missing.
DETAILS = (Detail("vaccinated"), Detail("days", near=1), Detail("onset", near=1, unless="vaccinated"), Detail("age"), Detail("state"),
           Detail("sex"), Detail("symptoms"), Detail("vaccines"), Detail("outcome"), Detail("given_by"))
BLOCKS = (("symptoms", "vaccines", "state", "age"), ("symptoms", "vaccines", "vaccinated", "state"),
          ("symptoms", "vaccines", "vaccinated", "age"), ("vaccinated", "days", "state", "age", "sex"))


def report_details(t: CaseTables) -> DataFrame:
    """One row per report with what can be compared; sets of terms and of vaccines count as one value."""
    text = lambda *columns: F.concat_ws("|", *(F.coalesce(null_if_missing(F.col(c).cast("string")), F.lit("")) for c in columns))
    vaccinated, onset = parse_mdy_date("VAX_DATE"), parse_mdy_date("ONSET_DATE")
    day = lambda date: F.unix_date(date)
    reports = latest_versions(t.reports).select(
        "VAERS_ID", day(vaccinated).alias("vaccinated"), F.datediff(onset, vaccinated).alias("days"), day(onset).alias("onset"),
        F.coalesce(parse_age("CAGE_YR"), parse_age("AGE_YRS")).alias("age"), F.upper(null_if_missing("STATE")).alias("state"),
        null_if_missing("SEX").alias("sex"),
        text("DIED", "DATEDIED", "L_THREAT", "ER_VISIT", "HOSPITAL", "HOSPDAYS", "X_STAY", "DISABLE", "RECOVD", "BIRTH_DEFECT",
             "OFC_VISIT", "ER_ED_VISIT").alias("outcome"), text("V_ADMINBY", "V_FUNDBY", "FORM_VERS").alias("given_by"))
    terms = F.array_sort(F.array_distinct(F.concat(*(F.collect_set(null_if_missing(c)) for c in SLOTS_5))))
    symptoms = t.symptoms.groupBy("VAERS_ID").agg(F.xxhash64(terms).alias("symptoms"))
    given = F.array_sort(F.collect_set(text("VAX_TYPE", "VAX_MANU", "VAX_DOSE_SERIES", "VAX_ROUTE", "VAX_SITE")))
    vaccines = t.vaccines.groupBy("VAERS_ID").agg(F.xxhash64(given).alias("vaccines"))
    return reports.join(symptoms, "VAERS_ID", "left").join(vaccines, "VAERS_ID", "left")


def similar_reports(t: CaseTables, least: float = 0.5) -> DataFrame:
    """``id_a, id_b, match_probability`` of reports that probably describe the same case."""
    return link_records(report_details(t), "VAERS_ID", DETAILS, BLOCKS, least)
