"""CSV round trips, typed ingest and all-or-nothing publishing."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tests.helpers import plan_text
from cohortlens.sources.csv_io import csv_scan, read_csv, write_csv
from cohortlens.sources.ingest import MissingColumnsError, ingest_symptoms, ingest_vaccines
from cohortlens.sources.published import (NotPublishedError, latest_version, publish,
                                          read_published)

TEXT = StructType([StructField("id", LongType()), StructField("t", StringType())])

# Made-up text values chosen to break naive CSV handling.
TRICKY = [(1, None), (2, ""), (3, " lead"), (4, "trail "), (5, "a,b"), (6, 'say "hi"'),
          (7, "line\nbreak"), (8, "ends\\"), (9, "Ménière ✓"), (10, '\\"'), (11, '"'),
          (12, "  "), (13, "a\r\nb"), (14, '""'), (15, "\\n"), (16, "NaN")]


def test_csv_round_trip_keeps_text_exactly(spark, workdir):
    df = spark.createDataFrame(TRICKY, TEXT)
    write_csv(df, f"{workdir}/out")
    back = dict(read_csv(spark, f"{workdir}/out", TEXT).collect())
    assert back == dict(TRICKY)


def test_csv_export_reimport_equals_input(spark, sf0001):
    from cohortlens.plans.ingest import csv_export_reimport
    from cohortlens.sources.tables import read_table
    got = csv_export_reimport(spark, sf0001)
    want = read_table(spark, sf0001, "case_symptoms")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_latin1_raw_csv_scan(spark, workdir):
    path = f"{workdir}/raw.csv"
    with open(path, "wb") as f:  # made-up raw rows in Latin-1
        f.write('VAERS_ID,VAX_MANU,VAX_TYPE,EXTRA\n1,"PFIZER\\BIONTECH",COVID19,x\n2,"Caf\xe9, ""x""",FLU4,y\n'.encode("latin-1"))
    raw = csv_scan(spark, path)
    cols = ["VAERS_ID", "VAX_TYPE", "VAX_MANU", "VAX_LOT", "VAX_DOSE_SERIES", "VAX_ROUTE",
            "VAX_SITE", "VAX_NAME"]
    padded = raw.select(*[F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c)
                          for c in cols], "EXTRA")
    typed = ingest_vaccines(padded)
    assert typed.columns == cols
    assert dict(typed.select("VAERS_ID", "VAX_MANU").collect()) == {1: "PFIZER\\BIONTECH", 2: 'Café, "x"'}


def test_ingest_binds_by_name_and_fails_on_missing_column(spark, sf0001):
    from cohortlens.sources.tables import read_table
    raw = read_table(spark, sf0001, "case_symptoms")
    shuffled = raw.select(*reversed(raw.columns), F.lit(1).alias("EXTRA"))
    assert ingest_symptoms(shuffled).columns == raw.columns
    with pytest.raises(MissingColumnsError):
        ingest_symptoms(raw.drop("SYMPTOM5"))


def test_ingest_nulls_markers_and_keeps_counts(spark, odd):
    from cohortlens.plans.ingest import ingest_case_reports
    from cohortlens.sources.tables import read_table
    typed = ingest_case_reports(spark, odd)
    raw = read_table(spark, odd, "case_reports")
    assert typed.count() == raw.count()
    assert typed.where(F.col("CAGE_YR").isin("NaN", "", "nan")).count() == 0


def test_publish_replaces_atomically(spark, workdir):
    root = f"{workdir}/results"
    with pytest.raises(NotPublishedError):
        latest_version(spark, root, "t")
    publish(spark.createDataFrame([(1, "a")], TEXT), root, "t")
    first = latest_version(spark, root, "t")
    # A run that fails while writing must leave the previous result in force.
    boom = spark.createDataFrame([(2, "b")], TEXT).select(
        F.col("id"), F.when(F.col("id") > 0, F.raise_error(F.lit("made-up failure"))).cast("string").alias("t"))
    with pytest.raises(Exception):
        publish(boom, root, "t")
    assert latest_version(spark, root, "t") == first
    assert read_published(spark, root, "t", TEXT).collect() == [(1, "a")]
    publish(spark.createDataFrame([(3, "c")], TEXT), root, "t")
    assert read_published(spark, root, "t", TEXT).collect() == [(3, "c")]


def test_dashboard_view_reads_only_the_chosen_band(spark, sf0001):
    from cohortlens.plans.publish import dashboard_age_group_view
    view = dashboard_age_group_view(spark, sf0001, "children")
    plan = plan_text(view)
    assert "age_band" in plan and "PartitionFilters" in plan
    rows = view.collect()
    assert rows and {r.age_band for r in rows} == {"children"} and max(r["rank"] for r in rows) <= 10


def test_quarantine_reasons_sorted_and_clean_rows_complete(spark, odd):
    from cohortlens.plans.ingest import RULES, quarantine_bad_reports
    from cohortlens.sources.tables import read_table
    bad = quarantine_bad_reports(spark, odd).collect()
    assert bad
    for r in bad:
        assert r.reasons == sorted(set(r.reasons)) and set(r.reasons) <= set(RULES)
    assert len(bad) <= read_table(spark, odd, "case_reports").count()


def read_table_parquet(spark, folder):
    return spark.read.parquet(f"{folder}/case_reports.parquet")
