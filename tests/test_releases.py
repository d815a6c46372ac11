"""The store follows each release, keeps what it replaces, and survives a stop halfway."""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.versions import latest_versions
from cohortlens.plans import releases
from cohortlens.plans.ingest import ingest_csv_folder
from cohortlens.plans.releases import replaced_reports, stored_reports, sync_release
from cohortlens.sources.ingest import MissingColumnsError
from cohortlens.sources.published import append_batch
from cohortlens.sources.schemas import REPORTS_SCHEMA
from cohortlens.sources.tables import read_table


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_store_follows_releases(spark, odd, workdir, monkeypatch):
    reports = latest_versions(read_table(spark, odd, "case_reports")).persist()
    first = reports.where("VAERS_ID % 3 != 0")
    second = reports.where("VAERS_ID % 5 != 0").withColumn("STATE", F.when(F.col("VAERS_ID") % 2 == 0, F.lit("ZZ")).otherwise(F.col("STATE")))
    assert sync_release(first, workdir, "first").where("change != 'added'").isEmpty()
    assert same(stored_reports(spark, workdir), first)
    # A run that stops before the store is replaced: the next one finishes it.
    with monkeypatch.context() as m:
        m.setattr(releases, "publish", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sync_release(second, workdir, "second")
    assert same(stored_reports(spark, workdir), first)
    changes = sync_release(second, workdir, "second")
    assert same(stored_reports(spark, workdir), second)
    history = replaced_reports(spark, workdir)
    gone = changes.where("change != 'added'")
    assert history.count() == gone.count() == history.join(first, "VAERS_ID").count() > 0
    assert {tuple(r[0]) for r in changes.where("change = 'changed'").select("changed_columns").distinct().collect()} == {("STATE",)}
    # The same release once more, also under another name, changes nothing.
    assert same(sync_release(second, workdir, "second"), changes)
    assert sync_release(second, workdir, "again").isEmpty() and replaced_reports(spark, workdir).count() == history.count()


def test_release_is_computed_once(spark, workdir, monkeypatch):
    computed = spark.sparkContext.accumulator(0)

    def release(states):
        def row(i):
            computed.add(1)
            return tuple({"VAERS_ID": i, "STATE": states[i]}.get(c) for c in REPORTS_SCHEMA.fieldNames())
        return spark.createDataFrame(spark.sparkContext.parallelize(sorted(states)).map(row), REPORTS_SCHEMA)
    sync_release(release({1: "NY", 2: None, 3: "", 4: "TX"}), workdir, "first")
    assert computed.value == 4
    changes = sync_release(release({2: None, 3: None, 4: "TX", 5: "OH"}), workdir, "second")
    assert {tuple(r) for r in changes.select("VAERS_ID", "change").collect()} == {(1, "withdrawn"), (3, "changed"), (5, "added")}
    assert {(r.VAERS_ID, r.STATE) for r in stored_reports(spark, workdir).collect()} == {(2, None), (3, None), (4, "TX"), (5, "OH")}
    assert {(r.VAERS_ID, r.STATE) for r in replaced_reports(spark, workdir).collect()} == {(1, "NY"), (3, "")}
    assert computed.value == 8
    # A run that stops between the changes and the history: the next one still keeps what is replaced.
    with monkeypatch.context() as m:
        m.setattr(releases, "append_batch", lambda df, root, name, batch: releases.HISTORY == name and 1 / 0 or append_batch(df, root, name, batch))
        with pytest.raises(ZeroDivisionError):
            sync_release(release({2: "VT", 4: "TX"}), workdir, "third")
    sync_release(release({2: "VT", 4: "TX"}), workdir, "third")
    assert {(r.VAERS_ID, r.STATE, r.change) for r in replaced_reports(spark, workdir).where("release = 'third'").collect()} == {
        (2, None, "changed"), (3, None, "withdrawn"), (5, "OH", "withdrawn")}
    assert {(r.VAERS_ID, r.STATE) for r in stored_reports(spark, workdir).collect()} == {(2, "VT"), (4, "TX")}


def test_missing_column_stops_the_load_before_anything_is_written(spark, workdir):
    for name in ("case_reports", "case_vaccines", "case_symptoms"):
        spark.createDataFrame([(1, "x")], "VAERS_ID int, STATE string").write.option("header", True).csv(f"{workdir}/{name}.csv")
    with pytest.raises(MissingColumnsError):
        ingest_csv_folder(spark, workdir, f"{workdir}/typed")
    assert not spark._jvm.java.io.File(f"{workdir}/typed").exists()
