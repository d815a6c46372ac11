"""Small cases worked out by hand, with boundary values. All rows are made up for the tests."""

from pyspark.sql import functions as F

from cohortlens.operators.joins import JOINED_COLUMNS, report_join
from cohortlens.plans import audits
from cohortlens.plans.refresh import refresh_latest_reports
from cohortlens.plans.signals import screened
from cohortlens.sources.literal import literal_table
from cohortlens.sources.schemas import REPORTS_SCHEMA


def reports(spark, rows):
    """Report rows with the given columns, everything else missing."""
    names = REPORTS_SCHEMA.fieldNames()
    return literal_table(spark, [tuple(r.get(n) for n in names) for r in rows], REPORTS_SCHEMA)


def test_ages_that_differ_by_exactly_a_year_agree(spark, workdir):
    rows = [dict(VAERS_ID=1, AGE_YRS="2.2", CAGE_YR="1.2"), dict(VAERS_ID=2, AGE_YRS="2.3", CAGE_YR="1.2"),
            dict(VAERS_ID=3, AGE_YRS="120", CAGE_YR="121"), dict(VAERS_ID=4, AGE_YRS="45", CAGE_YR=None)]
    reports(spark, rows).write.parquet(f"{workdir}/case_reports.parquet")
    got = {(r.VAERS_ID, r.issue) for r in audits.age_consistency_audit(spark, workdir).collect()}
    assert got == {(2, "mismatch"), (3, "out_of_range")}


def test_replaced_input_gives_the_new_answer(spark, workdir):
    path = f"{workdir}/case_reports.parquet"
    reports(spark, [dict(VAERS_ID=i) for i in range(10)]).write.parquet(path)
    assert refresh_latest_reports(spark, workdir).count() == 10
    reports(spark, [dict(VAERS_ID=i) for i in range(5, 12)]).write.mode("overwrite").parquet(path)
    assert {r.VAERS_ID for r in refresh_latest_reports(spark, workdir).collect()} == set(range(5, 12))


def test_signal_thresholds_at_their_limits(spark):
    # a, b, c, d -> signal. The second has a ratio of exactly 2; the third one report too few.
    cases = [(30, 70, 10, 90, True), (20, 80, 10, 90, False), (2, 0, 0, 1000, False), (3, 0, 0, 1000, True),
             (40, 60, 20, 80, True), (5, 0, 0, 0, False)]
    rows = [("m", str(i), *c[:4], None, None) for i, c in enumerate(cases)]
    df = spark.createDataFrame(rows, "cohort string, symptom string, a long, b long, c long, d long, prr double, ror double")
    got = {r.symptom: r for r in screened(df).collect()}
    assert [got[str(i)].signal for i in range(len(cases))] == [c[4] for c in cases]
    # n = 200, |40 * 80 - 60 * 20| = 2000: 200 * 1900^2 / (100 * 100 * 60 * 140)
    assert abs(got["4"].chi_square - 200 * 1900**2 / 84_000_000) < 1e-12
    assert got["5"].chi_square is None


def test_rows_of_a_hot_report_spread_over_tasks(spark, monkeypatch):
    from cohortlens.operators import joins

    monkeypatch.setattr(joins, "ROWS_PER_SHARE", 50)
    ids = [1] * 1000 + list(range(2, 60))
    symptoms = spark.createDataFrame([(i, f"s{k}", None, None, None) for k, i in enumerate(ids)],
                                     "VAERS_ID long, SYMPTOM1 string, SYMPTOM2 string, SYMPTOM3 string, SYMPTOM4 string")
    vaccines = spark.createDataFrame([(i, "COVID19", m) for i in range(1, 50) for m in "AB"], "VAERS_ID long, VAX_TYPE string, VAX_MANU string")
    df = report_join(vaccines, symptoms, reports(spark, [dict(VAERS_ID=i, CAGE_YR="30") for i in range(1, 55)])
                     .unionByName(reports(spark, [dict(VAERS_ID=1, CAGE_YR="31")])))
    got = df.groupBy("VAERS_ID", "VAX_MANU", "SYMPTOM1", "age").count().collect()
    want = {(i, m, f"s{k}", a) for k, i in enumerate(ids) if i < 50 for m in "AB" for a in ((30, 31) if i == 1 else (30,))}
    assert {tuple(r)[:4] for r in got} == want and all(r["count"] == 1 for r in got)
    assert df.columns == [*JOINED_COLUMNS, "age"]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert df.where("VAERS_ID = 1").select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
