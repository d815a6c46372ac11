"""The table is read without a shuffle, also by a session that has never seen it."""

from cohortlens.plans.analysis_table import ANALYSIS_TABLE, report_analysis_table
from cohortlens.plans.storage import output_root
from cohortlens.sources.bucketed import publish_bucketed, read_bucketed
from tests.helpers import plan_text


def test_joins_need_no_exchange_on_the_tables_side(spark, sf0001):
    report_analysis_table(spark, sf0001)
    fresh = spark.newSession()
    for conf in ("spark.sql.autoBroadcastJoinThreshold", "cohortlens.results.dir"):
        fresh.conf.set(conf, -1 if "Threshold" in conf else spark.conf.get(conf))
    table = read_bucketed(fresh, output_root(fresh, sf0001), ANALYSIS_TABLE)
    vaccines = fresh.read.parquet(f"{sf0001}/case_vaccines.parquet")
    assert plan_text(table.join(vaccines, "VAERS_ID"), "simple").count("Exchange") == 1
    assert "Exchange" not in plan_text(table.groupBy("VAERS_ID").count(), "simple")


def test_a_new_version_replaces_the_old_one(spark, workdir):
    for n in (3, 5, 7):
        publish_bucketed(spark.range(n).toDF("k"), workdir, "numbers", "k", buckets=2)
        assert read_bucketed(spark, workdir, "numbers").count() == n
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith("numbers_")].__len__() == 2
    spark.sql(f"DROP TABLE {[t.name for t in spark.catalog.listTables() if t.name.startswith('numbers_')][-1]}")
    assert read_bucketed(spark, workdir, "numbers").count() == 7
