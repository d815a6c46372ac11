"""Streaming jobs give the batch answer whatever the micro-batch boundaries, and resume
after a stop without losing or repeating input."""

import os

import pytest

from cohortlens.plans.refresh import REFRESH_LATEST_REPORTS_SQL
from cohortlens.plans.streams import (STREAMING_DEATH_ALERTS_SQL, STREAMING_SYMPTOM_COUNTS_SQL,
                                      STREAMING_WEEKLY_REPORTS_SQL)
from cohortlens.sources.tables import read_table
from cohortlens.streaming import jobs
from tests.helpers import assert_same, duck


def split_into_files(spark, folder, name, out, parts=4):
    """Copy a table into ``parts`` files, shuffled, to stream them one file at a time."""
    df = read_table(spark, folder, name)
    df.repartition(parts).write.parquet(out)
    return sorted(p for p in os.listdir(out) if p.endswith(".parquet"))


@pytest.mark.parametrize("runner,table,sql", [
    (jobs.run_symptom_counts, "case_symptoms", STREAMING_SYMPTOM_COUNTS_SQL),
    (jobs.run_weekly_reports, "case_reports", STREAMING_WEEKLY_REPORTS_SQL),
    (jobs.run_death_alerts, "case_reports", STREAMING_DEATH_ALERTS_SQL),
    (jobs.run_report_upsert, "case_reports", REFRESH_LATEST_REPORTS_SQL),
])
def test_micro_batches_and_restart_match_batch_answer(spark, odd, workdir, runner, table, sql):
    source = os.path.join(workdir, "incoming")
    files = split_into_files(spark, odd, table, source)
    hidden = os.path.join(workdir, "later")
    os.makedirs(hidden)
    # First run sees half the files, one per micro-batch; then the rest arrive.
    for f in files[len(files) // 2:]:
        os.rename(os.path.join(source, f), os.path.join(hidden, f))
    root = os.path.join(workdir, "results")
    runner(spark, source, root, max_files_per_trigger=1)
    for f in files[len(files) // 2:]:
        os.rename(os.path.join(hidden, f), os.path.join(source, f))
    result = runner(spark, source, root, max_files_per_trigger=1)
    assert_same(result, duck(odd), sql)
    # A rerun with nothing new leaves the result as it is.
    assert_same(runner(spark, source, root, max_files_per_trigger=1), duck(odd), sql)


def test_weekly_side_output_holds_unreadable_dates(spark, odd, workdir):
    from cohortlens.functions.dates import parse_mdy_date
    root = os.path.join(workdir, "results")
    path = os.path.join(odd, "case_reports.parquet")
    jobs.run_weekly_reports(spark, path, root)
    side = spark.read.parquet(os.path.join(root, "weekly_reports_unreadable_dates"))
    want = read_table(spark, odd, "case_reports").where(parse_mdy_date("RECVDATE").isNull())
    assert side.count() == want.count()
    assert side.where(parse_mdy_date("RECVDATE").isNotNull()).count() == 0


def test_alert_log_holds_each_report_once(spark, odd, workdir):
    source = os.path.join(workdir, "incoming")
    split_into_files(spark, odd, "case_reports", source)
    root = os.path.join(workdir, "results")
    alerts = jobs.run_death_alerts(spark, source, root, max_files_per_trigger=1)
    jobs.run_death_alerts(spark, source, root, max_files_per_trigger=1)
    log = jobs.read_alert_log(spark, root)
    assert log.count() == log.select("VAERS_ID").distinct().count() == alerts.count()
    assert log.join(alerts, "VAERS_ID", "left_anti").count() == 0
