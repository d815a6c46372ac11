"""The dashboard's table stays right however its rows arrive, and whenever a run stops."""

import os
import random

import pytest

from cohortlens.plans import streams
from cohortlens.plans.symptom_tables import TOP_SYMPTOMS_SQL
from cohortlens.sources.published import latest_commit
from cohortlens.sources.tables import RAW_TABLES, read_table
from cohortlens.streaming import dashboard, jobs
from tests.helpers import assert_same, duck


def arrivals(spark, folder, out, seed):
    """The rows of the three tables in shuffled files that wait beside the folder they arrive in."""
    waiting = []
    for name in RAW_TABLES:
        read_table(spark, folder, name).repartition(4).write.parquet(os.path.join(out, "waiting", name))
        os.makedirs(os.path.join(out, "incoming", f"{name}.parquet"))
        for f in sorted(os.listdir(os.path.join(out, "waiting", name))):
            if f.endswith(".parquet"):
                waiting.append((os.path.join(out, "waiting", name, f), os.path.join(out, "incoming", f"{name}.parquet", f)))
    random.Random(seed).shuffle(waiting)
    return waiting, os.path.join(out, "incoming")


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival_gives_the_batch_answer(spark, odd, workdir, seed, monkeypatch):
    waiting, incoming = arrivals(spark, odd, workdir, seed)
    for i, (source, target) in enumerate(waiting):
        os.rename(source, target)
        if i == 5:                                # the first run stops before it has stored its counts
            with monkeypatch.context() as m:
                m.setattr(dashboard, "merge_rows", lambda *a, **k: 1 / 0)
                with pytest.raises(Exception, match="division"):
                    streams.streaming_dashboard_refresh(spark, incoming)
        if i in (7, 8):
            streams.streaming_dashboard_refresh(spark, incoming)
    result = streams.streaming_dashboard_refresh(spark, incoming)
    assert_same(result, duck(odd), TOP_SYMPTOMS_SQL)
    assert_same(streams.streaming_dashboard_refresh(spark, incoming), duck(odd), TOP_SYMPTOMS_SQL)


def test_alerts_continue_when_a_file_arrives_and_start_afresh_when_one_changes(spark, odd, workdir):
    waiting, incoming = arrivals(spark, odd, workdir, 3)
    for source, target in waiting[:-3]:
        os.rename(source, target)
    streams.streaming_death_alerts(spark, incoming)
    root = streams.growing_root(spark, incoming)
    before = {r["VAERS_ID"] for r in jobs.read_alert_log(spark, root).collect()}
    for source, target in waiting[-3:]:
        os.rename(source, target)
    alerts = streams.streaming_death_alerts(spark, incoming)
    assert streams.growing_root(spark, incoming) == root
    log = [r["VAERS_ID"] for r in jobs.read_alert_log(spark, root).collect()]
    assert len(log) == len(set(log)) == alerts.count() and before <= set(log)
    assert_same(alerts, duck(odd), streams.STREAMING_DEATH_ALERTS_SQL)
    assert latest_commit(spark, root, "death_alerts")["batches"] == ["1"]      # one micro-batch for each run
    # A file that changes: what was made of it is not kept.
    target = next(t for _, t in waiting if "case_reports" in t)
    os.rename(target, os.path.join(workdir, "gone.parquet"))
    alerts = streams.streaming_death_alerts(spark, incoming)
    assert streams.growing_root(spark, incoming) != root
    left = read_table(spark, incoming, "case_reports").where("DIED = 'Y'").select("VAERS_ID").distinct()
    assert alerts.count() == left.count() == alerts.join(left, "VAERS_ID").count()
