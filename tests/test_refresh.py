"""The latest-version table does not depend on batch order and reruns change nothing."""

import os

from cohortlens.plans.refresh import REFRESH_LATEST_REPORTS_SQL, refresh_latest
from cohortlens.operators.upsert import merge_latest, merged_batches, read_latest_table
from cohortlens.sources.published import latest_commit
from cohortlens.sources.tables import read_table
from tests.helpers import assert_same, duck


def test_batches_in_any_order_and_reruns(spark, odd, workdir):
    reports = read_table(spark, odd, "case_reports")
    batches = []
    for i, part in enumerate(reports.randomSplit([1.0, 1.0, 1.0], seed=5)):
        path = os.path.join(workdir, f"batch-{i}")
        part.write.parquet(path)
        batches.append(path)
    forward, backward = os.path.join(workdir, "fwd"), os.path.join(workdir, "bwd")
    for b in batches:
        refresh_latest(spark, [b], forward)
    refresh_latest(spark, list(reversed(batches)), backward)
    con = duck(odd)
    assert_same(refresh_latest(spark, batches, forward), con, REFRESH_LATEST_REPORTS_SQL)
    assert_same(refresh_latest(spark, batches, backward), con, REFRESH_LATEST_REPORTS_SQL)
    # Everything merged already: a rerun merges nothing and commits nothing.
    assert merged_batches(spark, forward, "latest_reports") == set(batches)
    before = latest_commit(spark, forward, "latest_reports")["version"]
    refresh_latest(spark, batches, forward)
    assert latest_commit(spark, forward, "latest_reports")["version"] == before


def test_merge_rewrites_only_the_touched_id_ranges(spark, odd, workdir):
    from pyspark.sql import functions as F
    from cohortlens.sources.schemas import REPORTS_SCHEMA
    reports = read_table(spark, odd, "case_reports")
    lo = reports.agg(F.min("VAERS_ID")).first()[0]
    root = os.path.join(workdir, "t")
    merge_latest(spark, [("all", reports)], root, "latest", REPORTS_SCHEMA, part_width=1000)
    first = {p["part"]: p["path"] for p in latest_commit(spark, root, "latest")["parts"]}
    late = reports.where(F.col("VAERS_ID") >= lo + 3000)
    merge_latest(spark, [("late", late)], root, "latest", REPORTS_SCHEMA, part_width=1000)
    second = {p["part"]: p["path"] for p in latest_commit(spark, root, "latest")["parts"]}
    assert set(first) == set(second)
    low = lo // 1000
    assert second[low] == first[low]                       # untouched range kept its files
    assert second[max(second)] != first[max(first)]        # touched range was rewritten
    assert_same(read_latest_table(spark, root, "latest", REPORTS_SCHEMA), duck(odd),
                REFRESH_LATEST_REPORTS_SQL)


def test_sequential_batches_keep_one_id_and_skip_replays(spark, odd, workdir):
    from pyspark.sql import functions as F
    from cohortlens.sources.schemas import REPORTS_SCHEMA
    reports = read_table(spark, odd, "case_reports")
    parts = reports.randomSplit([1.0, 1.0], seed=9)
    root = os.path.join(workdir, "s")
    assert merge_latest(spark, [("0", parts[0])], root, "t", REPORTS_SCHEMA, sequential=True)
    assert merge_latest(spark, [("1", parts[1])], root, "t", REPORTS_SCHEMA, sequential=True)
    assert latest_commit(spark, root, "t")["batches"] == ["1"]
    # A replay of an earlier micro-batch changes nothing.
    assert not merge_latest(spark, [("0", parts[0].where(F.lit(False)))], root, "t",
                            REPORTS_SCHEMA, sequential=True)
    assert_same(read_latest_table(spark, root, "t", REPORTS_SCHEMA), duck(odd),
                REFRESH_LATEST_REPORTS_SQL)
