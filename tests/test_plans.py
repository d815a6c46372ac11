"""Physical plans stay JVM-side, read only the needed columns and push filters to the scan."""

import pytest

from cohortlens.plans import symptom_tables
from tests.helpers import plan_text


@pytest.mark.parametrize("fn", [symptom_tables.symptom_frequency, symptom_tables.top_symptoms,
                                ])
def test_no_python_or_cartesian_operators(spark, sf001, fn):
    plan = plan_text(fn(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_cohort_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_text(symptom_tables.manufacturer_cohorts(spark, sf001))
    assert "Or(In(VAX_MANU, [JANSSEN,MODERNA]),StringStartsWith(VAX_MANU,PFIZER))" in plan
    # Each scan reads only the columns the cohort rows keep.
    assert "ReadSchema: struct<VAERS_ID:bigint,VAX_TYPE:string,VAX_MANU:string>" in plan
    assert ("ReadSchema: struct<VAERS_ID:bigint,STATE:string,CAGE_YR:string,SEX:string,"
            "DIED:string,L_THREAT:string,RECOVD:string>") in plan


def test_mention_cube_scans_each_table_once(spark, sf001):
    plan = plan_text(symptom_tables.symptom_frequency(spark, sf001), "simple")
    for table in ("case_reports", "case_vaccines", "case_symptoms"):
        assert plan.count(f"{table}.parquet") == 1, table
