"""Hand-checked answers on the made-up golden data set."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import publish, symptom_tables
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


EXPECTED_TABLES = {
    ("janssen", "all"): (12, [("Headache", 1), ("Pyrexia", 1)]),
    ("janssen", "youth"): (2, [("Headache", 1), ("Pyrexia", 1)]),
    ("moderna", "all"): (28, [("Chills", 3), ("Headache", 3), ("Pyrexia", 3), ("Dyspnoea", 2),
                              ("Fatigue", 2), ("Ménière", 1)]),
    ("moderna", "children"): (1, [("Ménière", 1)]),
    ("moderna", "adults"): (2, [("Chills", 1), ("Headache", 1)]),
    ("moderna", "seniors"): (10, [("Chills", 2), ("Dyspnoea", 2), ("Fatigue", 2), ("Headache", 2),
                                  ("Pyrexia", 2)]),
    ("pfizer", "all"): (12, [("Headache", 2), ("Pyrexia", 1), ("Rash", 1)]),
    ("pfizer", "children"): (1, [("Headache", 1)]),
    ("pfizer", "youth"): (2, [("Headache", 1), ("Pyrexia", 1)]),
    ("pfizer", "seniors"): (1, [("Rash", 1)]),
}


def test_top_symptoms_match_hand_counts(spark, golden):
    rows = symptom_tables.top_symptoms(spark, golden).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.cohort, r.age_band, r["rank"])):
        got.setdefault((r.cohort, r.age_band), []).append(r)
    assert set(got) == set(EXPECTED_TABLES)
    for key, (den, terms) in EXPECTED_TABLES.items():
        assert [(r.symptom, r.symptom_count) for r in got[key]] == terms, key
        assert [r["rank"] for r in got[key]] == list(range(1, len(terms) + 1))
        for r in got[key]:
            assert r.freq == pytest.approx(r.symptom_count / den)


def test_band_frequencies_sum_to_one_and_all_ages_to_at_most_one(spark, golden):
    by_band = symptom_tables.symptom_frequency_by_age(spark, golden)
    for row in by_band.groupBy("cohort", "age_band").agg(F.sum("freq").alias("s")).collect():
        assert row.s == pytest.approx(1.0)
    for row in symptom_tables.symptom_frequency(spark, golden).groupBy("cohort").agg(
            F.sum("freq").alias("s")).collect():
        assert row.s <= 1.0 + 1e-12


def test_join_counts(spark, golden):
    assert symptom_tables.vaccine_type_cohort(spark, golden).count() == 13
    assert symptom_tables.manufacturer_cohorts(spark, golden).count() == 13
    assert symptom_tables.unpivot_symptoms(spark, golden).count() == 4 * 13
    assert symptom_tables.symptom_frequency(spark, golden).count() == 11
    assert symptom_tables.symptom_frequency_by_age(spark, golden).count() == 14


def test_mention_cube_sums_to_four_slots_per_row(spark, golden):
    cube = symptom_tables.cohort_mention_cube(spark, golden)
    per_cohort = dict(cube.groupBy("cohort").agg(F.sum("mentions")).collect())
    rows = dict(symptom_tables.manufacturer_cohorts(spark, golden).groupBy("cohort").count().collect())
    assert per_cohort == {k: 4 * v for k, v in rows.items()}


def test_publish_all_results_reports_six_results(spark, golden):
    out = dict(publish.publish_all_results(spark, golden).collect())
    assert out == {"publish_symptom_tables": 25 + 0, "publish_top_symptoms": 25,
                   "publish_death_percentages": 3, "publish_vaccine_records": 4,
                   "publish_outcome_status": 2, "publish_age_groups": 4}
    view = publish.dashboard_age_group_view(spark, golden, "youth").collect()
    assert sorted((r.cohort, r.symptom) for r in view) == [
        ("janssen", "Headache"), ("janssen", "Pyrexia"), ("pfizer", "Headache"), ("pfizer", "Pyrexia")]
    assert os.path.isdir(golden)
