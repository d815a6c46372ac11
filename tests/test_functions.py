"""Column functions on small rows built here, including odd values."""

import pytest

from cohortlens.functions import (age_band, cohort_of, flag_set, format_percent, is_missing,
                                  null_if_missing, parse_age, parse_mdy_date, round_percent)
from cohortlens.functions.missing import MISSING_MARKERS


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_missing_markers_are_exact(spark):
    values = list(MISSING_MARKERS) + [None, " ", "nan ", "Headache", "NONE"]
    rows = one_col(spark, values).select("v", is_missing("v").alias("m"),
                                         null_if_missing("v").alias("n")).collect()
    got = {r.v: (r.m, r.n) for r in rows}
    for marker in MISSING_MARKERS:
        assert got[marker] == (True, None)
    assert got[None] == (True, None)
    for kept in (" ", "nan ", "Headache", "NONE"):
        assert got[kept] == (False, kept)


@pytest.mark.parametrize("text,age", [
    ("14.0", 14), ("14.5", 14), ("0.5", 0), ("15", 15), ("-1.0", -1), (" 45.0 ", 45),
    ("121.0", 121), ("-.5", 0), ("+7", 7), ("14.", 14), ("NaN", None), ("abc", None),
    ("", None), (None, None), ("1e3", None), ("Infinity", None), ("99999999999", None),
    ("14.99999999999999999", 14),
])
def test_parse_age(spark, text, age):
    assert one_col(spark, [text]).select(parse_age("v")).first()[0] == age


@pytest.mark.parametrize("age,band", [
    (None, None), (-1, None), (0, None), (1, "children"), (14, "children"), (15, "youth"),
    (24, "youth"), (25, "adults"), (64, "adults"), (65, "seniors"), (121, "seniors"),
])
def test_age_band_edges(spark, age, band):
    assert one_col(spark, [age], "v int").select(age_band("v")).first()[0] == band


@pytest.mark.parametrize("text,valid", [
    ("02/29/2020", True), ("02/29/2021", False), ("13/01/2021", False), ("1/2/2021", False),
    ("01/02/2021", True), (" 01/02/2021", False), ("01/32/2021", False), (None, False),
])
def test_parse_mdy_date(spark, text, valid):
    got = one_col(spark, [text]).select(parse_mdy_date("v")).first()[0]
    assert (got is not None) == valid


@pytest.mark.parametrize("num,den,pct,label", [
    (1, 32, 3.12, "3.12%"), (5, 32, 15.62, "15.62%"), (23, 4000, 0.57, "0.57%"),
    (33, 4000, 0.82, "0.82%"), (1, 4, 25.0, "25.0%"), (1, 6, 16.67, "16.67%"),
    (1, 3, 33.33, "33.33%"), (0, 5, 0.0, "0.0%"), (3, 3, 100.0, "100.0%"),
])
def test_round_and_format_percent(spark, num, den, pct, label):
    row = (spark.createDataFrame([(num, den)], "n long, d long")
           .select(round_percent("n", "d").alias("p"))
           .select("p", format_percent("p").alias("l")).first())
    assert row.p == pct and row.l == label


def test_percent_of_zero_denominator_is_null(spark):
    assert spark.createDataFrame([(1, 0)], "n long, d long").select(
        round_percent("n", "d")).first()[0] is None


def test_cohort_rules_are_case_sensitive(spark):
    names = ["MODERNA", "Moderna", "JANSSEN", "JANSSEN ", "PFIZER\\BIONTECH", "PFIZER\\WYETH",
             "pfizer", None, "UNKNOWN MANUFACTURER"]
    got = dict(one_col(spark, names).select("v", cohort_of("v")).collect())
    assert got == {"MODERNA": "moderna", "Moderna": None, "JANSSEN": "janssen", "JANSSEN ": None,
                   "PFIZER\\BIONTECH": "pfizer", "PFIZER\\WYETH": "pfizer", "pfizer": None,
                   None: None, "UNKNOWN MANUFACTURER": None}


def test_flags_need_exact_y(spark):
    got = dict(one_col(spark, ["Y", "y", " Y", "N", None]).select("v", flag_set("v")).collect())
    assert got == {"Y": True, "y": False, " Y": False, "N": False, None: False}


def test_cluster_settings_scale_with_input():
    from cohortlens.session import cluster_settings
    small = cluster_settings(10 * 1024 ** 2, 8)
    large = cluster_settings(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
