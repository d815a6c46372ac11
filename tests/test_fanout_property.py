"""The per-report counting plans equal a brute-force fan-out computed in plain Python.

Tables are drawn at random (made up for the test) with few ids, so ids repeat heavily in
every table, and with odd values: missing markers, unreadable ages, case variants of
manufacturer names and empty symptom slots.
"""

import random
from collections import Counter
from decimal import Decimal, InvalidOperation

import pytest

from cohortlens.operators.mentions import mention_cube
from cohortlens.operators.outcomes import age_band_counts, deaths_by_manufacturer
from cohortlens.sources.schemas import REPORTS_SCHEMA, SYMPTOMS_SCHEMA, VACCINES_SCHEMA

MANUS = ["MODERNA", "Moderna", "JANSSEN", "JANSSEN ", "PFIZER\\BIONTECH", "PFIZER\\WYETH", None, "ACME"]
TYPES = ["COVID19", "COVID19", "COVID19", "COVID19-2", "FLU4", None]
AGES = ["0.5", "14.5", "15", "24.9", "25", "64", "65.0", "121.0", "-1", "NaN", "abc", "", None, " 30 ",
        "45.0", "70", "8"]
TERMS = ["Headache", "headache", "Pyrexia ", "No adverse event", "NaN", "", None, "Rash", "Ménière"]
MARKERS = {"", "NaN", "nan", "-NaN", "-nan", "NA", "N/A", "n/a", "NULL", "null", "None", "<NA>",
           "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
EXCLUDED = {"No adverse event", "Product administered to patient of inappropriate age"}


def age_of(text):
    if text is None:
        return None
    t = text.strip(" ")
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if not d.is_finite() or "e" in t.lower() or t in ("", "+", "-"):
        return None
    return int(d)


def band_of(age):
    if age is None:
        return None
    for name, lo, hi in (("children", 1, 14), ("youth", 15, 24), ("adults", 25, 64)):
        if lo <= age <= hi:
            return name
    return "seniors" if age >= 65 else None


def cohort_of(manu):
    if manu == "MODERNA":
        return "moderna"
    if manu == "JANSSEN":
        return "janssen"
    if manu is not None and manu.startswith("PFIZER"):
        return "pfizer"
    return None


def draw(seed):
    rng = random.Random(seed)
    ids = range(1, 5)
    vaccines = [(rng.choice(ids), rng.choice(TYPES), rng.choice(MANUS)) for _ in range(rng.randint(0, 16))]
    reports = [(rng.choice(ids), rng.choice(AGES), rng.choice(["Y", "Y", "y", "N", None]))
               for _ in range(rng.randint(0, 12))]
    symptoms = [(rng.choice(ids), *[rng.choice(TERMS) for _ in range(5)]) for _ in range(rng.randint(0, 10))]
    return vaccines, reports, symptoms


def frames(spark, vaccines, reports, symptoms):
    def pad(schema, given, rows):
        names = schema.fieldNames()
        return spark.createDataFrame(
            [tuple(dict(zip(given, r)).get(n) for n in names) for r in rows], schema)
    return (pad(VACCINES_SCHEMA, ["VAERS_ID", "VAX_TYPE", "VAX_MANU"], vaccines),
            pad(REPORTS_SCHEMA, ["VAERS_ID", "CAGE_YR", "DIED"], reports),
            pad(SYMPTOMS_SCHEMA, ["VAERS_ID", "SYMPTOM1", "SYMPTOM2", "SYMPTOM3", "SYMPTOM4", "SYMPTOM5"],
                symptoms))


def joined(vaccines, reports, symptoms):
    for v in vaccines:
        for s in symptoms:
            if s[0] != v[0]:
                continue
            for r in reports:
                if r[0] == v[0]:
                    yield v, r, s


SEEDS = range(8)


def test_draws_cover_the_cases():
    cohort_rows = death_rows = band_rows = 0
    for seed in SEEDS:
        for (vid, vtype, manu), (_, cage, died), _ in joined(*draw(seed)):
            age = age_of(cage)
            cohort_rows += age is not None and cohort_of(manu) is not None
            band_rows += vtype == "COVID19" and band_of(age) is not None
            death_rows += vtype == "COVID19" and age is not None and died == "Y"
    assert cohort_rows >= 20 and band_rows >= 20 and death_rows >= 5


@pytest.mark.parametrize("seed", SEEDS)
def test_cube_and_counts_equal_brute_force(spark, seed):
    vaccines, reports, symptoms = draw(seed)
    v, r, s = frames(spark, vaccines, reports, symptoms)

    want_cube = Counter()
    want_bands = Counter()
    want_deaths = {}
    for (vid, vtype, manu), (_, cage, died), sym in joined(vaccines, reports, symptoms):
        age = age_of(cage)
        cohort = cohort_of(manu)
        if age is not None and cohort is not None:
            for term in sym[1:5]:
                want_cube[(cohort, band_of(age), term)] += 1
        if vtype == "COVID19" and age is not None:
            if band_of(age) is not None:
                want_bands[band_of(age)] += 1
            if died == "Y":
                want_deaths.setdefault(manu, set()).add(vid)

    got_cube = {(x.cohort, x.age_band, x.symptom): x.mentions
                for x in mention_cube(v, s, r).collect()}
    assert got_cube == dict(want_cube)
    got_bands = {x.age_band: x.row_count for x in age_band_counts(v, s, r).collect()}
    assert got_bands == {b: want_bands.get(b, 0) for b in ("children", "youth", "adults", "seniors")}
    got_deaths = {x.VAX_MANU: x.death_count for x in deaths_by_manufacturer(v, s, r).collect()}
    assert got_deaths == {k: len(ids) for k, ids in want_deaths.items()}
