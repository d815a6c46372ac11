"""Letter case, punctuation and word order make no difference to a search."""

import math
from collections import Counter

import pytest

from cohortlens.plans import text_search
from cohortlens.plans.text_search import best_matches, read_index, word_counts, write_index
from cohortlens.sources.schemas import REPORTS_SCHEMA


def test_searches(spark, workdir):
    texts = {1: "Asthma; PENICILLIN allergy", 2: "penicillin", 3: "none", 4: None, 5: "NaN", 6: "asthma asthma, wheeze"}
    rows = [tuple({"VAERS_ID": i, "HISTORY": t, "ALLERGIES": "dust" if i == 6 else None}.get(f.name) for f in REPORTS_SCHEMA.fields) for i, t in texts.items()]
    write_index(spark.createDataFrame(rows, REPORTS_SCHEMA), workdir)
    searches = spark.createDataFrame([("penicillin ASTHMA",), ("asthma, (Penicillin)!",), ("dust",), ("nan",), ("...",)], "search string")
    found = {}
    for r in best_matches(read_index(spark, workdir), searches, top=2).orderBy("search", "rank").collect():
        found.setdefault(r.search, []).append((r.VAERS_ID, round(r.score, 9)))
    assert found["penicillin ASTHMA"] == found["asthma, (Penicillin)!"]
    assert [i for i, _ in found["penicillin ASTHMA"]] == [1, 2] and [i for i, _ in found["dust"]] == [6]
    assert set(found) == {"penicillin ASTHMA", "asthma, (Penicillin)!", "dust"}


def test_words_are_counted_where_versions_are_found(spark, workdir):
    """The words of a report take no exchange of their own, and reports without words count too."""
    rows = [tuple({"VAERS_ID": i, "HISTORY": t, "TODAYS_DATE": d}.get(f.name) for f in REPORTS_SCHEMA.fields)
            for i, t, d in ((1, "gout", "01/01/2021"), (1, "Asthma asthma", "02/01/2021"), (2, None, None), (3, "dust", None))]
    plans, write = [], text_search.write_once

    def watched(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(text_search, "write_once", watched)
        index = write_index(spark.createDataFrame(rows, REPORTS_SCHEMA), workdir)
    assert plans[0].count("Exchange") == 1
    rarity = math.log(1 + (3 - 1 + 0.5) / (1 + 0.5))
    assert {(r.word, r.VAERS_ID): round(r.gain, 9) for r in index.collect()} == {
        ("asthma", 1): round(rarity * 2.2 * 2 / (2 + 0.3 + 0.9 * 2), 9), ("dust", 3): round(rarity * 2.2 / (1 + 0.3 + 0.9), 9)}


def test_words_are_counted_report_by_report(spark):
    """No table of words is held for a whole task. Reports without words, and ids that come twice, have rows of their own."""
    reports = [(1, ["gout", "Gout", "ÉTÉ", "été", "a", "GOUT"]), (2, []), (3, ["ΟΔΟΣ", "x"]), (4, ["b"] * 1000 + ["B", "c"]), (5, ["z"]), (5, [])]
    counts = word_counts(spark.createDataFrame(reports, "VAERS_ID long, words array<string>"))
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()
    assert Counter(map(tuple, counts.collect())) == Counter(
        (i, len(words), word, n) for i, words in reports for word, n in [(None, 1), *Counter(w.lower() for w in words).items()])
