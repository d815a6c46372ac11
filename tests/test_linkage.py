"""Pairs are found by their details alone, also among many records that look alike."""

import random

from cohortlens.operators.linkage import Detail, link_records

DETAILS = (Detail("day", near=1), Detail("place"), Detail("kind"), Detail("age"))
BLOCKS = (("place", "kind"), ("day", "age"))


def test_finds_changed_copies_and_leaves_others_alone(spark):
    rng = random.Random(8)
    made_up = lambda i: [i, rng.randrange(400), rng.randrange(60), rng.randrange(300), rng.randrange(90)]
    rows = [made_up(i) for i in range(1, 3001)]
    for i, row in enumerate(rows[:600]):
        copy = [-row[0], *row[1:]]
        copy[1] += i % 4 == 0                       # a day later
        copy[1 + i % 4] = None if i % 4 else copy[1]
        rows.append(copy)
    # Many records that agree in what the blocks ask for and differ in the rest.
    rows += [[10_000 + i, i % 400, 1, 2, None] for i in range(800)] + [[20_000, None, None, None, None]]
    records = spark.createDataFrame(rows, "id long, day int, place int, kind int, age int")
    pairs = {(r.id_a, r.id_b): r.match_probability for r in link_records(records, "id", DETAILS, BLOCKS).collect()}
    assert all(a < b and 0.5 <= p <= 1 for (a, b), p in pairs.items())
    copies = [p for p in pairs if p[0] < 0]
    right = sum(a == -b for a, b in copies)
    assert right >= 0.9 * 600 and right >= 0.9 * len(copies)
    assert link_records(records.limit(0), "id", DETAILS, BLOCKS).collect() == []
    assert link_records(records.limit(1), "id", DETAILS, BLOCKS).collect() == []
