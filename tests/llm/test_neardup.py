"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np

from cohortlens.llm.neardup import near_duplicates
from cohortlens.llm.superminhash import signatures
from cohortlens.llm.words import mix


def brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = ({tuple(words[k:k + size]) for k in range(len(words) - size + 1)}
                   if len(words) >= size else {tuple(words)} - {()})
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return sorted((i, len(sets[i]), top(i), top(i) == i) for i in ids)


def made_up_rows():
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = [(1, None), (2, ""), (3, " \n "), (4, "One"), (5, "oNE"), (6, "one two"), (7, "É x"), (8, "é x")]
    base = rng.choices(vocabulary, k=120)
    for i in range(100, 480):                     # copies with few to many changed words
        words = list(base)
        for _ in range(rng.randrange(0, 22)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i, rng.choice([" ", "  ", "\t"]).join(words)))
    rows += [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 60)))) for i in range(1000, 1200)]
    rows += [(i + 5000, t) for i, t in rows[::9]]
    rows.append((9000, " ".join(rng.choices(vocabulary, k=30000))))
    rng.shuffle(rows)
    return rows


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, n int, hub int")
    for size in (2, 5):
        got = sorted(map(tuple, near_duplicates(docs, size).collect()))
        assert got == brute_force(rows, size, 80)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_signature_visits_every_place_once_and_estimates_similarity():
    one = signatures(mix(np.arange(3, dtype=np.uint64)), np.arange(4), 16)
    assert (np.sort(np.floor(one), axis=1) == np.arange(16)).all()
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 1200).astype(np.uint64)
    both = signatures(np.concatenate([pool[:900], pool[300:]]), np.array([0, 900, 1800]), 4096)
    assert abs((both[0] == both[1]).mean() - 0.5) < 0.04
