"""Phrases found through the index against a plain search in lists of words."""

import random
import re

from cohortlens.llm import phrase_index
from cohortlens.llm.phrase_index import build_index, find_phrases


def words(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def runs_of(hit):
    edges = [i for i in range(len(hit) + 1) if (i < len(hit) and hit[i]) != (i > 0 and hit[i - 1])]
    return list(zip(edges[::2], edges[1::2]))


def brute_force(docs, items, length):
    out = []
    for doc_id, text in docs:
        own, named = words(text), set()
        hit = [False] * len(own)
        for item, phrase in items:
            w = words(phrase)
            n = min(length, len(w))
            for j in range(len(w) - n + 1 if n else 0):
                for i in range(len(own) - n + 1):
                    if own[i:i + n] == w[j:j + n]:
                        hit[i:i + n] = [True] * n
                        named.add(item)
        out.append((doc_id, len(own), sum(hit), runs_of(hit), sorted(str(i) for i in named if i is not None)))
    return sorted(out, key=str)


def near_brute_force(docs, items, span):
    out = []
    for doc_id, text in docs:
        own = words(text)
        named = [str(item) for item, phrase in items if item is not None and words(phrase)
                 and any(set(words(phrase)) <= set(own[s:s + span]) for s in range(len(own)))]
        out.append((doc_id, sorted(set(named))))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice(["a", "b", "cé", "D1", "d1", "ß"]) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 3, 5, 8, 30]))) for i in range(25)]
    items += [(25, "a " * 40), (26, None), (27, " ., "), (None, "b b ß ß"), (3, "ß a ß"), (3, items[3][1])]
    docs = [(i, text(rng.randrange(0, 60)) + rng.choice(items)[1:][0].__str__() + text(rng.randrange(0, 20))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "a " * 3000), (63, "!?"), (5, docs[5][1]), (None, docs[6][1]), (64, "a"), (65, "b")]
    return docs, items


def tables(spark, docs, items):
    return (spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, segment int, places string"),
            spark.createDataFrame([(i, t, 2) for i, t in items], "item_id long, text string, words int"))


def results(found):
    return sorted(((r.doc_id, r.n_words, r.n_hit, [tuple(x) for x in r["runs"]], r["items"]) for r in found.collect()), key=str)


def test_phrases_equal_brute_force(spark, monkeypatch):
    docs, items = made_up_rows()
    want = brute_force(docs, items, 4)
    index = build_index(tables(spark, docs, items)[0])
    phrases = tables(spark, docs, items)[1]
    assert results(find_phrases(index, phrases, 4)) == want
    # Several blocks of phrases and long items in pieces give the same.
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", 60)
    monkeypatch.setattr(phrase_index, "PIECE_WORDS", 7)
    assert results(find_phrases(index, phrases, 4)) == want


def test_near_words_equal_brute_force(spark):
    docs, items = made_up_rows()
    index, phrases = build_index(tables(spark, docs, items)[0]), tables(spark, docs, items)[1]
    got = [(d, named) for d, _, _, _, named in results(find_phrases(index, phrases, 6, ordered=False))]
    assert sorted(got, key=str) == near_brute_force(docs, items, 6)


def test_small_segments_and_empty_tables(spark):
    docs, items = made_up_rows()
    d, i = tables(spark, docs, items)
    assert results(find_phrases(build_index(d.coalesce(1), segment_bytes=100), i, 10)) == brute_force(docs, items, 10)
    assert results(find_phrases(build_index(d), i.limit(0), 4)) == brute_force(docs, [], 4)
    assert find_phrases(build_index(d.limit(0)), i).collect() == []
