"""Repeated passages in made-up documents: planted ones are found, the rest is left alone."""

import random

import numpy as np

from cohortlens.llm import passages
from cohortlens.llm.passages import compact_windows, finer_keys, measure, repeated_passages, surroundings, without_repeats


def made_up_documents():
    rng = random.Random(12)
    vocabulary = [f"v{k}" for k in range(3000)]
    words = lambda n: rng.choices(vocabulary, k=n)
    passages = [words(n) for n in (55, 70, 120, 400)]
    rows, planted = [], {}
    for i in range(240):
        text = words(rng.randrange(0, 300))
        if i % 3 == 0:
            p = i // 3 % len(passages)
            copy = list(passages[p])
            if i % 2 and len(copy) > 100:         # a light edit in every other one
                copy[len(copy) // 2] = "edited"
            at = rng.randrange(len(text) + 1)
            text[at:at] = copy
            planted[i] = (p, at, len(copy))
        rows.append((i, rng.choice([" ", "\n", "  "]).join(text)))
    return rows + [(900, None), (901, ""), (902, "x " * 30_000), (903, "x " * 30_000)], planted


def test_planted_passages(spark):
    rows, planted = made_up_documents()
    docs = spark.createDataFrame([(i, t, "en", 0, 5) for i, t in rows], "doc_id long, text string, lang string, n_chars long, source int")
    got = {}
    for r in repeated_passages(docs).collect():
        assert r.source_doc_id < r.doc_id and r.n_words >= 50
        got.setdefault(r.doc_id, []).append((r.first_word, r.first_word + r.n_words))
    first = {}
    for i, (p, at, n) in sorted(planted.items()):
        if p in first:
            assert i in got, (i, p)
            covered = {w for a, b in got[i] for w in range(a, b)}
            assert len(covered & set(range(at, at + n))) >= 0.9 * n and len(covered) <= n + 10
        first.setdefault(p, i)
    assert set(got) == set(planted) - set(first.values()) | {903}
    clean = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert set(clean) == {i for i, _ in rows} - {903} and clean[0].asDict().keys() == set(docs.columns)
    for i, text in rows[:-1]:
        assert clean[i].text == text if i not in got else len(clean[i].text) < len(text)


def test_windows_are_the_wide_nodes_of_the_cartesian_tree():
    hashes = np.random.default_rng(0).permutation(500).astype(np.uint64)
    want = []
    for i, h in enumerate(hashes):
        low = max([j + 1 for j in range(i) if hashes[j] < h], default=0)
        high = min([j for j in range(i + 1, 500) if hashes[j] < h], default=500)
        want += [i] * (high - low >= 30)
    assert sorted(compact_windows(hashes, 30)) == want


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_columns_with_clashing_names(spark):
    passage = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, passage, 7, "a", "b"), (2, passage + " more", 8, None, "c"), (3, None, None, "d", None)],
                                 "doc_id long, text string, _id int, _cuts string, source string")
    assert sorted(map(tuple, without_repeats(docs).collect())) == [
        (1, passage, 7, "a", "b"), (2, "more", 8, None, "c"), (3, None, None, "d", None)]


def test_a_common_phrase_is_no_passage(spark):
    """Made-up documents with one phrase of 30 words, too short for a passage, amid text of their own."""
    rng = random.Random(8)
    words = lambda n: [f"u{rng.randrange(10 ** 9)}" for _ in range(n)]
    phrase = words(30)
    rows = [(i, " ".join(words(60) + phrase + words(60))) for i in range(100)]
    assert repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).isEmpty()


def test_copies_behind_other_versions(spark):
    """Made-up form letters: earlier documents hold versions of a passage that are too different."""
    rng = random.Random(5)
    words = lambda n: [f"u{rng.randrange(10 ** 9)}" for _ in range(n)]
    rows, copies = [], []
    for group in range(20):
        letter = words(100)
        for version in range(14):
            other = [w if (k + version) % 14 else f"name{group}x{version}x{k}" for k, w in enumerate(letter)]
            rows.append((len(rows), " ".join(words(30) + other + words(30))))
        for _ in range(2):
            rows.append((len(rows), " ".join(words(30) + letter + words(30))))
        copies.append(rows[-1][0])
    got = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(got) == set(copies)
    assert all((got[i].source_doc_id, got[i].first_word, got[i].n_words) == (i - 1, 30, 100) for i in copies)


def test_passages_that_stand_apart_in_the_source():
    tokens = np.random.default_rng(3).permutation(5000).astype(np.int32)
    for n, gap in ((60, 40), (500, 300)):
        source = tokens[:2 * n + gap].copy()
        source[n + 5] = source[n + gap]           # the second passage begins like something before it
        own = np.concatenate([source[:n], source[n + gap:]])
        for anchors in ([10], [n + 10], [10, n + 10]):
            got = sorted(measure(own, source, np.argsort(source, kind="stable"), anchors, 46, 80))
            assert got == [(0, n + 1), (n, 2 * n)]   # the token that both have belongs to both


def test_few_rows_for_passages_with_many_versions(spark):
    """Made-up letters of which each has its own edits: one is like many others, each in other places."""
    rng = random.Random(4)
    letter = [f"u{k}" for k in range(900)]
    rows = []
    for i in range(60):
        own = list(letter)
        for k in range(rng.randrange(90), 900, 90):
            own[k] = f"edit{i}x{k}"
        rows.append((i, " ".join(own)))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_doc = {}
    for r in found:
        by_doc.setdefault(r.doc_id, []).append((r.first_word, r.first_word + r.n_words))
    assert len(by_doc) == 59
    for spans in by_doc.values():                 # any two but neighbours are apart
        spans.sort()
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[2:]))


def test_surroundings_of_a_phrase_and_of_a_passage():
    rng = np.random.default_rng(1)
    phrase, passage = rng.integers(0, 2 ** 31, 26), rng.integers(0, 2 ** 31, 46)
    passage[20:25] = 0
    for shared, wanted in ((phrase, False), (passage, True)):
        at = np.array([105])
        a, b = (np.concatenate([rng.integers(0, 2 ** 31, 100), shared, rng.integers(0, 2 ** 31, 100)]).astype(np.int32) for _ in range(2))
        if wanted:
            b[120:125] = 1
        (x, needed), (y, _) = surroundings(a, at, 46), surroundings(b, at, 46)
        assert (int(np.bitwise_count((x & y).view(np.uint64)).sum()) >= needed[0]) == wanted


def test_an_edit_near_the_end_of_a_short_passage():
    source = np.random.default_rng(6).permutation(5000)[:200].astype(np.int32)
    own = np.arange(6000, 6150, dtype=np.int32)
    own[50:98] = source[80:128]
    own[60:65] = 1                                # ten tokens before the edit, 33 after it
    for anchor in (52, 70, 95):
        assert measure(own, source, np.argsort(source, kind="stable"), [anchor], 46, 80) == [(50, 98)]


def test_comparisons_grow_with_the_documents_and_not_their_pairs(spark, monkeypatch):
    """Made-up versions of one letter, each with edits of its own in so many places that most pairs differ too much."""
    rng = random.Random(9)
    letter = [f"u{k}" for k in range(200)]
    rows = []
    for i in range(120):
        own = list(letter)
        for k in rng.sample(range(200), 8):
            own[k] = f"edit{i}x{k}"
        rows.append((i, " ".join(own)))
    compared, keep = set(), passages.keep

    def count(df, name):
        kept = keep(df, name)
        if {"doc_id", "source"} <= set(kept.columns):
            compared.update(map(tuple, kept.select("doc_id", "source").distinct().collect()))
        return kept
    monkeypatch.setattr(passages, "keep", count)
    repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert 119 <= len(compared) <= 15 * 120       # of 7,140 pairs


def test_texts_with_a_passage_in_common_share_a_finer_key():
    rng = np.random.default_rng(2)
    new = lambda n: rng.integers(-2 ** 31, 2 ** 31, n).astype(np.int32)
    for _ in range(50):
        passage = new(46)
        found = []
        for _ in range(2):
            text = np.concatenate([new(rng.integers(0, 60)), passage, new(rng.integers(0, 60))])
            at = compact_windows(text.astype(np.uint64), 8)
            found.append(set(finer_keys(text, at[at + 13 <= len(text)], 46, 20)[0].tolist()))
        assert found[0] & found[1]
    assert not len(finer_keys(passage[:20], np.array([0, 3]), 46, 20)[0])
