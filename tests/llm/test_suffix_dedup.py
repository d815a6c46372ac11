"""Removed bytes against a brute-force search, and the merge on its own."""

import random

import numpy as np
import pyarrow as pa

from cohortlens.llm.suffix_dedup import PREFIX, LoserTree, anchors, common, remove_repeats, repeated_ranges
from cohortlens.llm.words import prefix_hash, range_hash, utf8


def brute_force(rows, length):
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - length + 1):
            piece = raw[s:s + length]
            if piece in seen:
                gone[s:s + length] = b"\1" * length
            seen.add(piece)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    return out


def made_up_rows():
    rng = random.Random(9)
    text = lambda n: "".join(rng.choices("abcdeé fg\n", k=n))
    shared = [text(n) for n in (60, 100, 101, 130, 300, 1000)]
    rows = []
    for i in range(150):
        parts = [text(rng.randrange(0, 150))]
        for _ in range(rng.randrange(0, 4)):
            piece = rng.choice(shared)
            at = rng.randrange(0, len(piece) // 3)
            parts += [piece[at:] if rng.random() < 0.5 else piece[:len(piece) - at], text(rng.randrange(0, 40))]
        rows.append((i * 7 % 150, "".join(parts)))
    return rows + [(200, None), (201, ""), (202, "a" * 5000), (203, "ab" * 400), (204, rows[3][1]), (205, "x" * 99)]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, start int, part int")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect())
    for g, w in zip(got, brute_force(rows, 100), strict=True):
        assert g == w
    assert remove_repeats(docs.limit(0)).collect() == []


def test_each_string_has_the_anchor_of_smallest_hash():
    texts = [None, "", *(t for _, t in made_up_rows()), "", "y" * 100, None]
    data, offsets = utf8(pa.array(texts))
    for length in (48, 100):
        hashes = range_hash(prefix_hash(data), places := np.arange(len(data) - PREFIX + 1), places + PREFIX)
        want = {s: (t, s + int(hashes[s:s + length - PREFIX + 1].argmin()))
                for t, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())) for s in range(a, b - length + 1)}
        found = list(zip(*(x.tolist() for x in anchors(data, offsets, length))))
        assert {s: (t, place) for place, _, t, low, high in found for s in range(low, high + 1)} == want
        assert sum(high - low + 1 for *_, low, high in found) == len(want) and all(key == hashes.view(np.int64)[place] for place, key, *_ in found)
    assert [len(x) for x in anchors(data[:99], np.array([0, 99]), 100)] == [0] * 5


def test_merge_of_front_coded_runs():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(1, 12))) + b"\xff" for _ in range(rng.randrange(0, 60))) for _ in range(11)]
    coded = [[(common(s, run[i - 1], 0) if i else 0, s, None) for i, s in enumerate(run)] for run in runs]
    merged = list(LoserTree(coded))
    assert [s for _, s, _ in merged] == sorted(s for run in runs for s in run)
    assert all(n == common(b, a, 0) for (_, a, _), (n, b, _) in zip(merged, merged[1:]))
    assert list(LoserTree([])) == []


def test_finished_steps_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        files = [files.apply(i) for i in range(files.size())]
        return {f.getName(): f.length() for f in files if f.getName().startswith("shuffle_") and f.getName().endswith(".data")}
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string")
    before = shuffled()
    remove_repeats(docs)
    left = {name: size for name, size in shuffled().items() if name not in before}
    assert sum(left.values()) < 10_000            # a count of anchors may still be there, no texts


def test_ranges_that_another_text_has(spark):
    texts = [(1, "q" * 30 + "0123456789" * 6), (2, "0123456789" * 6 + "r" * 30), (3, "s" * 200)]
    got = repeated_ranges(spark.createDataFrame(texts, "doc_id long, text string"), 48, elsewhere=True).collect()
    assert {r.doc_id: (min(x.start for x in r.ranges), max(x.end for x in r.ranges)) for r in got} == {1: (30, 90), 2: (0, 60)}
