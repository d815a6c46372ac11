"""Texts with their middle last against the same made with plain strings."""

import hashlib
import random

from cohortlens.llm.fill_middle import Frames, fill_in_middle, with_digests, with_text


def expected(doc_id, text):
    text = text or ""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def made_up_rows():
    rng = random.Random(2)
    text = lambda n: "".join(rng.choices("ab é\n😀<>PSM", k=n))
    rows = [(i, text(rng.choice([1, 2, 5, 20, 100, 3000]))) for i in range(300)]
    return rows + [(-5, "short"), (300, None), (301, ""), (302, "a<M>b"), (None, "no id"), (3, rows[3][1]), (304, "<" * 50), (305, "S>" * 40)]


def test_equals_plain_strings(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, n int, frames string")
    want = sorted(((i, *expected(i, t), t or "") for i, t in rows), key=str)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for size in (7, 1 << 16):
        moved = fill_in_middle(docs, frame_chars=size)
        got = sorted(((*r,) for r in with_digests(moved).collect()), key=str)
        assert got == sorted(((i, n, form, a, m, sha(out), sha(t)) for i, n, form, a, m, out, t in want), key=str)
        assert sorted(((*r,) for r in with_text(moved).collect()), key=str) == sorted(((w[0], w[5]) for w in want), key=str)
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    assert with_digests(fill_in_middle(docs.limit(0))).collect() == []


def test_cuts_move_whole_frames_unopened():
    text = "".join(map(chr, range(40, 140)))
    frames = Frames.of(text, 10)
    for at in range(101):
        left, right = frames.cut(at)
        assert "".join(left.read()) == text[:at] and "".join(right.read()) == text[at:]
        assert left.starts[-1] == at and right.starts[-1] == 100 - at
        assert len(set(left.data + right.data) & set(frames.data)) >= 9
    assert "".join(frames.read(15, 38)) == text[15:38]
    assert frames.find(text[8:12]) == 8 and frames.find(text[30:33], 25) == 30
