"""Toxicity scores: held-out accuracy on made-up documents, blame on the right sentence."""

import random
import zlib

from cohortlens.llm.toxicity import toxicity_scores, without_toxic


def made_up_documents():
    """Harmless words, and for a fifth of the documents one sentence with a made-up insult."""
    rng = random.Random(6)
    words = [a + b for a in ("ba", "lo", "mi", "ter", "sun") for b in ("ra", "ne", "kol", "win", "dy", "fa")]
    rows, labels = [], []
    for i in range(1500):
        sentences = [" ".join(rng.choices(words, k=rng.randrange(3, 12))) for _ in range(rng.randrange(1, 15))]
        toxic = i % 5 == 0
        if toxic:
            sentences.insert(rng.randrange(len(sentences) + 1), f"you {rng.choice(['Grobnik', 'snarlop'])} you")
        rows.append((i, rng.choice([". ", "!\n"]).join(sentences), i))
        labels.append((i, None if i % 50 == 7 else int(toxic)))
    return rows + [(2000, None, 0), (2001, "", 0), (2002, " \n", 0), (2003, "ba " * 200_000, 0), (5, rows[5][1], 0)], labels


def test_held_out_documents(spark):
    rows, labels = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic long")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity_scores(docs, marks).collect()
    assert len(got) == len(rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    wrong = [r for r in got if r.held_out and r.predicted != (r.doc_id < 1500 and r.doc_id % 5 == 0)]
    assert len(wrong) <= 2
    blamed = [r.worst_sentence for r in got if r.predicted]
    assert sum("grobnik" in s.lower() or "snarlop" in s for s in blamed) >= 0.98 * len(blamed)
    clean = without_toxic(docs, marks)
    assert clean.columns == docs.columns and clean.count() == sum(1 - r.predicted for r in got)


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity_scores(docs, none).first().predicted == 0
    assert toxicity_scores(docs.limit(0), none).collect() == []
