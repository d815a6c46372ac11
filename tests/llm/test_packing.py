"""Packing: every token once, no gaps, ids as the tokenizers library gives them."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from cohortlens.llm.packing import best_fit, pack_documents, plan_places

WORDS = ["The", "year", "1999", "can't", "Über", "日本語", "!!", "\n\n", "  ", "naïve", "<|endoftext|>", "\t", "ÅÅÅÅ"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(WORDS, n)) for n in [*rng.integers(1, 600, 200), 9000]]
    return list(enumerate([None, "", "x", *texts, texts[0]]))


def test_pieces_and_places(spark, rows):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, t, 7, 7) for i, t in rows], "doc_id long, text string, length int, piece int")
    got = pack_documents(docs).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 1024)))
        assert all(r.length == 1024 for r in own[1:])
        at = 0
        for r in own:
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 1024 + 1


def test_plan_uses_every_document_once_and_wastes_little():
    rng = np.random.default_rng(5)
    histogram = np.bincount(np.minimum(rng.lognormal(5.5, 0.9, 200_000).astype(int) + 5, 1024), minlength=1025)
    plan = plan_places(histogram)
    sequences = plan["sequence"].max() + 1
    assert set(plan["length"]) == set(np.flatnonzero(histogram))
    assert sequences <= 1.005 * (histogram @ np.arange(1025)) / 1024


def test_best_fit_fills_whole_groups():
    histogram = np.zeros(11, int)
    histogram[[6, 4, 3]] = 5, 3, 4
    got = best_fit(histogram)
    assert sum(got.values()) == 5 + 1 and sum(len(p) * c for p, c in got.items()) == 12


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
