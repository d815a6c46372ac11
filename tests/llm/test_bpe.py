"""BPE ids against the tiktoken library, and exact round trips."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm.bpe import SPLIT_PATTERN, Encoder, RankedMerges, default_ranks, encode_documents, encoding_digests, load_merges


@pytest.fixture(scope="module")
def reference():
    with open(default_ranks(), "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    return tiktoken.Encoding("reference", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(2)
    letters = "abcdefgh ESTñüß日本語\n\t'!19 "
    long_words = ["a" * 5000, "ab" * 3000, "".join(rng.choices("etaoins", k=20000)), "日本" * 2000]
    return [None, "", " ", "  \n x", *long_words, *("".join(rng.choices(letters, k=rng.randrange(1, 400))) for _ in range(300))]


def test_documents_match_and_round_trip(spark, reference):
    rows = list(enumerate(odd_texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    ids = dict(encode_documents(docs).collect())
    digests = {r.doc_id: r for r in encoding_digests(docs).collect()}
    for i, text in rows:
        want = reference.encode_ordinary(text or "")
        assert ids[i] == want, f"document {i}"
        assert digests[i].n_tokens == len(want)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, want)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_many_words_at_once(reference):
    rng = random.Random(8)
    parts = ["th", "an", "er", "ing", "tion", "ha", "ed", "wh", "é", "ß"]
    texts = [" ".join("".join(rng.choices(parts, k=rng.randrange(1, 7))) for _ in range(200)) for _ in range(150)]
    encoder = Encoder(load_merges(default_ranks()))
    ids, first = encoder.ids(encoder.number(texts))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [reference.encode_ordinary(t) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=40), max_size=8))
def test_any_text(reference, texts):
    encoder = Encoder(load_merges(default_ranks()))
    ids, first = encoder.ids(encoder.number(texts))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [reference.encode_ordinary(t) for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.permutations([b"ab", b"bc", b"abc", b"ca", b"aa", b"aab", b"bca", b"cab", b"aaaa", b"abab", b"bb"]),
       st.text("abc", min_size=1, max_size=30))
def test_any_order_of_ranks(order, text):
    """Made-up vocabularies in which longer tokens may rank before their parts."""
    ranks = {bytes([b]): b for b in range(256)} | {t: 256 + i for i, t in enumerate(order)}
    parts = [bytes([b]) for b in text.encode()]
    while True:
        found = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not found:
            break
        _, i = min(found)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    ids, _ = RankedMerges(ranks).encode([text.encode()])
    assert ids.tolist() == [ranks[p] for p in parts]


def test_empty_table(spark):
    assert encoding_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
