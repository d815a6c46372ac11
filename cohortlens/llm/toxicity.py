"""Toxicity by multiple-instance learning.

Labels say whether a document is toxic, not where. The model scores sentences and combines them
by noisy-or: a document is clean only if every sentence is. Training on document labels therefore
moves the blame to the sentences that explain them, and the trained model points at those.

A sentence's features are its words without trailing punctuation and their first bytes, hashed
into a fixed table of weights.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import LOWER, chunks, prefix_hash, range_hash, word_spans

TRAIN_ROWS = 12_000                               # labelled documents that the model is fitted on, about
TABLE_BITS = 20
PREFIXES = (3, 4, 5)
EPOCHS, BATCH, RATE, CAUTION, START = 8, 64, 0.3, 0.1, -8.0
ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
PUNCTUATION = np.array([chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" for b in range(256)])


class Sentences(NamedTuple):
    features: np.ndarray                          # one row of table places for each word
    first_word: np.ndarray                        # of each sentence
    first: np.ndarray                             # sentence of each text, and their number at the end
    spans: tuple[np.ndarray, np.ndarray]          # byte range of each sentence


def sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    """Cut texts into sentences, after ``.``, ``!``, ``?`` and at line breaks."""
    data = LOWER[data]
    start, end, of_text = word_spans(data, offsets)
    opens = np.zeros(len(start) + 1, bool)
    if len(start):
        after = data[np.minimum(end, len(data) - 1)]
        opens[1:] = ENDS_SENTENCE[data[end - 1]] | (after == 10) | (after == 13)
        opens[of_text] = True
    opens[0] = True
    first_word = np.flatnonzero(opens[:-1])
    core = end.copy()
    for _ in range(3):
        core -= PUNCTUATION[data[core - 1]] & (core - start > 1)
    sums = prefix_hash(data)
    places = [range_hash(sums, start, core)] + [range_hash(sums, start, np.minimum(start + n, core)) for n in PREFIXES]
    features = (np.stack(places, 1) & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int32)
    last_word = np.append(first_word[1:], len(start)) - 1
    spans = (start[first_word], end[last_word]) if len(start) else (start, end)
    return Sentences(features, first_word, np.searchsorted(first_word, of_text), spans)


class Model(NamedTuple):
    weights: np.ndarray
    bias: float

    def sentence_logits(self, s: Sentences) -> np.ndarray:
        each = self.weights[s.features].sum(1)
        return self.bias + (np.add.reduceat(each, s.first_word) if len(each) else each)

    def text_scores(self, s: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Noisy-or over each text's sentences, and the sentences' own logits. A text without
        words scores like one sentence that says nothing."""
        logits = self.sentence_logits(s)
        clean = np.concatenate([[0.0], np.cumsum(np.logaddexp(0, logits))])
        total = clean[s.first[1:]] - clean[s.first[:-1]]
        total[s.first[1:] == s.first[:-1]] = np.logaddexp(0, self.bias)
        return -np.expm1(-total), logits


def fit(texts, toxic: np.ndarray) -> Model:
    """Gradient steps on the log loss of the noisy-or. Each weight slows down by the steps it has
    made; starting from ``CAUTION``, places that few texts touch stay close to zero."""
    runs = [(sentences(data, offsets), toxic[a:b]) for a, b, data, offsets in chunks(texts)]
    weights, seen = np.zeros(1 << TABLE_BITS), np.full(1 << TABLE_BITS, CAUTION)
    bias, rng = START, np.random.default_rng(3)
    batches = [(r, a) for r, (s, y) in enumerate(runs) for a in range(0, len(y), BATCH)]
    for _ in range(EPOCHS):
        for r, a in (batches[i] for i in rng.permutation(len(batches))):
            s, y = runs[r]
            b = min(a + BATCH, len(y))
            lo, hi = s.first[a], s.first[b]
            if lo == hi:
                continue
            word_lo = s.first_word[lo]
            word_hi = s.first_word[hi] if hi < len(s.first_word) else len(s.features)
            features = s.features[word_lo:word_hi]
            logits = bias + np.add.reduceat(weights[features].sum(1), s.first_word[lo:hi] - word_lo)
            owner = np.repeat(np.arange(b - a), np.diff(s.first[a:b + 1]))
            clean = np.exp(-np.bincount(owner, np.logaddexp(0, logits), b - a))
            blame = np.where(y[a:b] == 1, -clean / np.maximum(1 - clean, 1e-6), 1.0)
            slope = blame[owner] / (1 + np.exp(-np.maximum(logits, -500)))
            each = np.repeat(slope, np.diff(np.append(s.first_word[lo:hi], word_hi)))
            places, at = np.unique(features, return_inverse=True)
            step = np.bincount(at.ravel(), np.repeat(each, features.shape[1]), len(places))
            seen[places] += step * step
            weights[places] -= RATE * step / np.sqrt(seen[places])
            bias -= 0.002 * slope.sum() / len(clean)
    weights[np.abs(weights) < 0.05] = 0         # noise that would add up over long texts
    return Model(weights.astype(np.float32), float(bias))


def held_out(doc_id, parts: int = 5):
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == 0


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on about ``TRAIN_ROWS`` of the labelled documents that are not held out."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out("doc_id")).select("doc_id", "toxic")
    share = int(min(1.0, TRAIN_ROWS / max(known.count(), 1)) * (1 << 31))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) < share)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").orderBy("doc_id").select("text", "toxic").toArrow()
    if not rows.num_rows:
        return Model(np.zeros(1 << TABLE_BITS, np.float32), START)
    return fit(rows.column(0), rows.column(1).to_numpy())


def scored(model: Model, batches: Iterator[pa.RecordBatch], column: str):
    """For each run of rows: the rows, their scores, and the worst sentence of each toxic one."""
    for batch in batches:
        texts = batch.column(column)
        for first, end, data, offsets in chunks(texts):
            s = sentences(data, offsets)
            scores, logits = model.text_scores(s)
            worst = [None] * (end - first)
            for i in np.flatnonzero(scores >= 0.5):
                if s.first[i] < s.first[i + 1]:
                    k = s.first[i] + np.argmax(logits[s.first[i]:s.first[i + 1]])
                    worst[i] = data[s.spans[0][k]:s.spans[1][k]].tobytes().decode("utf-8", "replace")
            yield batch.slice(first, end - first), scores, worst


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score the ``text`` of every row of ``docs`` with a model learned from ``labels`` (``doc_id``,
    ``toxic`` 0 or 1): ``doc_id, held_out, score, predicted, worst_sentence``.

    ``score`` is the probability of being toxic, ``predicted`` is 1 from 0.5 on, and such texts show
    the sentence that counts most. Held-out documents (a fifth) are never learned from. NULL, empty
    and blank texts score close to 0; rows that repeat are scored alike; without labels nothing is
    toxic. Other columns are ignored."""
    model = train(docs, labels)

    def run(batches):
        for rows, scores, worst in scored(model, batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(worst, pa.string())],
                ["doc_id", "score", "predicted", "worst_sentence"])
    return (docs.select("doc_id", "text")
            .mapInArrow(run, "doc_id long, score double, predicted int, worst_sentence string")
            .select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "worst_sentence"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`toxicity_scores` finds clean."""
    model = train(docs, labels)

    def run(batches):
        for rows, scores, _ in scored(model, batches, "text"):
            yield rows.filter(pa.array(scores < 0.5))
    return docs.mapInArrow(run, docs.schema)
