"""Finding benchmark phrases in a corpus through a positional inverted index.

The index stores, for every segment of some megabytes of text, the places of each term. A search
takes its phrases in blocks of bounded size to every segment. There each phrase starts from its
rarest term: the places of that term, less the term's offset in the phrase, are the places where
the phrase could begin, and the lists of the other terms, shifted alike, are intersected with them
from the rarest on. A proximity search asks instead for all terms within a few words, in any order.

Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case. They
are known by 64-bit hashes. The words of a segment are numbered through, with one number left free
after each text, so that no phrase runs across two texts.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import keep
from cohortlens.llm.words import chunks, word_hashes

SEGMENT_BYTES = 4 << 20
BLOCK_WORDS = 500_000                             # words of the phrases searched for at once
PIECE_WORDS = 50_000
CANDIDATES = 1 << 22                              # places that are compared at once
_BYTES = np.arange(256)
BREAKS = ~(((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128))


# --- the index ----------------------------------------------------------------------------

def _segments(limit: int):
    def segments(batches):
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column(1), limit):
                terms, begins = word_hashes(data, offsets, BREAKS)
                places = np.arange(len(terms)) + np.repeat(np.arange(end - first), np.diff(begins))
                order = np.argsort(terms, kind="stable")
                terms = terms[order]
                opens = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[:len(terms)])
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column(0).slice(first, end - first).to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.diff(begins)], pa.list_(pa.int64())),
                    pa.array([terms[opens].tobytes()], pa.binary()),
                    pa.array([np.append(opens, len(terms)).astype(np.uint32).tobytes()], pa.binary()),
                    pa.array([places[order].astype(np.uint32).tobytes()], pa.binary()),
                ], ["doc_ids", "sizes", "terms", "bounds", "places"])
    return segments


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """The written index of ``docs`` (``doc_id, text``; other columns are ignored): a row for each
    segment with its documents, their numbers of words, the sorted terms and their places."""
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _segments(segment_bytes), "doc_ids array<long>, sizes array<long>, terms binary, bounds binary, places binary")
    return keep(rows.withColumn("segment", F.monotonically_increasing_id()), "phrase-index")


# --- what is searched for -------------------------------------------------------------------

@dataclass
class Phrases:
    """A block of phrases: rows of numbers into ``terms``, filled up with -1, and for each phrase
    the items that hold it (``owners[bounds[i]:bounds[i + 1]]``, numbers into ``items``)."""
    terms: np.ndarray
    rows: np.ndarray
    items: list
    owners: np.ndarray
    bounds: np.ndarray


def _pieces(length: int, ordered: bool):
    """The words of each item, long ones in pieces that share ``length - 1`` words. Without
    ``ordered``, the distinct words of each item that has no more than ``length``."""
    def words(batches):
        for batch in batches:
            ids, pieces = [], []
            for first, end, data, offsets in chunks(batch.column(1)):
                terms, begins = word_hashes(data, offsets, BREAKS)
                for i in range(end - first):
                    own = terms[begins[i]:begins[i + 1]].view(np.int64)
                    if not ordered and len(own := np.unique(own)) > length:
                        continue
                    for at in range(0, max(len(own) - length + 1, min(len(own), 1)), PIECE_WORDS):
                        ids.append(batch.column(0)[first + i].as_py())
                        pieces.append(own[at:at + PIECE_WORDS + length - 1])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(pieces, pa.list_(pa.int64()))], ["item", "words"])
    return words


def _block(pieces, length: int) -> Phrases:
    """Every ``length`` consecutive words of the pieces, or all the words of a shorter one."""
    names = sorted({p.item for p in pieces if p.item is not None})
    number = {name: i for i, name in enumerate(names)}
    rows, owners = [np.zeros((0, length), np.int64)], [np.zeros(0, np.int64)]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.array(p.words, np.int64).view(np.uint64) for p in pieces)]))
    for p in pieces:
        own = np.searchsorted(terms, np.array(p.words, np.int64).view(np.uint64))
        if len(own) < length:
            own = np.append(own, np.full(length - len(own), -1))
        found = np.lib.stride_tricks.sliding_window_view(own, length)
        rows.append(found)
        owners.append(np.full(len(found), number.get(p.item, -1)))
    rows, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners)]), axis=1)
    pairs = pairs[:, pairs[1] >= 0]
    return Phrases(terms, rows, names, pairs[1], np.searchsorted(pairs[0], np.arange(len(rows) + 1)))


# --- the search in one segment --------------------------------------------------------------

class Postings:
    """The lists of a segment for the terms of a block."""

    def __init__(self, terms: np.ndarray, bounds: np.ndarray, places: np.ndarray, wanted: np.ndarray):
        at = np.searchsorted(terms, wanted)
        there = np.append(terms, np.uint64(0))[at] == wanted
        there &= at < len(terms)
        at[~there] = 0
        bounds = bounds.astype(np.int64) if len(terms) else np.zeros(2, np.int64)
        self.first = bounds[at]
        self.sizes = np.where(there, bounds[at + 1] - self.first, 0)
        self.places = places

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of each of ``terms``, one list after the other, and whose they are."""
        sizes = self.sizes[terms]
        which = np.repeat(np.arange(len(terms)), sizes)
        within = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.places[self.first[terms][which] + within].astype(np.int64), which

    def keys(self, terms: np.ndarray) -> np.ndarray:
        """Sorted (term, place) keys of the sorted ``terms``."""
        places, which = self.of(terms)
        return np.append((terms[which] << 32) + places, np.iinfo(np.int64).max)


def _candidates(postings: Postings, phrases: Phrases):
    """Phrases whose terms all occur, in groups: their numbers, their terms from the rarest on, the
    offsets of these, and each place of the rarest term with the phrase that it belongs to."""
    sizes = np.append(postings.sizes, np.iinfo(np.int64).max)[phrases.rows]
    alive = np.flatnonzero(sizes.min(axis=1) > 0)
    order = np.argsort(sizes[alive], axis=1, kind="stable")
    terms = np.take_along_axis(phrases.rows[alive], order, axis=1)
    group = np.cumsum(postings.sizes[terms[:, 0]]) // CANDIDATES
    for g in np.unique(group):
        part = group == g
        yield (alive[part], terms[part], order[part], *postings.of(terms[part, 0]))


def exact_matches(postings: Postings, phrases: Phrases, span: int):
    """Phrase numbers, first places and ends of all occurrences."""
    for numbers, terms, offsets, places, which in _candidates(postings, phrases):
        start = places - offsets[which, 0]
        keys = postings.keys(np.unique(terms[terms >= 0]))
        for k in range(1, terms.shape[1]):
            term = terms[which, k]
            want = (term << 32) + start + offsets[which, k]
            found = (term < 0) | (keys[np.searchsorted(keys, want)] == want)
            which, start = which[found], start[found]
        yield numbers[which], start, start + (terms[which] >= 0).sum(axis=1)


def near_matches(postings: Postings, phrases: Phrases, span: int, texts: np.ndarray):
    """For each place of a phrase's rarest term, the latest stretch of at most ``span`` words around
    it that holds all of the phrase's terms."""
    for numbers, terms, _, places, which in _candidates(postings, phrases):
        keys = postings.keys(np.unique(terms[terms >= 0]))
        text = np.searchsorted(texts, places, "right")
        for back in range(span):
            start, end = places - back, places + 1
            fits = np.searchsorted(texts, start, "right") == text
            for k in range(1, terms.shape[1]):
                term = terms[which, k]
                low = (term << 32) + start
                place = keys[np.searchsorted(keys, low)] - (term << 32)
                fits &= (term < 0) | ((place < start + span) & (np.searchsorted(texts, place, "right") == text))
                end = np.where(term < 0, end, np.maximum(end, place + 1))
            yield numbers[which[fits]], start[fits], end[fits]
            places, which, text = places[~fits], which[~fits], text[~fits]


def _search(phrases, span, ordered):
    def hits(batches):
        block = phrases.value
        for batch in batches:
            for segment, sizes, terms, bounds, places in zip(*(batch.column(c) for c in ("segment", "sizes", "terms", "bounds", "places"))):
                sizes = np.asarray(sizes.values)
                texts = np.cumsum(sizes + 1) - sizes - 1   # the first place of each text
                postings = Postings(np.frombuffer(terms.as_buffer(), np.uint64), np.frombuffer(bounds.as_buffer(), np.uint32),
                                    np.frombuffer(places.as_buffer(), np.uint32), block.terms)
                found = list(exact_matches(postings, block, span) if ordered else near_matches(postings, block, span, texts))
                if sum(len(f[0]) for f in found):
                    yield _by_text(segment.as_py(), texts, int(sizes.sum()) + len(sizes), block, *map(np.concatenate, zip(*found)))
    return hits


def _by_text(segment: int, texts: np.ndarray, size: int, block: Phrases, phrase, start, end) -> pa.RecordBatch:
    """For each text with a match, the runs of matched words and the items found."""
    cover = np.zeros(size + 1, np.int64)
    np.add.at(cover, start, 1)
    np.add.at(cover, end, -1)
    edges = np.flatnonzero(np.diff((np.cumsum(cover) > 0).astype(np.int8), prepend=0))
    opens, closes = edges[::2], edges[1::2]
    text = np.searchsorted(texts, opens, "right") - 1
    hit = np.unique(text)
    pairs = np.unique(np.stack([np.searchsorted(texts, start, "right") - 1, phrase]), axis=1)
    sizes = np.diff(block.bounds)[pairs[1]]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    owners = np.unique(np.stack([np.repeat(pairs[0], sizes), block.owners[np.repeat(block.bounds[pairs[1]], sizes) + within]]), axis=1)
    lists = lambda owner, values: pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(owner, hit), len(owner)), pa.int32()), values)
    runs = pa.StructArray.from_arrays([pa.array(opens - texts[text]), pa.array(closes - texts[text])], ["start", "end"])
    names = pa.array(block.items, pa.string()).take(pa.array(owners[1]))
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(hit), segment)), pa.array(hit), lists(text, runs), lists(owners[0], names)],
                                      ["segment", "place", "runs", "items"])


def _join_runs(batches):
    """The runs of each text in order, with those that overlap or touch made one."""
    for batch in batches:
        runs = batch.column("runs")
        sizes = np.diff(np.asarray(runs.offsets))
        text = np.repeat(np.arange(len(sizes)), sizes)
        start, end = (np.asarray(runs.flatten().field(f)) for f in ("start", "end"))
        far = int(end.max(initial=0)) + 1         # keeps the runs of different texts apart
        order = np.lexsort((start, text))
        text, start, end = text[order], (start + text * far)[order], np.maximum.accumulate((end + text * far)[order])
        opens = np.flatnonzero(np.append(True, start[1:] > end[:-1])[:len(start)])
        last = np.append(opens[1:], len(start))[:len(opens)] - 1
        shift = text[opens] * far
        joined = pa.StructArray.from_arrays([pa.array(start[opens] - shift), pa.array(end[last] - shift)], ["start", "end"])
        bounds = pa.array(np.searchsorted(text[opens], np.arange(len(sizes) + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("segment"), batch.column("place"), pa.ListArray.from_arrays(bounds, joined),
                                          batch.column("items")], ["segment", "place", "runs", "items"])


# --- whole searches ---------------------------------------------------------------------------

HITS = "segment long, place long, runs array<struct<start:long,end:long>>, items array<string>"


def find_phrases(index: DataFrame, items: DataFrame, length: int = 10, ordered: bool = True) -> DataFrame:
    """``doc_id, n_words, n_hit, runs, items`` for every document of the index.

    A document matches an item (``item_id, text``) where it holds any ``length`` consecutive words
    of it; an item of fewer words must occur whole and one without words never does. ``ordered=False``
    asks instead for all words of an item within ``length`` words, in any order; items of more
    distinct words never match. ``runs`` are the stretches of matched words, ``n_hit`` their number
    of words and ``items`` the distinct items found, as sorted text. Items without an id match, but
    are not named. Repeated rows of ``docs`` are reported one by one.
    """
    spark = index.sparkSession
    pieces = keep(items.select(F.col("item_id").cast("string"), "text").mapInArrow(_pieces(length, ordered), "item string, words array<long>"), "phrases")
    total = pieces.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_WORDS))
    found = []
    for b in range(blocks):
        own = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == b).collect()   # about BLOCK_WORDS words
        phrases = spark.sparkContext.broadcast(_block(own, length))
        found.append(index.select("segment", "sizes", "terms", "bounds", "places").mapInArrow(_search(phrases, length, ordered), HITS))
    hits = (reduce(DataFrame.unionByName, found).groupBy("segment", "place")
            .agg(F.flatten(F.collect_list("runs")).alias("runs"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
            .mapInArrow(_join_runs, HITS))
    docs = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias("place", "doc"))
    none = lambda c: F.coalesce(c, F.array())
    return (docs.join(hits, ["segment", "place"], "left")
            .select(F.col("doc.doc_ids").alias("doc_id"), F.col("doc.sizes").alias("n_words"),
                    F.aggregate(none("runs"), F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_hit"),
                    none("runs").alias("runs"), none("items").alias("items")))
