"""How far the words of each source differ from those of the other sources in its language.

Texts are indexed in one pass: each task collects the postings of a block of texts in memory, counts
them by term and source when the block is full, and sends them on. Rows of equal terms meet in one
hash partition, where they are added up. The distance of two sources sums over all terms, but most
terms occur in few sources. So every pair starts from what it would be if no term occurred in both,
which follows from how often each count occurs, and terms that do occur in both correct it.

Terms are runs of ASCII letters and characters beyond ASCII, with A-Z in lower case. All arithmetic
is in whole numbers.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import keep
from cohortlens.llm.words import LOWER, chunks, prefix_hash, range_hash, word_spans

BLOCK_BYTES = 16 << 20
HASHED_BYTES = 2 << 20
PAIRS = 1 << 20                                   # pairs of postings that are compared at once
SCALE = 1_000_000_000                             # shares are in billionths
_BYTES = np.arange(256)
BREAKS = ~(((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128))


# --- counting terms -------------------------------------------------------------------------

def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    offsets = np.append(0, np.cumsum(sizes))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at]))


def _words(data: np.ndarray, offsets: np.ndarray):
    """Starts, ends and hashes of the words of a block, and the text of each."""
    starts, ends, first = word_spans(data, offsets, BREAKS)
    hashes, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + HASHED_BYTES, "right")))
        low = starts[at]
        hashes[at:to] = range_hash(prefix_hash(data[low:ends[to - 1]]), starts[at:to] - low, ends[at:to] - low)
        at = to
    return starts, ends, hashes, np.repeat(np.arange(len(offsets) - 1), np.diff(first))


def _block_postings(batches):
    """A row for each language and term of a block, with its count and its documents in each source."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        sources = batch.column(1).to_numpy()
        for first, end, data, offsets in chunks(batch.column(2), BLOCK_BYTES):
            data = LOWER[data]
            starts, ends, hashes, text = _words(data, offsets)
            if not len(starts):
                continue
            # Texts are numbered by language and source, so that one sort orders everything.
            lang, source = np.asarray(langs.indices)[first:end], sources[first:end]
            order = np.lexsort((source, lang))
            lang, source = lang[order], source[order]
            rank = np.empty(end - first, np.int64)
            rank[order] = np.arange(end - first)
            bits = int(end - first).bit_length()
            ids = np.asarray(pa.array(hashes).dictionary_encode().indices).astype(np.int64)
            opens = np.flatnonzero(np.diff(np.maximum.accumulate(ids), prepend=-1))    # where each term first occurs
            keys = np.sort((ids << bits) | rank[text])
            term, doc = keys >> bits, keys & ((1 << bits) - 1)
            changed = lambda *columns: reduce(np.logical_or, (np.diff(c, prepend=c[0] - 1 if len(c) else 0) != 0 for c in columns))
            group = np.cumsum(np.append(0, (lang[1:] != lang[:-1]) | (source[1:] != source[:-1])))
            posting = np.flatnonzero(changed(term, group[doc]))
            rows = np.flatnonzero(changed(term[posting], lang[doc[posting]]))
            counts = np.diff(posting, append=len(keys))
            docs = np.add.reduceat(changed(keys).astype(np.int64), posting)
            postings = pa.StructArray.from_arrays([pa.array(source[doc[posting]]), pa.array(counts), pa.array(docs)], ["source", "count", "docs"])
            words = _strings(data, starts[opens], ends[opens])
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array(lang[doc[posting[rows]]])), words.take(pa.array(term[posting[rows]])),
                pa.ListArray.from_arrays(pa.array(np.append(rows, len(posting)), pa.int32()), postings)], ["lang", "term", "postings"])


def term_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """``lang, term, count, postings``: the terms in at least ``least_docs`` documents of a language,
    with their count in each source. ``docs`` has ``lang``, a number for the ``source`` and ``text``."""
    blocks = docs.select("lang", "source", "text").mapInArrow(
        _block_postings, "lang string, term string, postings array<struct<source:long,count:long,docs:long>>")
    by_source = (blocks.repartition("lang", "term").select("lang", "term", F.inline("postings"))
                 .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"), F.collect_list(F.struct("source", "count")).alias("postings"))
            .where(F.col("docs") >= least_docs).drop("docs"))


# --- comparing sources ------------------------------------------------------------------------

def _share(count: str, total: str, terms: str):
    """The smoothed share of a term in billionths, at least 1. Decimals hold products beyond 64 bits."""
    return F.expr(f"1 + (CAST({SCALE} AS DECIMAL(10,0)) * (CAST({count} AS DECIMAL(20,0)) + 1)) DIV (CAST({total} AS DECIMAL(20,0)) + {terms})")


def _gap(p: str, q: str):
    return F.expr(f"({p} - {q}) * ({p} - {q}) DIV {q}")


def _corrections(batches):
    """For each pair of sources, how far the terms that occur in both move their distance."""
    gap = lambda p, q: (p - q) ** 2 // q
    for batch in batches:
        langs, lists = batch.column("lang").dictionary_encode(), batch.column("shares")
        offsets = np.asarray(lists.offsets).astype(np.int64)
        number, share, base = (np.asarray(lists.flatten().field(f)) for f in ("number", "share", "base"))
        sizes = np.diff(offsets)
        partners, start = np.repeat(sizes, sizes), np.repeat(offsets[:-1] - offsets[0], sizes)
        lang = np.repeat(np.asarray(langs.indices), sizes)
        part = np.cumsum(partners) // PAIRS
        for own in np.split(np.arange(len(number)), np.flatnonzero(np.diff(part)) + 1):
            a = np.repeat(own, partners[own])
            before = np.cumsum(partners[own]) - partners[own]
            b = np.arange(len(a)) + np.repeat(start[own] - before, partners[own])
            a, b = a[a != b], b[a != b]
            if not len(a):
                continue
            value = gap(share[a], share[b]) - gap(share[a], base[b]) - gap(base[a], share[b]) + gap(base[a], base[b])
            order = np.lexsort((number[b], number[a], lang[a]))
            a, b, value = a[order], b[order], value[order]
            opens = np.flatnonzero(np.append(True, (np.diff(number[a]) != 0) | (np.diff(number[b]) != 0) | (np.diff(lang[a]) != 0)))
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang[a[opens]])), pa.array(number[a[opens]]), pa.array(number[b[opens]]),
                 pa.array(np.add.reduceat(value, opens))], ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: which sources of a language are worded differently,
    and by which terms.

    A term's share p in a source, q in another one or in the whole language, is smoothed by one and
    counted in billionths; the distance is the sum of ``(p - q)^2 / q`` over the terms in at least
    ``least_docs`` documents of the language. Rows of part ``pair`` compare a source with each other
    one, those of part ``term`` list the ``top_terms`` terms that it has most above the language's
    share. NULL text, language and source count as empty; a source without terms is compared too, and
    a language without kept terms has distances of 0. Other columns of ``docs`` are ignored.
    """
    text = lambda c: F.coalesce(c, F.lit(""))
    docs = docs.select(text("lang").alias("lang"), text("source").alias("name"), text("text").alias("text"))
    docs = docs.withColumn("source", F.xxhash64("name"))
    counts = keep(term_counts(docs, least_docs), "term-counts")
    langs = counts.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("count").alias("lang_total"))
    totals = (counts.select("lang", F.inline("postings")).groupBy("lang", "source")
              .agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("used")))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    sources = (docs.select("lang", "name", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
               .select("lang", "name", "source", none("terms"), none("lang_total"), none("total"), none("used"))
               .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("name")).cast("long"))
               .withColumn("base", F.when(F.col("terms") > 0, _share("0", "total", "greatest(terms, 1)"))))
    sources = keep(sources, "sources")
    shares = (counts.select("lang", "term", F.col("count").alias("lang_count"), F.inline("postings")).join(sources, ["lang", "source"])
              .withColumn("share", _share("count", "total", "terms")))

    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")))
    terms = (shares.withColumn("lang_share", _share("lang_count", "lang_total", "terms")).where("share > lang_share")
             .select("lang", F.col("name").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
                     _gap("share", "lang_share").alias("value")))
    return ranked(_distances(shares, sources)).unionByName(ranked(terms).where(F.col("rank") <= top_terms))


def _distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Every source with each other one of its language."""
    side = lambda s: sources.select("lang", F.col("number").alias(s), F.col("base").alias(f"base_{s}"), F.col("used").alias(f"used_{s}"), F.col("name").alias(f"name_{s}"))
    pairs = side("a").join(sources.select("lang", F.col("number").alias("b"), F.col("base").alias("base_b"), F.col("used").alias("used_b"),
                                          F.col("name").alias("name_b"), "terms"), "lang").where("a != b")
    # How often each share occurs in a source; sources have far fewer different shares than terms.
    often = keep(shares.groupBy("lang", "number", "share").agg(F.count(F.lit(1)).alias("n")), "shares")
    against = lambda own, other, gap: (often.withColumnRenamed("number", own).join(side(other), "lang").where("a != b")
                                       .groupBy("lang", "a", "b").agg(F.sum(F.col("n") * gap).alias("value")))
    both = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "share", "base")).alias("shares"))
            .where(F.size("shares") > 1).select("lang", "shares").mapInArrow(_corrections, "lang string, a long, b long, value long"))
    neither = pairs.select("lang", "a", "b", F.coalesce((F.col("terms") - F.col("used_a") - F.col("used_b")) * _gap("base_a", "base_b"), F.lit(0)).alias("value"))
    parts = [against("a", "b", _gap("share", "base_b")), against("b", "a", _gap("base_a", "share")), both, neither]
    total = reduce(DataFrame.unionByName, parts).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    return (pairs.select("lang", "a", "b", "name_a", "name_b").join(total, ["lang", "a", "b"])
            .select("lang", F.col("name_a").alias("source"), F.lit("pair").alias("part"), F.col("name_b").alias("item"), "value"))
