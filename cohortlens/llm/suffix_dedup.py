"""Removing repeated byte strings by a distributed merge sort of suffixes.

Every string of ``length`` bytes contains an anchor, the place whose first ``PREFIX`` bytes have the
smallest hash, and equal strings have their anchor at the same place. So it is enough to sort the
suffixes at anchors, about one in forty bytes, and of those only the ones whose prefix occurs again.

Tasks sort their suffixes and send them front-coded: each one says how many bytes it shares with the
one before. Runs are combined by a tournament that keeps, for each run, how much of its next suffix
is known to agree with the last one sent on. Suffixes that differ in this number are ordered by it
alone, and others are compared from there on, so no common prefix is read twice. Equal suffixes come
out together. Where suffixes of one prefix differ, the strings that they cover are compared one by one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import discard, keep
from cohortlens.llm.words import chunks, mix, powers, prefix_hash, range_hash

PREFIX = 24
PART_ROWS = 20_000
ANCHOR_BYTES = 1 << 17                            # of text at once: arrays of this length stay in the processor's cache


def anchors(data: np.ndarray, offsets: np.ndarray, length: int):
    """Anchor places, their prefix hashes and texts, and the first and last string start that each
    anchor stands for."""
    n = len(data) - length + 1
    if n <= 0:
        return [np.zeros(0, np.int64)] * 5
    sums = prefix_hash(data)
    least = mix((sums[PREFIX:] - sums[:-PREFIX]) * powers(len(sums))[1][:len(sums) - PREFIX] + np.uint64(PREFIX))
    at = np.arange(len(least))
    span, reach = 1, length - PREFIX + 1
    while span < reach:                           # smallest hash of ever longer stretches, leftmost first
        step = min(span, reach - span)
        at = np.where(least[step:] < least[:-step], at[step:], at[:-step])
        least = np.minimum(least[step:], least[:-step])
        span += step
    opens = np.diff(at, prepend=-1) != 0
    opens[offsets[:-1][offsets[:-1] < n]] = True
    first = np.flatnonzero(opens)
    text = np.searchsorted(offsets, first, "right") - 1
    last = np.minimum(np.append(first[1:], n) - 1, offsets[text + 1] - length)
    inside = first <= last
    first, last, text = first[inside], last[inside], text[inside]
    return at[first], least[first].view(np.int64), text, first, last


def common(a: bytes, b: bytes, known: int) -> int:
    """How many first bytes ``a`` and ``b`` share, given that they share ``known``."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


class LoserTree:
    """Merges sorted runs of ``(shared, suffix, row)``, where ``shared`` counts the bytes in common
    with the suffix before it in its run. Yields the same for the merged order."""

    def __init__(self, runs):
        self.runs = [iter(r) for r in runs]
        self.next = [next(r, None) for r in self.runs]
        size = 1
        while size < max(len(runs), 1):
            size *= 2
        self.next += [None] * (size - len(runs))
        self.size, self.losers = size, [0] * size
        winners = [0] * size + list(range(size))
        for node in range(size - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            # Nothing has been sent yet, so nothing is known to be shared.
            winners[node], self.losers[node] = self._play(a, b)
        self.winner = winners[1]

    def _play(self, a: int, b: int) -> tuple[int, int]:
        x, y = self.next[a], self.next[b]
        if y is None:
            return a, b
        if x is None or x[0] < y[0]:
            return b, a
        if x[0] > y[0]:
            return a, b
        shared = common(x[1], y[1], x[0])
        if x[1][shared:] <= y[1][shared:]:
            self.next[b] = (shared, *y[1:])
            return a, b
        self.next[a] = (shared, *x[1:])
        return b, a

    def __iter__(self):
        while self.next[self.winner] is not None:
            yield self.next[self.winner]
            at = self.winner
            self.next[at] = next(self.runs[at], None) if at < len(self.runs) else None
            node = (at + self.size) // 2
            while node:
                at, self.losers[node] = self._play(at, self.losers[node])
                node //= 2
            self.winner = at


def _repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, anchors``: the anchors whose prefix occurs again, by document, each with its prefix
    hash, its place and how far before and after it the strings begin that it stands for."""
    def find(batches):
        for batch in batches:
            for a, b, data, offsets in chunks(batch.column(1), ANCHOR_BYTES):
                place, key, text, low, high = anchors(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), batch.column(0).slice(a, b - a).take(pa.array(text)), pa.array(place - offsets[text]),
                     pa.array((place - low).astype(np.int32)), pa.array((high - place).astype(np.int32))], ["key", "doc_id", "place", "before", "after"])
    every = keep(docs.mapInArrow(find, "key long, doc_id long, place long, before int, after int"), "anchors")
    again = keep(every.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "repeated-prefixes", free_shuffles=True)
    # Half of the hash is enough to deal the anchors to parts.
    anchor = F.struct(F.shiftright("key", 32).cast("int").alias("key"), F.col("place").cast("int").alias("place"), "before", "after")
    found = keep(every.join(again, "key").groupBy("doc_id").agg(F.collect_list(anchor).alias("anchors")), "repeated-anchors", free_shuffles=True)
    discard(every)
    discard(again)
    return found


def _sorted_runs(texts: DataFrame, length: int, parts: int) -> DataFrame:
    """Front-coded runs: the suffixes at repeated anchors, sorted within each part."""
    def run(batches):
        for number, batch in enumerate(batches):
            wanted = batch.column(2)
            for a, b, data, offsets in chunks(batch.column(1)):
                lists = wanted.slice(a, b - a)
                text = np.repeat(np.arange(b - a), lists.value_lengths().fill_null(0).to_numpy())
                key, place, before, after = (lists.flatten().field(f).to_numpy() for f in ("key", "place", "before", "after"))
                place = place + offsets[text]
                # Rows that share an id are given each other's anchors: each once, within its text.
                _, once = np.unique(place, return_index=True)
                once = once[(place + after + length)[once] <= offsets[text + 1][once]]
                place, key, text, low, high = place[once], key[once], text[once], (place - before)[once], (place + after)[once]
                raw, part = data.tobytes(), np.mod(key.astype(np.int64), parts)
                # The bytes from the anchor on, then those before it backwards; 0xff is in no text.
                rows = sorted((p, raw[at:h + length] + b"\xff" + raw[lo:at][::-1], i)
                              for i, (p, at, lo, h) in enumerate(zip(part.tolist(), place.tolist(), low.tolist(), high.tolist())))
                shared, tails, before = [], [], (-1, b"")
                for p, suffix, _ in rows:
                    shared.append(common(suffix, before[1], 0) if p == before[0] else 0)
                    tails.append(suffix[shared[-1]:])
                    before = p, suffix
                order = np.array([i for *_, i in rows], np.int64)
                doc = batch.column(0).slice(a, b - a)
                size = len(order)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[order]), doc.take(pa.array(np.zeros(size, np.int64))), pa.array(np.arange(size)),
                     pa.array(shared, pa.int32()), pa.array(tails, pa.binary()), doc.take(pa.array(text[order])),
                     pa.array(place[order] - offsets[text[order]]), pa.array((place - low)[order].astype(np.int32))],
                    ["part", "run", "position", "shared", "tail", "doc_id", "place", "before"])
    return texts.select("doc_id", "text", "anchors").mapInArrow(
        run, "part long, run long, position long, shared int, tail binary, doc_id long, place long, before int")


def _suffixes(rows: pa.Table, first: int, end: int):
    """Decode one run."""
    suffix = b""
    for i, shared, tail in zip(range(first, end), rows.column("shared").slice(first, end - first).to_pylist(),
                               rows.column("tail").slice(first, end - first).to_pylist()):
        suffix = suffix[:shared] + tail
        yield shared, suffix, i


def _repeats_in_part(length: int, elsewhere: bool):
    """``doc_id, start, end``: byte ranges covered by strings that also start earlier or, with
    ``elsewhere``, that another text has too."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("run", "ascending"), ("position", "ascending")])
        runs = rows.column("run").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(runs)]
        doc, place, before = (rows.column(c).to_numpy() for c in ("doc_id", "place", "before"))
        member, distinct, last = np.zeros(len(runs), np.int64), [], None
        for _, suffix, i in LoserTree([_suffixes(rows, a, b) for a, b in zip(cuts, cuts[1:])]):
            if suffix != last:
                distinct.append(suffix)
                last = suffix
            member[i] = len(distinct) - 1
        order = np.lexsort((place, doc, member))
        opens = np.flatnonzero(np.diff(member[order], prepend=-1))
        if elsewhere:
            # Groups of several texts are repeats in full; their first and last text stand for them.
            closes = np.append(opens[1:], len(order)) - 1
            follows = (doc[order[opens]] != doc[order[closes]])[member]
            leads = np.unique(np.concatenate([order[opens], order[closes], np.flatnonzero(~follows)]))
        else:
            # The first of each group of equal suffixes stands for it; the others are repeats in full.
            leads = order[opens]
            follows = np.ones(len(runs), bool)
            follows[leads] = False
        right = np.array([s.index(b"\xff") for s in distinct], np.int64)
        start = place - before
        out = [(doc[follows], start[follows], (place + right[member])[follows])]
        # The leads' strings, one by one.
        whole = [s[:r:-1] + s[:r] for s, r in zip(distinct, right.tolist())]
        first = np.cumsum([0, *map(len, whole)])
        counts = (np.diff(first) - length + 1)[member[leads]]
        owner = np.repeat(np.arange(len(leads)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = first[member[leads]][owner] + offset
        strings = range_hash(prefix_hash(np.frombuffer(b"".join(whole), np.uint8)), at, at + length)
        doc_of, begin = doc[leads][owner], start[leads][owner] + offset
        order = np.lexsort((begin, doc_of, strings))
        new = np.diff(strings[order], prepend=strings[order[:1]] + np.uint64(1)) != 0
        if elsewhere:
            opens = np.flatnonzero(new)
            closes = np.append(opens[1:], len(order)) - 1
            again = order[(doc_of[order[opens]] != doc_of[order[closes]])[np.cumsum(new) - 1]]
        else:
            again = order[~new]
        again = again[np.lexsort((begin[again], doc_of[again]))]
        opens = np.flatnonzero((np.diff(doc_of[again], prepend=-1) != 0) | (np.diff(begin[again], prepend=-2) != 1))
        closes = np.append(opens[1:], len(again)) - 1 if len(opens) else opens
        out.append((doc_of[again][opens], begin[again][opens], begin[again][closes] + length))
        doc_id, low, high = map(np.concatenate, zip(*out))
        return pa.table({"doc_id": doc_id, "start": low, "end": high})
    return run


def repeated_ranges(docs: DataFrame, length: int, elsewhere: bool = False) -> DataFrame:
    """``doc_id, ranges``: the byte ranges ``start, end`` of each ``text`` that are covered by strings
    of ``length`` bytes which also start earlier, in a smaller ``doc_id`` or further left. With
    ``elsewhere`` they are those that a text of another ``doc_id`` has too, on both sides. Ranges may
    overlap. Texts without any are left out."""
    found = _repeated_anchors(docs, length)
    parts = max(1, -(-(found.agg(F.coalesce(F.sum(F.size("anchors")), F.lit(0))).first()[0]) // PART_ROWS))
    texts = keep(docs.join(found.hint("merge"), "doc_id", "left"), "texts-with-anchors", free_shuffles=True)
    discard(found)
    repeats = (_sorted_runs(texts.where("anchors is not null"), length, parts).groupBy("part")
               .applyInArrow(_repeats_in_part(length, elsewhere), "doc_id long, start long, end long"))
    ranges = keep(repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "ranges", free_shuffles=True)
    discard(texts)
    return ranges


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte of ``text`` covered by a string of ``length`` bytes that also starts earlier,
    in a smaller ``doc_id`` or further left in the same text. Strings never cross texts, may overlap,
    and are judged on the texts as given.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: ``n_spans`` counts the removed runs and
    ``kept`` holds the other bytes. A NULL text counts as empty. ``doc_id`` must be unique: of rows
    that share one, repeats are found but may be charged to either. Other columns are ignored."""
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    ranges = repeated_ranges(docs, length)

    def cut(batches):
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                raw = np.frombuffer((text.as_py() or "").encode("utf-8"), np.uint8)
                change = np.zeros(len(raw) + 1, np.int32)
                if ranges.is_valid:
                    spans = ranges.values
                    np.add.at(change, spans.field("start").to_numpy(), 1)
                    np.add.at(change, spans.field("end").to_numpy(), -1)
                gone = np.cumsum(change)[:-1] > 0
                rows.append((len(raw), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), raw[~gone].tobytes()))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return (docs.join(ranges, "doc_id", "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
