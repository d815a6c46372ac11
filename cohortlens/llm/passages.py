"""Near-duplicate passages by compact windows.

Under a min-hash function, all stretches of a text whose smallest hash stands at the same token share
that value. They form a compact window: the token and how far it stays the smallest on either side.
The windows are the nodes of the Cartesian tree over the hashes, and only about ``2 n / w`` of them
hold a stretch of ``w`` tokens, so a text is indexed in full with few keys.

A window's key is its smallest token with those that follow it, so a common phrase shorter than that
does not make documents meet. Passages at the similarity limit still do, if they differ by edited words:
a limit of 0.8 allows so few edits that 20 shingles in a row stay whole somewhere, and a stretch of 8 of
them with the 13 from its smallest token on always fits in there.

Documents with equal keys meet by hash, and the passage around the windows is measured token by token.
Each is compared with the earliest document of its key first. A passage with a million copies gives
about a million pairs.

Earlier documents may hold other versions of a passage, or have no more in common with it than a phrase.
Windows that no passage covers yet therefore get keys that say more: those of their surroundings, by
further min-hash functions, and that of each whole stretch of a passage's length. Documents meet the
earliest one of each such key, so a phrase of ``m`` documents costs in proportion to ``m`` and not to its square.
Texts are compared only where bitmaps of the surroundings have enough bits in common for a passage.

An exact repeat shares a whole stretch and is always compared with a document that has it. An edited one that
the first comparison missed shares some key of its surroundings in most cases, as min-hashing goes.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import discard, keep
from cohortlens.llm.words import LOWER, chunks, mix, prefix_hash, range_hash, word_spans

SHINGLE = 5
SKETCHES = [range(k, k + 3) for k in (0, 3, 6, 9)] + [range(6), range(6, 12)]   # min-hash functions of each finer key
BITS = 1024                                       # of a window's surroundings
SEED = np.uint64(0x9E3779B97F4A7C15)


def shingled(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the ``SHINGLE``-word shingles of each text in order, where each text's begin, and
    for all words their byte ranges and where each text's begin."""
    start, end, first = word_spans(data, offsets)
    words = range_hash(prefix_hash(LOWER[data]), start, end)
    n = max(0, len(words) - SHINGLE + 1)
    tokens = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        tokens = mix(tokens * np.uint64(0x2545F4914F6CDD1D) + words[k:k + n])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = text[:n] == text[SHINGLE - 1:][:n]
    return tokens[whole], np.concatenate([[0], np.cumsum(whole)])[np.minimum(first, n)], start, end, first


def compact_windows(hashes: np.ndarray, least: int) -> np.ndarray:
    """The tokens whose windows are at least ``least`` wide: the smallest of each stretch of so many."""
    if len(hashes) < least:
        return np.zeros(0, np.int64)
    low, at, span = hashes, np.arange(len(hashes)), 1
    while span < least:                           # from two shorter stretches that overlap or touch
        step = min(span, least - span)
        right = low[step:] < low[:-step]
        low, at = np.where(right, low[step:], low[:-step]), np.where(right, at[step:], at[:-step])
        span += step
    return np.unique(at)


def _sizes(run: int) -> tuple[int, int]:
    """How wide windows are at least, and how many tokens make their key."""
    width = max(1, run * 2 // 5)
    return width, run - width + 1


def window_keys(tokens: np.ndarray, first: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the compact windows of texts that begin at ``first``, with the text and the token of each.
    Texts with ``run`` tokens in a row in common share a key there."""
    width, length = _sizes(run)
    at = compact_windows(mix(tokens ^ SEED), width)
    text = np.searchsorted(first, at, "right") - 1
    whole = at + length <= first[text + 1]
    at, text = at[whole], text[whole]
    keys = np.zeros(len(at), np.uint64)
    for k in range(length):
        keys = keys * np.uint64(0x2545F4914F6CDD1D) + tokens[at + k]
    new = np.ones(len(at), bool)                  # one word over and over gives one key
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return mix(keys[new]), text[new], at[new] - first[text[new]]


def _windows(docs: DataFrame, run: int) -> DataFrame:
    def find(batches):
        for batch in batches:
            for a, b, data, offsets in chunks(batch.column(1)):
                tokens, first, *_ = shingled(data, offsets)
                key, text, at = window_keys(tokens, first, run)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), batch.column(0).slice(a, b - a).take(pa.array(text)), pa.array(at, pa.int32())],
                    ["key", "doc_id", "at"])
    return docs.select("doc_id", "text").mapInArrow(find, "key long, doc_id long, at int")


def _run_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` tokens in a row."""
    hashes, span = mix(tokens), 1
    while span < length:                          # from two shorter runs that overlap or touch
        step = min(span, length - span)
        hashes = mix(hashes[:-step] * np.uint64(3) + hashes[step:])
        span += step
    return hashes


def finer_keys(tokens: np.ndarray, at: np.ndarray, least: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of what is around the windows ``at``, and the window of each. Wherever a passage of ``least``
    tokens lies around a window, one of the stretches sketched here is within it."""
    width, length = _sizes(run)
    tokens, n = tokens.astype(np.uint64), len(tokens)

    def stretches(before, size):
        start = at[:, None] - before
        window, column = np.nonzero((start >= 0) & (start + size <= n))
        return window, start[window, column]
    window, start = stretches(np.arange(width), least)     # a passage has a window among its first tokens
    windows, keys = [window], [_run_hashes(tokens, least)[start]]
    size = max(length, least * 3 // 4)
    steps = 1 - (length - size) // (least - size + 1)
    window, start = stretches(np.unique(np.linspace(0, size - length, steps).astype(np.int64)), size)
    place = start + np.arange(size)[:, None]
    own = (place >= at[window]) & (place < at[window] + length)
    place[own] = n                                # the window's key is equal in any case: only what is around it counts
    key = _run_hashes(tokens, length)[at[window]]
    smallest = [np.append(mix(tokens ^ seed), ~np.uint64(0))[place].min(axis=0) for seed in mix(np.arange(1, 13))]
    for number, sketch in enumerate(SKETCHES):
        windows.append(window)
        keys.append(reduce(lambda h, k: mix(h * np.uint64(3) + smallest[k]), sketch, key + np.uint64(number)))
    window, key = np.concatenate(windows), np.concatenate(keys)
    order = np.lexsort((key, window))
    window, key = window[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (window[1:] != window[:-1]) | (key[1:] != key[:-1])
    return key[new].view(np.int64), window[new]


def surroundings(tokens: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window a bitmap of the tokens less than ``least`` away, and how many bits a similar
    passage of another text must have in common with it: 0.7 of the different tokens in the least
    varied stretch of ``least`` tokens there."""
    n = len(tokens)
    near = at[:, None] + np.arange(1 - least, least)
    inside = (near >= 0) & (near < n)
    bits = np.zeros((len(at), BITS), bool)
    row, column = np.nonzero(inside)
    bits[row, tokens[near[row, column]] & (BITS - 1)] = True
    order = np.argsort(tokens, kind="stable")
    again = order[1:][(tokens[order[1:]] == tokens[order[:-1]]) & (np.diff(order) < least)]
    fresh = np.ones(n, np.int64)
    fresh[again] = 0
    total = np.concatenate([[0], np.cumsum(fresh)])
    start = np.clip(at[:, None] + np.arange(1 - least, 1), 0, max(0, n - least))
    needed = (total[np.minimum(start + least, n)] - total[start]).min(axis=1) * 7 // 10
    return np.packbits(bits, axis=1).view(np.int64), needed


def _tokens(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for a, b, data, offsets in chunks(batch.column(1)):
                tokens, first, *_ = shingled(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array((tokens >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists], ["doc_id", "tokens"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens array<int>")


def _places(tokens: np.ndarray, source: np.ndarray, order: np.ndarray, left: int, right: int) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of ``[left, right)`` ``source`` has too, and where: of several places the one
    nearest to where the token before leads."""
    low = np.searchsorted(source, tokens[left:right], "left", sorter=order).tolist()
    high = np.searchsorted(source, tokens[left:right], "right", sorter=order).tolist()
    own, there, shift = [], [], 0
    for i, a, b in zip(range(left, right), low, high):
        if a < b:
            if b - a > 1:
                a += int(np.searchsorted(order[a:b], i + shift))
                a -= a == b or a > low[i - left] and i + shift - order[a - 1] < order[a] - i - shift
            own.append(i)
            there.append(int(order[a]))
            shift = there[-1] - i
    return np.array(own), np.array(there)


def _pieces(tokens: np.ndarray, source: np.ndarray, order: np.ndarray, left: int, right: int, least: int,
            percent: int) -> list[tuple[int, int]]:
    """The passages within ``[left, right)``, which as a whole is too different from ``source``: it is
    split at the widest gap between matched tokens, on either side, until a piece is similar enough
    or too short."""
    own, there = _places(tokens, source, order, left, right)
    found, todo = [], [(0, len(own))]
    while todo:
        a, b = todo.pop()
        start, end, place = int(own[a]), int(own[b - 1]) + 1, int(there[a])
        while start > left and place > 0 and tokens[start - 1] == source[place - 1]:
            start, place = start - 1, place - 1   # tokens before the piece that were matched elsewhere
        if end - start < least:
            continue
        if _similar(tokens[start:end], source[min(place, there[a:b].min()):there[a:b].max() + 1], percent):
            found.append((start, end))
        elif b - a > 1:
            cut = a + 1 + int(np.maximum(np.diff(own[a:b]), np.abs(np.diff(there[a:b]))).argmax())
            todo += [(cut, b), (a, cut)]
    return found


def _similar(tokens: np.ndarray, others: np.ndarray, percent: int) -> bool:
    own, other = np.unique(tokens), np.unique(others)
    common = len(np.intersect1d(own, other, True))
    return 100 * common >= percent * (len(own) + len(other) - common)


def measure(tokens: np.ndarray, source: np.ndarray, order: np.ndarray, anchors: list[int], least: int,
            percent: int) -> list[tuple[int, int]]:
    """The passages ``[start, end)`` of ``tokens`` around ``anchors`` that ``source`` has too: at least
    ``least`` tokens with a Jaccard similarity of ``percent`` / 100 to where it has them. ``order``
    sorts ``source``."""
    there = order[np.minimum(np.searchsorted(source[order], tokens), len(source) - 1)]
    hit = source[there] == tokens
    # A passage ends where the sum of gains up to there is highest and begins where it is lowest.
    total = np.concatenate([[0], np.cumsum(np.where(hit, 100 - percent, -percent))])
    ends = np.flatnonzero(total == np.maximum.accumulate(total[::-1])[::-1])
    starts = np.flatnonzero(total == np.minimum.accumulate(total))
    # The stretch around the longer side of an edit may leave the other one out: start from both.
    near = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(near, np.maximum(0, np.asarray(anchors) - least + 1), 1)
    np.add.at(near, np.minimum(len(tokens), np.asarray(anchors) + least), -1)
    anchors = np.flatnonzero((np.cumsum(near)[:-1] > 0) & hit)
    rights, lefts = ends[np.searchsorted(ends, anchors + 1)], starts[np.searchsorted(starts, anchors, "right") - 1]
    long = np.flatnonzero(rights - lefts >= least)
    long = np.sort(long[np.unique(lefts[long] * (len(tokens) + 1) + rights[long], return_index=True)[1]])
    found, split = [], set()
    for anchor, left, right in zip(anchors[long].tolist(), lefts[long].tolist(), rights[long].tolist()):
        if (left, right) in split or any(a <= anchor < b for a, b in found):
            continue
        places = np.sort(there[left:right][hit[left:right]])
        middle = places[len(places) // 2]
        near = places[np.abs(places - middle) <= right - left]
        if _similar(tokens[left:right], source[near[0]:near[-1] + 1], percent):
            found.append((left, right))
        else:
            split.add((left, right))
            found += [p for p in _pieces(tokens, source, order, left, right, least, percent) if p not in found]
    return found


def repeated_passages(docs: DataFrame, least_words: int = 50, percent: int = 80) -> DataFrame:
    """Passages of at least ``least_words`` words that an earlier document (smaller ``doc_id``) has
    nearly the same: ``doc_id, source_doc_id, first_word, n_words``.

    Similarity is that of the sets of five-word shingles, with A-Z lower-cased. A document is
    compared with the earliest that shares a window with it and, where no passage covers the window then,
    with the earliest that share more of what is around it. Passages found against several may overlap; as few are returned as cover the same words.
    NULL, empty and short texts have no passages; rows with a repeated ``doc_id`` are one document; an
    empty table gives no rows. Other columns are ignored."""
    least = least_words - SHINGLE + 1
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    # So many tokens in a row stay whole between the edits that the limit allows.
    run = max(1, min(least * percent // 100, SHINGLE * percent // max(1, 100 - percent)))
    windows = keep(_windows(docs, run), "windows")
    sources = keep(windows.groupBy("key").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
                   .where("source < last").select("key", "source"), "window-sources")
    meeting = keep(windows.join(sources, "key").where("doc_id > source"), "meeting-windows")
    discard(windows)
    wanted = meeting.select("doc_id").union(sources.select("source")).distinct()
    tokens = keep(_tokens(docs.join(wanted.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])), "tokens")
    discard(sources)

    def verify(batches):
        last = None                               # pairs of one source come together: sort it once
        for batch in batches:
            rows = []
            for i, (doc_id, source) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("source").to_pylist())):
                if source != last:
                    last, other = source, np.asarray(batch.column("source_tokens")[i].values)
                    order = np.argsort(other, kind="stable")
                found = measure(np.asarray(batch.column("tokens")[i].values), other, order, batch.column("anchors")[i].as_py(), least, percent)
                rows += [(doc_id, source, a, b - a + SHINGLE - 1) for a, b in found]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "source_doc_id", "first_word", "n_words"])

    def compare(pairs, tokens):
        return keep(pairs.join(tokens, "doc_id")
                    .join(tokens.select(F.col("doc_id").alias("source"), F.col("tokens").alias("source_tokens")), "source")
                    .mapInArrow(verify, "doc_id long, source_doc_id long, first_word long, n_words long"), "found-passages")

    def uncovered(windows, passages):
        spans = passages.select(F.col("doc_id").alias("_id"), "first_word", (F.col("first_word") + F.col("n_words") - SHINGLE).alias("_last"))
        return windows.join(spans.hint("merge"), (F.col("doc_id") == F.col("_id")) & F.col("at").between(F.col("first_word"), F.col("_last")), "left_anti")

    def refine(batches):
        for batch in batches:
            at = batch.column("windows")
            found = [finer_keys(np.asarray(t.values), np.asarray(w.values.field("at")), least, run) for t, w in zip(batch.column("tokens"), at)]
            rows = np.concatenate([np.zeros(0, np.int64), *(f[1] + a for f, a in zip(found, np.cumsum([0, *at.value_lengths().to_pylist()])))])
            windows = at.flatten().take(pa.array(rows))
            doc_ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(batch.num_rows), [len(f[0]) for f in found])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *(f[0] for f in found)])), doc_ids, windows.field("at"), windows.field("waits")],
                ["finer", "doc_id", "at", "waits"])

    def describe(batches):
        for batch in batches:
            at = batch.column("windows")
            found = [surroundings(np.asarray(t.values), np.asarray(w.values), least) for t, w in zip(batch.column("tokens"), at)]
            rows = np.repeat(np.arange(batch.num_rows), [len(f[1]) for f in found])
            maps = np.concatenate([f[0] for f in found]).ravel() if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), at.flatten(),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * (BITS // 64), pa.int32()), pa.array(maps)),
                 pa.array(np.concatenate([f[1] for f in found]) if found else np.zeros(0, np.int64))],
                ["doc_id", "at", "bits", "needed"])

    found = compare(meeting.groupBy("doc_id", "source").agg(F.collect_set("at").alias("anchors")), tokens)
    # Windows that no passage covers yet, and those of documents that have not been sources yet.
    left = keep(uncovered(meeting.drop("source"), found), "uncovered-windows")
    last = left.groupBy("key").agg(F.max("doc_id").alias("last"))
    later = (meeting.join(last, "key").where("doc_id <= last").select("key", "doc_id", "at")
             .join(left.withColumn("waits", F.lit(True)), ["key", "doc_id", "at"], "left")
             .groupBy("doc_id").agg(F.collect_set(F.struct("at", F.col("waits").isNotNull().alias("waits"))).alias("windows")))
    finer = keep(later.join(tokens, "doc_id").mapInArrow(refine, "finer long, doc_id long, at int, waits boolean"), "finer-keys")
    discard(meeting)
    discard(left)
    sources = (finer.groupBy("finer").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max(F.when(F.col("waits"), F.col("doc_id"))).alias("last"))
               .where("first.doc_id < last").select("finer", F.col("first.doc_id").alias("source"), F.col("first.at").alias("source_at")))
    pairs = keep(finer.where("waits").join(sources, "finer").where("doc_id > source").select("doc_id", "at", "source", "source_at").distinct(), "window-pairs")
    discard(finer)
    ends = pairs.select("doc_id", "at").union(pairs.select("source", "source_at")).groupBy("doc_id").agg(F.collect_set("at").alias("windows"))
    maps = keep(ends.join(tokens, "doc_id").mapInArrow(describe, "doc_id long, at int, bits array<long>, needed long"), "surroundings")
    common = reduce(Column.__add__, (F.bit_count(F.col("bits")[i].bitwiseAND(F.col("source_bits")[i])) for i in range(BITS // 64)))
    alike = (pairs.join(maps, ["doc_id", "at"])
             .join(maps.select(F.col("doc_id").alias("source"), F.col("at").alias("source_at"), F.col("bits").alias("source_bits")), ["source", "source_at"])
             .where(common >= F.col("needed")).groupBy("doc_id", "source").agg(F.collect_set("at").alias("anchors")))
    more = compare(alike, tokens)
    for table in (pairs, maps, tokens):
        discard(table)
    return _fewest(found.unionByName(more))


def _fewest(passages: DataFrame) -> DataFrame:
    """As few of the passages of each document as cover the same words."""
    def choose(batches):
        for batch in batches:
            rows = []
            for doc_id, spans in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                end, best = 0, None               # words up to ``end`` are covered; ``best`` reaches farthest from there
                for s in spans:
                    reach = s["first_word"] + s["n_words"]
                    if best and s["first_word"] > end:
                        rows.append((doc_id, *best))
                        end, best = best[1] + best[2], None
                    if s["first_word"] > end:
                        end = s["first_word"]
                    if reach > (best[1] + best[2] if best else end):
                        best = (s["source_doc_id"], s["first_word"], s["n_words"])
                if best:
                    rows.append((doc_id, *best))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
    names = passages.columns
    spans = F.sort_array(F.collect_list(F.struct("first_word", "source_doc_id", "n_words")))
    return passages.groupBy("doc_id").agg(spans.alias("spans")).mapInArrow(choose, passages.schema)


def without_repeats(docs: DataFrame, least_words: int = 50, percent: int = 80) -> DataFrame:
    """``docs`` with all its columns, where the passages of :func:`repeated_passages` are cut from
    ``text`` and ``n_chars``, if there is one, is counted again. The earliest document keeps each
    passage. Documents of which nothing is left go; those that were empty before stay."""
    found = keep(repeated_passages(docs, least_words, percent), "passages")
    columns = docs.columns
    free = "_" * (1 + max(map(len, columns)))     # longer than any name in the table
    key, spans_of = f"{free}id", f"{free}cuts"
    cuts = found.groupBy(F.col("doc_id").alias(key)).agg(F.collect_set(F.struct("first_word", "n_words")).alias(spans_of))

    def cut(batches):
        for batch in batches:
            texts, stay = batch.column("text").to_pylist(), np.ones(batch.num_rows, bool)
            for i, spans in enumerate(batch.column(spans_of).to_pylist()):
                if spans:
                    raw = np.frombuffer(texts[i].encode("utf-8"), np.uint8)
                    start, end, _ = word_spans(raw, np.array([0, len(raw)]))
                    stays = np.ones(len(raw), bool)
                    for s in spans:
                        last = s["first_word"] + s["n_words"]
                        stays[start[s["first_word"]]:start[last] if last < len(start) else len(raw)] = False
                    texts[i] = raw[stays].tobytes().decode("utf-8")
                    stay[i] = bool(texts[i].strip())
            rows = pa.RecordBatch.from_pydict({c: batch.column(c) for c in columns} | {"text": pa.array(texts, pa.string())})
            yield rows.filter(pa.array(stay))
    out = docs.join(cuts, F.col("doc_id") == F.col(key), "left").drop(key).mapInArrow(cut, docs.schema)
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(columns)
