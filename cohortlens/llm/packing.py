"""Packing documents of varying length into training sequences of one fixed length.

Only the histogram of lengths decides which lengths share a sequence, and it has one row per
possible length however large the corpus. A pattern is a choice of two or three lengths that
fill a sequence exactly; non-negative least squares finds how often each pattern should repeat
to use up the histogram. The rounded counts are taken, what they leave over is packed by best
fit, longest first, and the documents of each length are then dealt to the places planned for
that length by their running number.
"""

import json
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import keep

SWEEPS, TRIPLE_STEP = 60, 24
ROWS_PER_GROUP = 500_000
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoder(path: str):
    """A function from a text to its ids by a byte-level BPE ``tokenizer.json``: the same vocabulary
    and merges, run by tiktoken. A special token that a text spells out is one id."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        tokenizer = json.load(f)
    vocabulary = tokenizer["model"]["vocab"]
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()
             if all(c in byte_of for c in token) and token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text):
        if any(token in text for token in special):
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)
    return encode


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for every document: its token ids and
    ``end_id``, cut into pieces of ``capacity`` when longer, of which the first may be shorter."""
    def run(batches):
        encode = byte_level_encoder(tokenizer)
        for batch in batches:
            ids_of, piece, start, length, crc = [], [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = np.array([*encode(text.as_py() or ""), end_id], "<u4").tobytes()
                n, at = len(raw) // 4, 0
                for k in range(-(-n // capacity)):
                    to = n - (-(-n // capacity) - 1 - k) * capacity
                    ids_of.append(doc_id)
                    piece.append(k)
                    start.append(at)
                    length.append(to - at)
                    crc.append(zlib.crc32(raw[4 * at:4 * to]))
                    at = to
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids_of, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _patterns(capacity: int) -> list[tuple[int, ...]]:
    pairs = [(a, capacity - a) for a in range(1, capacity // 2 + 1)]
    step = max(1, TRIPLE_STEP * capacity // 1024)
    return pairs + [(a, b, capacity - a - b) for a in range(1, capacity // 3 + 1)
                    for b in range(a, (capacity - a) // 2 + 1, step)]


def pattern_counts(histogram: np.ndarray) -> Counter:
    """How often to repeat each full pattern: non-negative least squares by coordinate descent,
    rounded down and never beyond the documents there are. ``histogram[n]``: documents of
    length ``n``."""
    capacity = len(histogram) - 1
    patterns = [p for p in _patterns(capacity) if all(histogram[n] for n in p)]
    left, repeats = histogram.astype(float).tolist(), [0.0] * len(patterns)
    norms = [sum(c * c for c in Counter(p).values()) for p in patterns]
    for _ in range(SWEEPS):
        for i, p in enumerate(patterns):
            new = repeats[i] + sum(left[n] for n in p) / norms[i]
            change = max(new, 0.0) - repeats[i]
            if change:
                repeats[i] += change
                for n in p:
                    left[n] -= change
    have, taken = histogram.tolist(), Counter()
    for p, count in sorted(zip(patterns, repeats), key=lambda x: -x[1]):
        count = min([int(count), *(have[n] // c for n, c in Counter(p).items())])
        if count:
            taken[p] = count
            for n in p:
                have[n] -= count
    return taken


def best_fit(histogram: np.ndarray) -> Counter:
    """Best-fit decreasing over a histogram: all sequences that look alike are filled together,
    so the work depends on the number of lengths and not of documents."""
    capacity = len(histogram) - 1
    room: dict[int, Counter] = defaultdict(Counter)   # free places: how many sequences of each content
    for n in range(capacity, 0, -1):
        todo = int(histogram[n])
        while todo:
            free = next((f for f in range(n, capacity) if room.get(f)), capacity)
            content, there = next(iter(room[free].items())) if free < capacity else ((), todo)
            each = min(free // n, todo)
            some = min(there, todo // each)
            if free < capacity:
                room[free][content] -= some
                room[free] += Counter()               # drops what is used up
            room[free - each * n][content + (n,) * each] += some
            todo -= some * each
    return sum(room.values(), Counter())


def plan_places(histogram: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of places: documents of ``length`` numbered from ``first`` on go to the sequences
    from ``sequence`` on, one each, at ``offset``. Sorted by length and first number."""
    patterns = pattern_counts(histogram)
    left = histogram.copy()
    for p, count in patterns.items():
        for n in p:
            left[n] -= count
    rows, used, sequence = [], Counter(), 0
    for p, count in [*patterns.items(), *best_fit(left).items()]:
        offset = 0
        for n in p:
            rows.append((n, used[n], sequence, offset))
            used[n] += count
            offset += n
        sequence += count
    rows.sort()
    return dict(zip(("length", "first", "sequence", "offset"), np.array(rows, np.int64).reshape(-1, 4).T))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (``doc_id, piece, length`` from 1 to ``capacity``) with ``sequence_id`` and
    ``offset``: every piece once, no overlap, no gap from 0 on."""
    total, *_ = pieces.agg(F.count(F.lit(1))).first()
    histogram = np.zeros(capacity + 1, np.int64)
    for n, count in pieces.groupBy("length").agg(F.count(F.lit(1))).collect():   # capacity rows at most
        histogram[n] = count
    plan = plan_places(histogram)
    # Running numbers within each length: lengths are split into groups, so that a common length
    # is numbered by many tasks, and each group starts where the one before it ends.
    groups = max(64, -(-total // ROWS_PER_GROUP))
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = pieces.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = (pieces.withColumn("_number", F.row_number().over(within) - 1)
                .join(starts, ["length", "_group"])
                .withColumn("_number", F.col("_number") + F.col("_start")).drop("_group", "_start"))
    columns = [c for c in numbered.columns if c != "_number"]

    def place(batches):
        # One key that sorts as (length, first): numbers stay below 2**44.
        key = (plan["length"] << 44) + plan["first"]
        for batch in batches:
            number = batch.column("_number").to_numpy()
            at = np.searchsorted(key, (batch.column("length").to_numpy() << 44) + number, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns),
                 pa.array(plan["sequence"][at] + number - plan["first"][at]), pa.array(plan["offset"][at])],
                [*columns, "sequence_id", "offset"])
    kinds = ", ".join(f"{c} {t}" for c, t in numbered.select(columns).dtypes)
    return numbered.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them into sequences of ``capacity`` ids.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    ``tokenizer`` is a byte-level BPE ``tokenizer.json``, by default ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``. A NULL or empty text is the end id alone; rows that repeat are packed as
    often as they occur; an empty table gives no rows. Other columns are ignored."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = keep(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    return pack(pieces, capacity).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
