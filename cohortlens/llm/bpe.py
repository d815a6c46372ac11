"""Byte-level BPE encoding and decoding with a rank queue.

All distinct pre-tokens of a batch form one linked list of symbols. Every merge rank has a
bucket with the list positions where that merge applies, and a two-level bitmap marks the
buckets that hold any; the lowest set bit is the next merge, wherever it stands. Merging changes
the neighbouring pairs, so they enter other buckets, and what their old buckets say is recognised
as stale when its turn comes. The work per merge does not depend on a pre-token's length, and
the merges of one rank run together as array operations.
"""

import base64
import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cohortlens.llm.words import chunks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 512                                       # ranks under one bit of the upper bitmap
WORDS_KEPT = 1_000_000                            # distinct pre-tokens remembered at a time
LEARN_BYTES, ID_BYTES = 32 << 20, 2 << 20           # of text handled together


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _distinct(places: np.ndarray) -> np.ndarray:
    places.sort()
    return places[np.diff(places, prepend=-1) > 0]


class RankedMerges:
    """A vocabulary of byte strings by rank, ready to merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.none = max(ranks.values()) + 1       # as a rank: no merge; as a symbol: the end of a word
        found = [(ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        table = np.array(sorted(found), np.int64).reshape(-1, 2)
        self.pairs = np.append(table[:, 0], np.iinfo(np.int64).max)
        self.merged = np.append(table[:, 1], self.none)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        tokens = [b""] * self.none
        for t, r in ranks.items():
            tokens[r] = t
        self.tokens = pa.array(tokens, pa.large_binary())
        self.decimals = pa.array([b"%d," % i for i in range(self.none)], pa.large_binary())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.merged[at], self.none)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` and the offset of each word's first. No word is empty."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        first = np.concatenate([[0], np.cumsum(lengths)])
        n = int(first[-1])
        symbol = np.append(self.byte_ids[np.frombuffer(b"".join(words), np.uint8)], self.none)
        follows, precedes = np.arange(1, n + 2), np.arange(-1, n)   # place n ends every word
        follows[first[1:] - 1] = n
        precedes[first[:-1]] = n
        word = np.repeat(np.arange(len(words)), lengths)
        rank = np.append(self._rank(symbol[:n], symbol[follows[:n]]), self.none)

        upper, lower = 0, {}                      # bitmaps of blocks, and of ranks in a block
        loose: dict[int, list] = {}               # positions by block, not yet dealt to buckets
        buckets: dict[int, list] = {}

        def spread(places):
            """Hand positions to the blocks of their ranks."""
            nonlocal upper
            places = places[rank[places] < self.none]
            block = rank[places] // BLOCK
            order = np.argsort(block, kind="stable")
            block, places = block[order], places[order]
            cuts = np.flatnonzero(np.diff(block, prepend=-1))
            for b, part in zip(block[cuts].tolist(), np.split(places, cuts[1:])):
                loose.setdefault(b, []).append(part)
                upper |= 1 << b

        def deal(block):
            """Hand a block's loose positions to the buckets of their ranks."""
            places = _distinct(np.concatenate(loose.pop(block)))
            places = places[(rank[places] // BLOCK == block) & (rank[places] < self.none)]   # others are stale
            places = places[np.argsort(rank[places], kind="stable")]
            ranks = rank[places]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(places)]):
                r = int(ranks[a])
                buckets.setdefault(r, []).append(places[a:b])
                lower[block] = lower.get(block, 0) | 1 << r - block * BLOCK

        spread(np.arange(n))
        fresh: list[np.ndarray] = []
        while upper:
            block = _lowest(upper)
            if block in loose:
                deal(block)
            if not lower.get(block):
                upper &= ~(1 << block)
                if fresh:
                    spread(np.concatenate(fresh))
                    fresh = []
                continue
            r = block * BLOCK + _lowest(lower[block])
            held = buckets.pop(r)
            lower[block] &= ~(1 << r - block * BLOCK)
            places = held[0] if len(held) == 1 else _distinct(np.concatenate(held))
            places = places[rank[places] == r]                      # others are stale
            if not len(places):
                continue
            # In a row of overlapping pairs every other one merges, from the left; the others wait.
            index = np.arange(len(places))
            chained = np.concatenate([[False], follows[places[:-1]] == places[1:]])
            free = (index - np.maximum.accumulate(np.where(chained, 0, index))) % 2 == 0
            wait, now = places[~free], places[free]
            *new, opened = self._around(symbol, follows, precedes, now, r)
            if opened < r:
                # A merge opens one of lower rank, which comes before any other of its word.
                leading = np.diff(word[now], prepend=-1) != 0
                wait, now = np.concatenate([wait, now[~leading]]), now[leading]
                *new, opened = self._around(symbol, follows, precedes, now, r)
            if len(wait):
                buckets[r] = [np.sort(wait)]
                lower[block] |= 1 << r - block * BLOCK
            gone = follows[now]
            after, before = follows[gone], precedes[now]
            symbol[now] = r
            follows[now] = after
            precedes[after] = now
            symbol[gone] = -1
            rank[before], rank[now] = new
            rank[gone] = self.none
            rank[n], precedes[n], follows[n] = self.none, n, n
            changed = np.concatenate([before, now])
            fresh.append(changed)
            if opened < (block + 1) * BLOCK:
                spread(np.concatenate(fresh))                       # one is due in this block or before
                fresh = []
        left = symbol[:n] >= 0
        return symbol[:n][left], np.concatenate([[0], np.cumsum(left)])[first]

    def _around(self, symbol, follows, precedes, places, merged):
        """Ranks of the pairs before and at ``places`` once these have become ``merged``, and the
        lowest rank that opens on the way. Where two merges touch, the pair between them first
        sees the left one merged and in the end both."""
        after, before = follows[follows[places]], precedes[places]
        right, left = symbol[after], symbol[before]
        whole = np.full(len(places), merged)
        at_first = self._rank(whole, right)
        if len(places) > 1:
            at = np.searchsorted(places, after)
            right = np.where(places[np.minimum(at, len(places) - 1)] == after, merged, right)
            start = precedes[before]
            at = np.minimum(np.searchsorted(places, start), len(places) - 1)
            left = np.where((places[at] == start) & (follows[start] == before), merged, left)
            before_rank, own_rank = self._rank(left, whole), self._rank(whole, right)
        else:
            before_rank, own_rank = self._rank(left, whole), at_first
        return before_rank, own_rank, int(min(before_rank.min(), own_rank.min(), at_first.min()))


@lru_cache(maxsize=2)
def load_merges(path: str) -> RankedMerges:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return RankedMerges({base64.b64decode(t): int(r) for t, r in map(bytes.split, f)})


class _Words(dict):
    """Numbers the pre-tokens it is asked for."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number


def _joined(table: pa.LargeBinaryArray, ids: np.ndarray, first: np.ndarray) -> pa.LargeBinaryArray:
    """For each run ``ids[first[i]:first[i + 1]]`` the entries of ``table``, put together."""
    found = table.take(pa.array(ids))
    offsets = np.frombuffer(found.buffers()[1], np.int64)[:len(ids) + 1]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(first) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets[first])), found.buffers()[2]])


class Encoder:
    """Encodes texts, remembering the pre-tokens it has seen."""

    def __init__(self, merges: RankedMerges):
        self.merges, self.split = merges, regex.compile(SPLIT_PATTERN).findall
        self._forget()

    def _forget(self):
        self.words, self.known = _Words(), 0
        self.all_ids, self.first = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _learn(self):
        """Encode the pre-tokens met since the last time."""
        new = [w.encode("utf-8") for w in list(self.words)[self.known:]]
        if new:
            whole = np.fromiter((self.merges.ranks.get(w, -1) for w in new), np.int64, len(new))
            ids, first = self.merges.encode([w for w, r in zip(new, whole) if r < 0])
            counts = np.ones(len(new), np.int64)
            counts[whole < 0] = np.diff(first)
            out = np.repeat(whole, counts)
            out[out < 0] = ids
            self.all_ids = np.concatenate([self.all_ids, out])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
            self.known = len(self.words)

    def number(self, texts) -> list[np.ndarray]:
        """The pre-tokens of each text, as numbers that :meth:`ids` understands until the next call."""
        if self.known > WORDS_KEPT:
            self._forget()
        numbers = [np.fromiter(map(self.words.__getitem__, found), np.int32, len(found))
                   for found in map(self.split, texts)]
        self._learn()
        return numbers

    def ids(self, numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all numbered texts and the offset of each text's first."""
        ends = np.cumsum([0, *map(len, numbers)])
        numbers = np.concatenate([np.zeros(0, np.int32), *numbers])
        start = self.first[numbers]
        counts = self.first[1:][numbers] - start
        to = np.concatenate([[0], np.cumsum(counts)])
        return self.all_ids[np.arange(to[-1]) + np.repeat(start - to[:-1], counts)], to[ends]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.LargeBinaryArray:
        """The bytes that each run of ids stands for."""
        return _joined(self.merges.tokens, ids, first)

    def listed(self, ids: np.ndarray, first: np.ndarray) -> pa.LargeBinaryArray:
        """Each run of ids as decimals, with a comma after each."""
        return _joined(self.merges.decimals, ids, first)


def encoded_batches(rank_file: str, batches):
    """For each run of rows: the batch, its first row, the encoder, ids and offsets. New
    pre-tokens are encoded once for a long run, ids are handed out in short ones."""
    encoder = Encoder(load_merges(rank_file))
    for batch in batches:
        texts = batch.column(1)
        for first, end, _, offsets in chunks(texts, LEARN_BYTES):
            numbers = encoder.number(v.as_py() or "" for v in texts.slice(first, end - first))
            at = 0
            while at < len(numbers):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + ID_BYTES, "right")) - 1)
                yield batch, first + at, encoder, *encoder.ids(numbers[at:to])
                at = to


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_documents(docs: DataFrame, rank_file: str = None) -> DataFrame:
    """``doc_id, ids``: the token ids of each text in ``docs`` (``doc_id``, ``text``). A NULL or
    empty text has none. Rows that repeat come back as often. Other columns are ignored."""
    rank_file = rank_file or default_ranks()

    def run(batches):
        for batch, at, _, ids, first in encoded_batches(rank_file, batches):
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(lists)), lists], ["doc_id", "ids"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def encoding_digests(docs: DataFrame, rank_file: str = None) -> DataFrame:
    """Encode each text, decode the ids again and return digests of both:
    ``doc_id, n_tokens, ids_sha256, decoded_sha256`` (of the decimal ids joined by commas, and of
    the decoded bytes). Same rows and rules as :func:`encode_documents`."""
    rank_file = rank_file or default_ranks()

    def digest(values):
        return [hashlib.sha256(v).hexdigest() for v in values]

    def run(batches):
        for batch, at, encoder, ids, first in encoded_batches(rank_file, batches):
            n = len(first) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, n), pa.array(np.diff(first)),
                 pa.array(digest(v.as_buffer()[:-1] if v.as_buffer().size else b"" for v in encoder.listed(ids, first))),
                 pa.array(digest(v.as_buffer() for v in encoder.decode(ids, first)))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
