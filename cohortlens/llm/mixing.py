"""A bit-level model of words: hashed contexts, mixed by gated logistic weights.

A word is read as its bytes and a separator, and every byte as a path of yes/no decisions in a
Huffman tree, about four instead of eight. For each decision several contexts (the word so far, and
its last one, two and four bytes) look up how often the corpus went either way. Their log odds are
summed with weights; a gate picks the set of weights by how much evidence two of the contexts have,
and a last table refines the sum by how often such sums came true. Weights and refinement are
fitted to the decisions of all words, as often as they occur, each without its own observation in
the counts. What the fit needs of them are sums of a fixed number, so words can be taken in any parts.

All contexts lie within the word. So the corpus is learned from, and scored through, its table of
distinct words, which is far smaller than the corpus, and a text's probability does not depend on
which others are scored with it.
"""

import heapq
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from cohortlens.llm.words import prefix_hash, range_hash

SLOT_BITS, CONTEXTS = 20, 4
SLOTS = 1 << SLOT_BITS
SEPARATOR = 32
LEVELS, ODDS, SCALE = 8, 256, 12.0                # of evidence and of log odds in a slot's state
SUMS = 64
GATES = LEVELS * LEVELS
TERMS = CONTEXTS * LEVELS                         # weights in each gate's set
FITS, FIRST_WEIGHT, LEAN = 3, 0.35, 20.0          # Newton's steps, and how firmly weights begin where they do


class Code(NamedTuple):
    """For each byte the number of its decisions, and node and bit of each."""
    length: np.ndarray
    node: np.ndarray
    bit: np.ndarray


def byte_code(counts: np.ndarray) -> Code:
    """A Huffman code in which every byte has a place and none takes many decisions."""
    heap = [(float(c) + counts.sum() / 4096 + 1, i, i) for i, c in enumerate(counts)]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
    members = {i: [i] for i in range(256)}
    for node in range(255):
        (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        for side, bit in ((left, 0), (right, 1)):
            for symbol in members[side]:
                paths[symbol].append((node, bit))
        members[256 + node] = members.pop(left) + members.pop(right)
        heapq.heappush(heap, (a + b, 256 + node, 256 + node))
    depth = max(map(len, paths))
    table = np.zeros((2, depth, 256), np.uint32)
    for symbol, path in enumerate(paths):
        for d, (node, bit) in enumerate(reversed(path)):
            table[:, d, symbol] = node, bit
    return Code(np.array([len(p) for p in paths], np.uint8), table[0], table[1])


def contexts(x: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """For each byte, 32-bit hashes of what precedes it in its word. Word ``i`` is
    ``x[first[i]:first[i + 1]]``."""
    place = np.arange(len(x)) - np.repeat(first[:-1], np.diff(first))
    past = []
    for k in range(1, 5):
        p = np.zeros(len(x), np.uint32)
        p[k:] = x[:-k] if k < len(x) else 0
        p[place < k] = 0
        past.append(p)
    two = past[0] | past[1] << np.uint32(8)
    four = two | past[2] << np.uint32(16) | past[3] << np.uint32(24)
    begin = np.repeat(first[:-1], np.diff(first))
    begun = range_hash(prefix_hash(x), begin, np.arange(len(x)))
    return [past[0] * np.uint32(0x9E3779B1), two * np.uint32(0x2C1B3C6D), four, begun.astype(np.uint32)]


def decisions(x: np.ndarray, hashes: list[np.ndarray], code: Code):
    """Tree level by tree level: which bytes decide there, their bits, and a slot per context."""
    length = code.length[x]
    at = np.arange(len(x), dtype=np.int32)
    for depth in range(len(code.node)):
        on = length > depth
        if not on.all():
            x, length, at, hashes = x[on], length[on], at[on], [h[on] for h in hashes]
        if not len(x):
            return
        salt = (code.node[depth] + np.uint32(1)) * np.uint32(0x85EBCA6B)
        salted = salt[x]
        slots = []
        for h in hashes:
            s = h ^ salted
            s *= np.uint32(0xC2B2AE35)
            s ^= s >> np.uint32(15)
            s *= np.uint32(0x27D4EB2F)
            s >>= np.uint32(32 - SLOT_BITS)
            slots.append(s)
        yield at, code.bit[depth][x], slots


def count_decisions(x: np.ndarray, first: np.ndarray, times: np.ndarray, code: Code) -> np.ndarray:
    """How often each slot saw each bit, as ``[context, slot * 2 + bit]``, if word ``i`` occurs
    ``times[i]`` times."""
    table = np.zeros((CONTEXTS, 2 * SLOTS))
    weight = np.repeat(times.astype(np.float64), np.diff(first))
    for at, bit, slots in decisions(x, contexts(x, first), code):
        for context, s in enumerate(slots):
            table[context] += np.bincount((s << np.uint32(1) | bit).astype(np.int64), weight[at], 2 * SLOTS)
    return table


def states(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Evidence and log odds of a slot in one small number."""
    odds = np.log((ones + 0.2) / (zeros + 0.2))
    level = np.minimum(np.log2(zeros + ones + 1), LEVELS - 1).astype(np.uint16)
    return level * np.uint16(ODDS) + np.clip(np.rint(odds * SCALE + ODDS / 2), 0, ODDS - 1).astype(np.uint16)


_STATE = np.arange(LEVELS * ODDS)
STATE_ODDS = ((_STATE % ODDS - ODDS / 2) / SCALE * (_STATE >= ODDS)).astype(np.float32)
STATE_LEVEL = _STATE // ODDS


class Mixer(NamedTuple):
    code: Code
    slots: np.ndarray                             # state of each context's slots
    weights: np.ndarray                           # context, gate, state: weighted log odds
    refined: np.ndarray                           # gate, sum of log odds: the same, corrected

    def log10(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log10 probability of each word."""
        nats = np.zeros(len(x), np.float32)
        for at, bit, slots in decisions(x, contexts(x, first), self.code):
            seen = [self.slots[c][s] for c, s in enumerate(slots)]
            gate = _gate(seen)
            total = sum(self.weights[c][gate * len(STATE_ODDS) + s] for c, s in enumerate(seen))
            total = self.refined[gate * SUMS + _bucket(total)]
            nats[at] += np.log1p(np.exp(np.where(bit, -total, total)))
        sums = np.concatenate([[0.0], np.cumsum(nats, dtype=np.float64)])
        return -(sums[first[1:]] - sums[first[:-1]]) / np.log(10)


def _gate(seen: list[np.ndarray]) -> np.ndarray:
    """The number of the weight set, from the evidence of the two longest contexts."""
    return (seen[2] // ODDS).astype(np.int64) * LEVELS + seen[3] // ODDS


def _bucket(total: np.ndarray) -> np.ndarray:
    return np.clip(total * 4 + SUMS / 2, 0, SUMS - 1).astype(np.int32)


def unseen_states(counts: np.ndarray) -> np.ndarray:
    """For each slot and bit, as ``[context, slot * 2 + bit]``, the slot's state without one such observation."""
    out = np.empty(counts.shape, np.uint16)
    for row, (zeros, ones) in zip(out, ((c[0::2], c[1::2]) for c in counts)):
        row[0::2] = states(np.maximum(zeros - 1, 0), ones)
        row[1::2] = states(zeros, np.maximum(ones - 1, 0))
    return out


def fit_sums(x: np.ndarray, first: np.ndarray, times: np.ndarray, code: Code, unseen: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """What words that occur ``times`` say about ``weight``: slope and curvature of their likelihood, and
    for each gate and sum of log odds how often it came true and how often it was there."""
    out = [np.zeros(GATES * TERMS), np.zeros(GATES * TERMS * TERMS), np.zeros(GATES * SUMS), np.zeros(GATES * SUMS)]
    often = np.repeat(times.astype(np.float64), np.diff(first))
    for at, bit, slots in decisions(x, contexts(x, first), code):
        seen = [unseen[c][s << np.uint32(1) | bit] for c, s in enumerate(slots)]
        gate, n = _gate(seen), often[at]
        terms = [c * LEVELS + STATE_LEVEL[s] for c, s in enumerate(seen)]
        odds = [STATE_ODDS[s] for s in seen]
        total = sum(weight[gate * TERMS + t] * o for t, o in zip(terms, odds))
        share = 1 / (1 + np.exp(-total))
        error, spread = n * (bit - share), n * share * (1 - share)
        for c, (t, o) in enumerate(zip(terms, odds)):
            place, bent = gate * TERMS + t, spread * o
            out[0] += np.bincount(place, error * o, len(out[0]))
            for u, q in zip(terms[c:], odds[c:]):
                out[1] += np.bincount(place * TERMS + u, bent * q, len(out[1]))
        cell = gate * SUMS + _bucket(total)
        out[2] += np.bincount(cell, n * bit, len(out[2]))
        out[3] += np.bincount(cell, n, len(out[3]))
    return np.concatenate(out)


def fit_weights(code: Code, counts: np.ndarray, gather: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Mixer:
    """The model of words that ``counts`` has counted. ``gather(unseen, weight)`` adds up :func:`fit_sums` over all of them."""
    unseen, weight = unseen_states(counts), np.full(GATES * TERMS, FIRST_WEIGHT)
    ends = np.cumsum([GATES * TERMS, GATES * TERMS * TERMS, GATES * SUMS])
    for _ in range(FITS):
        slope, bend, *_ = np.split(gather(unseen, weight), ends)
        slope = slope - LEAN * (weight - FIRST_WEIGHT)
        bend = np.triu(bend.reshape(GATES, TERMS, TERMS))
        bend = bend + np.triu(bend, 1).transpose(0, 2, 1) + LEAN * np.eye(TERMS)
        weight = weight + np.linalg.solve(bend, slope.reshape(GATES, TERMS, 1)).ravel()
    *_, hits, tries = np.split(gather(unseen, weight), ends)
    expected = np.tile(1 / (1 + np.exp(-(np.arange(SUMS) + 0.5 - SUMS / 2) / 4)), GATES)
    share = np.clip((hits + 20 * expected) / (tries + 20), 1e-5, 1 - 1e-5)
    tables = weight.reshape(GATES, CONTEXTS, LEVELS).transpose(1, 0, 2)[:, :, STATE_LEVEL] * STATE_ODDS
    slots = np.stack([states(c[0::2], c[1::2]) for c in counts])
    return Mixer(code, slots, tables.reshape(CONTEXTS, -1).astype(np.float32), np.log(share / (1 - share)).astype(np.float32))


def fit_mixer(code: Code, counts: np.ndarray, x: np.ndarray, first: np.ndarray) -> Mixer:
    """The model of words that are all at hand and occur once each."""
    return fit_weights(code, counts, lambda unseen, weight: fit_sums(x, first, np.ones(len(first) - 1), code, unseen, weight))
