"""Kinds of words, and how much more often one kind follows another than it occurs.

A short word is a kind of its own and a longer one belongs to the kind of its last two bytes without
punctuation, which mark its language and part of speech. Kinds are hashed into a fixed number, so
pairs of neighbouring words are counted in one table, whatever the size of the corpus.
"""

import numpy as np

KINDS = 2048
SHORT = 4                                         # bytes
STEPS, MIDDLE = 24, 128                           # a ratio is kept as its log10 in 1/24ths
RATIOS = 10 ** ((np.arange(256) - MIDDLE) / STEPS)


def word_kinds(data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The kind of each word ``data[start:end]``, which hashes to ``hashes``."""
    long = end - start > SHORT
    kinds = (hashes & np.uint64(KINDS - 1)).astype(np.int64)
    last = end[long]
    for _ in range(2):
        last = last - np.isin(data[last - 1], (ord(","), ord(".")))
    tail = data[last - 2].astype(np.uint32) << np.uint32(8) | data[last - 1]
    kinds[long] = tail * np.uint32(0x9E3779B1) >> np.uint32(21)
    return kinds


def neighbours(kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word the cell of its kind and the kind before it; texts, which begin at ``first``,
    open with kind 0."""
    before = np.concatenate([[0], kinds[:-1]])[:len(kinds)]
    before[first[:-1][np.diff(first) > 0]] = 0
    return before * KINDS + kinds


def follow_ratios(cells: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each cell, how much likelier its kind is after the one before than anywhere, as a place
    in ``RATIOS``. Rare neighbours lean towards 1 by the number of kinds seen after the same one."""
    counts = np.zeros(KINDS * KINDS, np.float32)
    counts[cells] = n
    counts = counts.reshape(KINDS, KINDS)
    share = counts.sum(0, dtype=np.float64) / max(counts.sum(dtype=np.float64), 1)
    seen = counts.sum(1, dtype=np.float64)[:, None]
    lean = np.count_nonzero(counts, axis=1)[:, None] + 1
    ratios = (counts / np.where(share > 0, share, 1) + lean) / (seen + lean)
    return np.clip(np.rint(np.log10(ratios) * STEPS) + MIDDLE, 0, 255).astype(np.uint8).ravel()
