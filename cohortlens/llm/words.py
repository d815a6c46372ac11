"""Words of many texts at once, as 64-bit hashes.

Texts arrive as Arrow columns. Their UTF-8 bytes are cut at ASCII white space and hashed with
array operations over the whole batch, so no Python code runs per word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_BYTES = np.arange(256)
SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of the SplitMix64 generator)."""
    x = np.array(x, np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUE = mix((np.arange(1, 257, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D                       # any odd number
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


_power_cache: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    have = next(iter(_power_cache), 0)
    if have < n:
        size = max(n, CHUNK_BYTES + 1)
        _power_cache.clear()
        _power_cache[size] = (_powers(_BASE, size), _powers(_INVERSE, size))
    return next(iter(_power_cache.values()))


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string column, one text after the other, and the offsets of the
    texts in them. NULL counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return (np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0])


def chunks(column, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes (a longer text is a run of its own):
    first row, end row, bytes, offsets."""
    data, offsets = utf8(column)
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`range_hash` hashes any stretch of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * powers(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte stretches ``[start, end)``; equal bytes hash alike anywhere."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start] + (end - start).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in ``data``, and for each text the number of words before it.
    Words are maximal runs of bytes other than ``breaks`` (a flag for each of the 256 bytes; ASCII
    white space by default) and never cross texts."""
    edge = np.ones(len(data) + 1, bool)
    edge[1:] = breaks[data]
    edge[offsets] = True                          # position i: nothing of a word ends at i - 1
    inside = ~breaks[data]
    starts = np.flatnonzero(inside & edge[:-1])
    closed = np.ones(len(data), bool)
    closed[:-1] = breaks[data[1:]]
    closed[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(inside & closed) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text after lower-casing A-Z, and where each text's begin."""
    lowered = LOWER[data]
    starts, ends, first = word_spans(lowered, offsets, breaks)
    return range_hash(prefix_hash(lowered), starts, ends), first
