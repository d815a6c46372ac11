"""Moving the middle of documents to their end, so that a model learns to fill gaps.

Texts are stored as frames: pieces of a fixed number of characters, each compressed by itself with
zstandard, and for each the number of characters before it. A cut opens only the frame it falls in;
all others move to their new place as they are. The frames of a document, one after the other, are
again a valid zstandard file. Texts are read frame by frame, so the memory for a document is that of
its compressed frames and one open one.
"""

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import keep

FRAME_CHARS = 1 << 16
BATCH_BYTES = 16 << 20
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}   # in order of the output
FRAMES = "starts array<long>, frames array<binary>"


class Frames:
    """A text in compressed pieces; piece ``i`` holds characters ``starts[i]`` to ``starts[i + 1]``."""
    _pack, _unpack = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()

    def __init__(self, starts, data):
        self.starts, self.data = list(starts), list(data)

    @classmethod
    def of(cls, text: str, size: int = FRAME_CHARS):
        starts = [*range(0, len(text), size), len(text)]
        return cls(starts, [cls._pack.compress(text[a:a + size].encode()) for a in starts[:-1]])

    def open(self, i: int) -> str:
        return self._unpack.decompress(self.data[i]).decode()

    def cut(self, at: int):
        """The text before character ``at`` and the text from there on."""
        i = int(np.searchsorted(self.starts, at, "right")) - 1
        left, right = Frames(self.starts[:i + 1], self.data[:i]), Frames([0], [])
        if i < len(self.data) and at > self.starts[i]:
            text = self.open(i)
            left += Frames.of(text[:at - self.starts[i]])
            right += Frames.of(text[at - self.starts[i]:])
            i += 1
        rest = self.starts[i:] or [at]
        return left, right + Frames([s - rest[0] for s in rest], self.data[i:])

    def __add__(self, other):
        return Frames(self.starts + [self.starts[-1] + s for s in other.starts[1:]], self.data + other.data)

    def read(self, start: int = 0, end: int = None):
        """The characters from ``start`` to ``end`` in pieces."""
        end = self.starts[-1] if end is None else end
        for i in range(max(0, int(np.searchsorted(self.starts, start, "right")) - 1), len(self.data)):
            if self.starts[i] >= end:
                break
            if self.starts[i + 1] > start:
                yield self.open(i)[max(0, start - self.starts[i]):end - self.starts[i]]

    def find(self, marker: str, start: int = 0) -> int:
        """Where ``marker`` first begins at or after ``start``; it may lie across frames."""
        before, at = "", start
        for piece in self.read(start):
            joined = before + piece
            if (found := joined.find(marker)) >= 0:
                return at - len(before) + found
            at += len(piece)
            before = joined[-(len(marker) - 1):]
        raise ValueError(f"{marker} is missing")

    def digest(self, *ranges) -> str:
        state = hashlib.sha256()
        for start, end in ranges or [(0, None)]:
            for piece in self.read(start, end):
                state.update(piece.encode())
        return state.hexdigest()


_TAGS = {m: Frames.of(m) for m in (PREFIX, SUFFIX, MIDDLE)}


def arranged(text: Frames, form: str, first: int, second: int) -> Frames:
    """``text`` in the order of ``form``, cut before characters ``first`` and ``second``."""
    if form not in MARKERS:
        return text
    rest, suffix = text.cut(second)
    prefix, middle = rest.cut(first)
    parts = {PREFIX: prefix, SUFFIX: suffix, MIDDLE: middle}
    out = Frames([0], [])
    for marker in MARKERS[form]:
        out = out + _TAGS[marker] + parts[marker]
    return out


def original_ranges(output: Frames, form: str) -> list[tuple[int, int]]:
    """Where in ``output`` the original text stands: its prefix, middle and suffix."""
    if form not in MARKERS:
        return [(0, output.starts[-1])]
    begin, at = {}, 0
    for marker in MARKERS[form]:
        begin[marker] = at = output.find(marker, at)
    ends = dict(zip(MARKERS[form], [*list(begin.values())[1:], output.starts[-1]]))
    return [(begin[m] + len(m), ends[m]) for m in (PREFIX, MIDDLE, SUFFIX)]


# --- whole tables ---------------------------------------------------------------------------

def _batched(rows, names, types):
    """Arrow batches of about ``BATCH_BYTES`` of frames, which are the last column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(map(len, row[-1]))
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


_LISTS = [pa.list_(pa.int64()), pa.list_(pa.binary())]


def store_frames(docs: DataFrame, frame_chars: int = FRAME_CHARS) -> DataFrame:
    """``doc_id, marked, n, starts, frames`` of every document, written to the shared folder. ``n`` is
    the number of characters; ``marked`` tells whether the text holds a marker. NULL is the empty text."""
    def split(batches):
        for batch in batches:
            rows = ((d.as_py(), m.as_py(), f.starts[-1], f.starts, f.data) for d, t, m in zip(*batch.columns)
                    for f in [Frames.of(t.as_py(), frame_chars)])
            yield from _batched(rows, ["doc_id", "marked", "n", "starts", "frames"], [pa.int64(), pa.bool_(), pa.int64(), *_LISTS])
    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    return keep(docs.select(F.col("doc_id").cast("long"), text.alias("text"), marked.alias("marked"))
                .mapInArrow(split, f"doc_id long, marked boolean, n long, {FRAMES}"), "text-frames")


def fill_in_middle(docs: DataFrame, seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20,
                   frame_chars: int = FRAME_CHARS) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, starts, frames``: each document with its middle
    last, as compressed frames of the output (see :func:`with_text`).

    The two cuts, whether a document is changed at all and in which form follow from a hash of
    ``seed`` and ``doc_id``, so a repeated run gives the same output. Form ``psm`` is
    ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, ``spm`` has the suffix first, and ``plain`` is the
    text as it was. Empty texts and those that hold a marker stay plain, for which the numbers of
    characters are NULL. Other columns of ``docs`` are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    cuts = [h[i] % (F.col("n") + 1) for i in (0, 1)]
    plain = (F.col("n") == 0) | F.col("marked") | (h[2] % 100 >= moved_percent)
    form = F.when(plain, "plain").when(h[3] % 100 < suffix_first_percent, "spm").otherwise("psm")

    def move(batches):
        for batch in batches:
            rows = ((d, n, form, first if form in MARKERS else None, second - first if form in MARKERS else None, out.starts, out.data)
                    for d, n, form, first, second, starts, frames in _rows(batch)
                    for out in [arranged(Frames(starts, frames), form, first, second)])
            yield from _batched(rows, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "starts", "frames"],
                                [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), *_LISTS])
    return (store_frames(docs, frame_chars)
            .select("doc_id", "n", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"), "starts", "frames")
            .mapInArrow(move, f"doc_id long, n long, form string, prefix_chars long, middle_chars long, {FRAMES}"))


def _rows(batch: pa.RecordBatch):
    return zip(*(c.to_pylist() for c in batch.columns))


def with_text(framed: DataFrame) -> DataFrame:
    """``doc_id, text`` of stored or rearranged frames."""
    def texts(batches):
        for batch in batches:
            for d, starts, frames in _rows(batch):
                yield pa.RecordBatch.from_arrays([pa.array([d], pa.int64()), pa.array(["".join(Frames(starts, frames).read())])], ["doc_id", "text"])
    return framed.select("doc_id", "starts", "frames").mapInArrow(texts, "doc_id long, text string")


def with_digests(moved: DataFrame) -> DataFrame:
    """The result of :func:`fill_in_middle` with SHA-256 digests in place of the frames: of the output,
    and of the original text put together again from the output and its form."""
    kept = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]

    def digests(batches):
        for batch in batches:
            forms = batch.column("form").to_pylist()
            outputs = [Frames(s, f) for s, f in zip(batch.column("starts").to_pylist(), batch.column("frames").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([o.digest() for o in outputs], pa.string()),
                 pa.array([o.digest(*original_ranges(o, form)) for o, form in zip(outputs, forms)], pa.string())],
                [*kept, "output_sha256", "restored_sha256"])
    return moved.select(*kept, "starts", "frames").mapInArrow(
        digests, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")
