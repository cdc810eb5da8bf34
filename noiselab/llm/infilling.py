"""Fill-in-the-middle training texts: documents cut in three, with the middle moved to the end.

Cuts lie between units, a word with the white space before it or the white space
at a text's end. Counting units takes most of the work, and corpora repeat
themselves. So texts are cut into chunks where a rolling hash of the last few
bytes says so, which puts cuts in the same places of a passage wherever it
stands. Each distinct chunk is summarised once: its words that end inside, its
code points, and whether it begins and ends with white space. The summaries of a
document's chunks add up to its number of units and lead to the chunk that
holds a cut; only that chunk is read again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noiselab.llm import staging
from noiselab.llm.tokens import bounded_slices
from noiselab.llm.words import text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
HASHED_BYTES = 32
CHUNK_BYTES = 256
CACHE_BYTES = 1 << 24
BATCH_BYTES = 1 << 22

_BYTE_VALUES = np.random.default_rng(20250301).integers(0, 2**32, 256, dtype=np.uint32)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(b" \t\n\x0b\x0c\r")] = True


def chunk_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks of about ``CHUNK_BYTES`` bytes start: at each text, and where the hash of the bytes before says so."""
    begins = np.zeros(len(raw) + 1, dtype=bool)
    for lo in range(0, len(raw), BATCH_BYTES):
        first = max(0, lo - HASHED_BYTES)
        rolled = _BYTE_VALUES[raw[first:lo + BATCH_BYTES]]
        width = 1
        while width < HASHED_BYTES:
            rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
            width *= 2
        chosen = rolled >> np.uint32(16) & np.uint32(CHUNK_BYTES - 1) == 0
        begins[first + 1 + np.flatnonzero(chosen[lo - first:]) + lo - first] = True
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


class ChunkSummaries:
    """What is known of distinct chunks; the columns of ``facts`` are word ends inside, code points, and white space first and last.

    Chunks are looked up by their whole content, so different ones are never
    taken for each other. Up to ``CACHE_BYTES`` of them are remembered.
    """

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.facts = np.zeros((0, 4), np.int64)
        self.size = 0

    def _learn(self, chunks: list[bytes]) -> None:
        raw = np.frombuffer(b"".join(chunks), np.uint8)
        ends = np.cumsum([len(c) for c in chunks])
        starts = ends - [len(c) for c in chunks]
        space = _IS_SPACE[raw]
        closes = np.append(~space[:-1] & space[1:], False)
        closes[ends - 1] = False
        points = (raw & 0xC0) != 0x80
        self.known.update(zip(chunks, range(len(self.facts), len(self.facts) + len(chunks))))
        self.facts = np.concatenate([self.facts, np.stack([
            np.add.reduceat(closes.astype(np.int64), starts), np.add.reduceat(points.astype(np.int64), starts),
            space[starts], space[ends - 1]], axis=1)])
        self.size += len(raw)

    def of(self, chunks: pa.Array) -> np.ndarray:
        """The facts of every chunk of a batch, one row each."""
        if not len(chunks):
            return np.zeros((0, 4), np.int64)
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if self.size > CACHE_BYTES:
            self._forget()
        if new := [c for c in distinct if c not in self.known]:
            self._learn(new)
        rows = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        return self.facts[rows[coded.indices.to_numpy()]]


class Cutter:
    """The units of all texts of a batch, and where each unit ends."""

    def __init__(self, texts: pa.Array, summaries: ChunkSummaries):
        self.raw, self.offsets = text_bytes(texts)
        self.starts = chunk_starts(self.raw, self.offsets)
        self.stops = np.append(self.starts[1:], len(self.raw))
        bounds = pa.py_buffer(np.append(self.starts, len(self.raw)).astype(np.int32))
        facts = summaries.of(pa.BinaryArray.from_buffers(
            pa.binary(), len(self.starts), [None, bounds, pa.py_buffer(np.ascontiguousarray(self.raw))]))
        self.inside, points, opens, closes = facts.T
        self.first = np.searchsorted(self.starts, self.offsets)
        last = np.zeros(len(self.starts) + 1, dtype=bool)
        last[self.first[1:][self.first[1:] > 0] - 1] = True
        # A word also ends with its chunk if white space or nothing follows.
        at_edge = (closes == 0) & (last[:-1] | np.append(opens[1:], 1).astype(bool))
        self.words = np.append(0, np.cumsum(self.inside + at_edge))
        self.points = np.append(0, np.cumsum(points))
        blank_end = np.append(closes, 0)[self.first[1:] - 1].astype(bool) & (self.first[1:] > self.first[:-1])
        self.units = np.diff(self.words[self.first]) + blank_end

    def cut(self, text: int, units: int) -> tuple[int, int]:
        """The byte and the code point, both counted over the batch, up to which the first ``units`` of a text reach."""
        begin, end = self.first[text], self.first[text + 1]
        if units == 0:
            return int(self.offsets[text]), int(self.points[begin])
        wanted = self.words[begin] + units
        if wanted > self.words[end]:
            return int(self.offsets[text + 1]), int(self.points[end])
        chunk = int(np.searchsorted(self.words, wanted)) - 1
        nth = wanted - self.words[chunk]
        if nth > self.inside[chunk]:
            return int(self.stops[chunk]), int(self.points[chunk + 1])
        own = self.raw[self.starts[chunk]:self.stops[chunk]]
        space = _IS_SPACE[own]
        at = int(np.flatnonzero(~space[:-1] & space[1:])[nth - 1]) + 1
        return int(self.starts[chunk]) + at, int(self.points[chunk] + np.count_nonzero((own[:at] & 0xC0) != 0x80))


def _draws(doc_id: Column, seed: int) -> Column:
    """Four numbers from 0 to 2^32 - 1 that depend on the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``percent`` per cent of the documents for learning to fill in a middle part.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points, null if plain) and ``output``. Forms are
    ``psm``, marked prefix, suffix and middle; ``spm``, marked suffix, prefix and
    middle, for ``suffix_first`` per cent of the rearranged ones; and ``plain``,
    the text itself. Both cuts are drawn from all places between units, ends
    included, so any part may be empty.

    Empty and null texts, and texts that contain a mark, stay plain. Rows that
    repeat an id are cut by the same draws; a null id draws like an empty one.
    Other columns are left out.
    """
    @staging.releasing
    def run(batches):
        summaries = ChunkSummaries()
        for batch in batches:
            for rows in bounded_slices(batch, "text", BATCH_BYTES):
                yield _rearranged(rows, summaries, percent, suffix_first)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _draws(F.col("doc_id"), seed).alias("draws")).mapInArrow(
        run, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def _rearranged(rows: pa.RecordBatch, summaries: ChunkSummaries, percent: int, suffix_first: int) -> pa.RecordBatch:
    texts = rows.column("text")
    cutter = Cutter(texts, summaries)
    forms, prefixes, middles, outputs = [], [], [], []
    for i, (one, two, three, four) in enumerate(rows.column("draws").to_pylist()):
        n, start, stop = int(cutter.units[i]), int(cutter.offsets[i]), int(cutter.offsets[i + 1])
        text = cutter.raw[start:stop].tobytes()
        if not text or three % 100 >= percent or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
            form, prefix, middle, output = "plain", None, None, text
        else:
            low, high = sorted((one % (n + 1), two % (n + 1)))
            (a, a_points), (b, b_points) = cutter.cut(i, low), cutter.cut(i, high)
            prefix, middle = a_points - int(cutter.points[cutter.first[i]]), b_points - a_points
            parts = [(PREFIX, text[:a - start]), (SUFFIX, text[b - start:]), (MIDDLE, text[a - start:b - start])]
            form = "psm"
            if four % 100 < suffix_first:
                form, parts = "spm", [parts[1], parts[0], parts[2]]
            output = b"".join(mark.encode() + part for mark, part in parts)
        forms.append(form)
        prefixes.append(prefix)
        middles.append(middle)
        outputs.append(output)
    return pa.RecordBatch.from_arrays([
        rows.column("doc_id"), pa.array(cutter.units, pa.int64()), pa.array(forms, pa.string()), pa.array(prefixes, pa.int64()),
        pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string()),
    ], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)

    def joined(*places: int) -> Column:
        return F.concat(*[F.get(parts, F.lit(p)) for p in places])

    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)
