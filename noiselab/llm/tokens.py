"""Token ids of whole Arrow text columns by a public byte-pair tokenizer.

Byte-pair tokenizers that split text at white space and punctuation give each
piece between such places the same ids wherever it stands. So each distinct
piece is tokenized once and its ids are copied to where it recurs, which saves
most of the work on natural text.
"""

from __future__ import annotations

import functools
import itertools
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from noiselab.llm.words import text_bytes

MAX_PIECES = 400_000
JOINED_PIECES = 16
BATCH_BYTES = 1 << 20
WIDE_SPACE = r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# The kind of every byte, for ``bytes.translate``.
OTHER, SPACE, WORD, MARK = range(4)
_KINDS = bytes(SPACE if i in b" \t\n\x0b\x0c\r" else OTHER if not 33 <= i < 127 else WORD if chr(i).isalnum() else MARK
               for i in range(256))
_LOWER = bytes(range(256)).lower()


class PieceEncoder:
    """Encodes texts to ids exactly as the tokenizer does without special tokens added.

    A piece starts at each run of white space and at punctuation that follows a
    letter or digit; both always part tokens. About ``MAX_PIECES`` distinct
    pieces are remembered between batches; beyond that, those that only one
    batch had are forgotten first. Texts with white space beyond ASCII or with a
    special token's string go to the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks keep all cores busy.
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        specials = ["".join(f"\\x{{{ord(c):x}}}" for c in t["content"]) for t in settings["added_tokens"]]
        self.whole = "|".join([WIDE_SPACE, *specials])
        self.mark = next(((t["content"], t["id"]) for t in settings["added_tokens"] if t["special"]), None)
        self.lowers = '"Lowercase"' in json.dumps(settings["normalizer"])
        self.known: dict[str, int] = {}
        self.ids, self.bounds, self.uses = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _shrink(self) -> None:
        kept = np.flatnonzero(self.uses > 1)
        if len(kept) > MAX_PIECES // 2:
            kept = kept[:0]
        pieces, parts = list(self.known), [self.ids[self.bounds[i]:self.bounds[i + 1]] for i in kept]
        self.known = {pieces[i]: n for n, i in enumerate(kept)}
        self.ids = np.concatenate([np.zeros(0, np.uint32), *parts])
        self.bounds = np.append(0, np.cumsum([len(p) for p in parts], dtype=np.int64))
        self.uses = np.zeros(len(kept), np.int32)

    def _tokenized(self, texts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(itertools.chain.from_iterable(e.ids for e in found), np.uint32)

    def _learn(self, pieces: list[str]) -> None:
        """Tokenize new pieces, many in one text: a special token parts them as no piece contains one."""
        if self.mark:
            text, mark = self.mark
            ids = self._tokenized([text.join([*pieces[i:i + JOINED_PIECES], ""]) for i in range(0, len(pieces), JOINED_PIECES)])
            ends = np.flatnonzero(ids == mark) - np.arange(len(pieces))
            ids = ids[ids != mark]
        else:
            own = [self._tokenized([p]) for p in pieces]
            ids, ends = np.concatenate(own), np.cumsum([len(i) for i in own])
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + ends])
        self.ids = np.concatenate([self.ids, ids])
        self.uses = np.concatenate([self.uses, np.zeros(len(pieces), np.int32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and where each text's ids start (one more entry than texts); null has none."""
        texts = texts.fill_null("")
        odd = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
        raw, offsets = text_bytes(pc.if_else(pa.array(odd), "", texts) if odd.any() else texts)
        raw = raw.tobytes()
        if self.lowers:
            raw = raw.translate(_LOWER)
        kinds = np.frombuffer(raw.translate(_KINDS), np.uint8)
        begins = np.zeros(len(raw) + 1, dtype=bool)
        begins[1:-1] = ((kinds[1:] == SPACE) & (kinds[:-1] != SPACE)) | ((kinds[1:] == MARK) & (kinds[:-1] == WORD))
        begins[offsets] = True
        begins[-1] = False
        heads = np.flatnonzero(begins)
        pieces = pa.StringArray.from_buffers(
            len(heads), pa.py_buffer(np.append(heads, len(raw)).astype(np.int32)), pa.py_buffer(raw)).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > MAX_PIECES:
            self._shrink()
        rows = np.fromiter(map(self.known.get, distinct, itertools.repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(rows < 0)
        if len(new):
            rows[new] = np.arange(len(self.known), len(self.known) + len(new))
            self._learn([distinct[i] for i in new.tolist()])
        self.uses[rows] += 1
        at = rows[pieces.indices.to_numpy()]
        lengths = np.diff(self.bounds)[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.bounds[at] - ends[:-1], lengths)]
        starts = ends[np.searchsorted(heads, offsets)]
        if not odd.any():
            return ids, starts
        parts = [ids[a:b] for a, b in zip(starts[:-1], starts[1:])]
        for i in np.flatnonzero(odd):
            parts[i] = np.array(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


@functools.lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> PieceEncoder:
    """The worker's encoder, which keeps what it knows from task to task."""
    return PieceEncoder(tokenizer_json)


def bounded_slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES):
    """Slices of a batch whose text column holds about ``limit`` bytes each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    groups = np.cumsum(sizes) // limit
    edges = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(sizes)]])
    for a, b in zip(edges[:-1], edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
