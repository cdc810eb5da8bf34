"""Words and word windows of whole Arrow text columns, hashed with numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Hashes are 64 bits wide and depend on the words
alone, so equal words hash equally in every task of every run.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 22
SPACES = b" \t\n\x0b\x0c\r"

_rng = np.random.default_rng(20250101)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[list(SPACES)] = 0
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_PLACES = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, dtype=np.uint64))


class Words(NamedTuple):
    """Words of a batch of texts: the words of text i are ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each text starts (one more entry than texts); null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words of every text with their hashes and byte positions; ``fold_case`` treats A-Z as a-z."""
    raw, offsets = text_bytes(texts)
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    solid = ~_IS_SPACE[raw]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = solid[heads]
    starts = np.flatnonzero(begins)
    closes = solid.copy()
    closes[:-1] &= ~solid[1:] | begins[1:]
    ends = np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + CHUNK_BYTES, side="right")))
        lo, hi = starts[at], ends[to - 1]
        own = starts[at:to] - lo
        place = np.arange(hi - lo, dtype=np.int64) - np.repeat(own, np.diff(np.append(own, hi - lo)))
        hashes[at:to] = np.add.reduceat(values[raw[lo:hi]] * _PLACES[place & 0xFFFF], own)
        at = to
    return Words(mixed(hashes), starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, running across text ends; the last ``size - 1`` have none."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total, covered, power, width = None, 0, hashes, 1
    while True:
        if size & width:
            part = power[covered:covered + len(hashes) - size + 1]
            total = part if total is None else mixed(total * np.uint64(0x9E3779B97F4A7C15) + part)
            covered += width
        if covered == size:
            return total
        power = mixed(power[:-width] * np.uint64(0xC2B2AE3D27D4EB4F) + power[width:])
        width *= 2


def whole_windows(first: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` window starts lie ``size`` words or more before the end of their text."""
    counts = np.diff(first)
    inside = np.arange(first[-1]) + size <= np.repeat(first[1:], counts)
    return inside[:n]
