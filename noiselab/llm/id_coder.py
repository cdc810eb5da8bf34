"""Lossless compression of token ids by adaptive arithmetic coding.

Ids are cut into blocks that are coded independently: each starts with empty
models and carries a checksum, so a damaged block harms no other. For every id,
the models of a block predict the id that last followed the same two ids (order
2), the one that last followed the same id (order 1), and how large ids are
(order 0). Their counts are mixed into one distribution, and a range coder
writes which prediction held, or the id's size class and remaining bits.

All blocks of a call advance together as numpy arrays with one entry per block.
Distributions follow the counts every few ids, so that the coder, which knows
all ids, takes all but the range coding itself for many ids at once.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCKS = 1024
STEP_BITS = 11
LONGEST_BLOCK = 1 << STEP_BITS
SHORTEST_BLOCK = 256
SLOTS = 1024
FORESEEN_BLOCKS = 32
ID_BITS = 19
LARGEST_ID = (1 << ID_BITS) - 1
REFRESH_STEPS = 32
SCALE = 12
WORD = 32
U = np.uint64

# Class c holds ids of c bits, the first of them always 1; the last class stands for ids that were predicted.
CLASSES = ID_BITS + 2
LOW_BITS = np.array([*range(-1, ID_BITS), 0]).clip(0)
# Least shares of 1 << SCALE with which a span of 1 << WORD still has room for every id.
LEAST_OUTCOME = np.array([1, 1, 32])
LEAST_CLASS = 1 << (LOW_BITS[:-1] - 13).clip(0)
LOW_BITS = LOW_BITS.astype(U)


def _shares(counts: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Cumulative shares of ``1 << SCALE`` for each column of counts, from 0 on."""
    upto = np.cumsum(counts, 0)
    shares = np.zeros((len(counts) + 1, counts.shape[1]), np.int64)
    shares[1:] = upto * (((1 << SCALE) - least.sum()) / upto[-1])
    shares[1:] += np.cumsum(least)[:, None]
    shares[-1] = 1 << SCALE
    return shares


class _Models:
    """How often predictions held in each block, by how often in a row they had before, and its ids' size classes."""

    def __init__(self, blocks: int):
        # Per outcome, 16 groups of blocks, one for each pair of trust levels.
        self.outcomes = np.tile([[2], [2], [4]], blocks * 16)
        self.classes = np.ones((CLASSES, blocks), np.int64)
        self._refresh()

    def _refresh(self) -> None:
        self.outcome_from = _shares(self.outcomes, LEAST_OUTCOME).view(U)
        shares = _shares(self.classes[:-1], LEAST_CLASS)
        self.class_edges = shares[1:-1].astype(np.int16)
        self.class_from, self.class_share = shares.view(U), np.full(self.classes.shape, 1 << SCALE, U)
        self.class_share[:-1] = np.diff(shares, axis=0)
        self.class_from[-1] = 0

    def learn(self, outcomes: np.ndarray, classes: np.ndarray) -> None:
        """Count outcomes and classes, given by their places in the flat tables."""
        self.outcomes += 8 * np.bincount(outcomes.ravel(), minlength=self.outcomes.size).reshape(self.outcomes.shape)
        self.classes += 16 * np.bincount(classes.ravel(), minlength=self.classes.size).reshape(self.classes.shape)
        self._refresh()


def _contexts(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Where a block remembers what followed two ids."""
    return ((before * 40503) ^ last) & (SLOTS - 1)


def _remembered(ids: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """What each id's slot holds when its turn comes: four times the id before it there, plus how often that held (3 at most).

    Takes and returns one row per block.
    """
    blocks, length = ids.shape
    places = (np.arange(blocks)[:, None] * SLOTS + slots) << STEP_BITS | np.arange(length)
    places = np.sort(places << ID_BITS | ids, axis=None)
    ids, places = places & LARGEST_ID, places >> ID_BITS
    slots, steps = places >> STEP_BITS, places & (LONGEST_BLOCK - 1)
    same = np.zeros(len(ids), bool)
    same[1:] = slots[1:] == slots[:-1]
    found = np.zeros(len(ids), np.int64)
    found[1:] = ids[:-1] * same[1:]
    trust = run = found == ids
    trust = trust.astype(np.int64)
    for _ in range(2):
        run = np.append(False, run[:-1]) & run & same
        trust += run
    found <<= 2
    found[1:] |= trust[:-1] * same[1:]
    out = np.empty(len(ids), np.int64)
    out[slots // SLOTS * length + steps] = found
    return out.reshape(blocks, length)


def compress(ids: np.ndarray) -> tuple[int, list[bytes], list[int]]:
    """Code ``ids``; returns the block length, each block's bytes and the CRC-32 of each block's ids.

    The last block is filled up with zeros.
    """
    if len(ids) and int(ids.max()) > LARGEST_ID:
        raise ValueError(f"ids above {LARGEST_ID} cannot be coded")
    length = int(np.clip(-(-len(ids) // BLOCKS), SHORTEST_BLOCK, LONGEST_BLOCK))
    blocks = -(-len(ids) // length)
    if not blocks:
        return length, [], []
    table = np.zeros(blocks * length, np.uint32)
    table[:len(ids)] = ids
    table = table.reshape(blocks, length)
    found = np.empty((2, length, blocks), np.int32)
    for i in range(0, blocks, FORESEEN_BLOCKS):
        part = np.pad(table[i:i + FORESEEN_BLOCKS].astype(np.int64), ((0, 0), (2, 0)))
        before, last, now = part[:, :-2], part[:, 1:-1], part[:, 2:]
        found[0, :, i:i + FORESEEN_BLOCKS] = _remembered(now, _contexts(before, last)).T
        found[1, :, i:i + FORESEEN_BLOCKS] = _remembered(now, last & (SLOTS - 1)).T
    models, rows = _Models(blocks), np.arange(blocks)
    low, span = np.zeros(blocks, U), np.full(blocks, 2**64 - 1, U)
    out = np.zeros((blocks, length + 2), U)
    words, starts = out.ravel(), rows * (length + 2)
    at = starts.copy()

    def add(more: np.ndarray) -> None:
        nonlocal low
        low = low + more
        words[at[low < more] - 1] += U(1)

    for i in range(0, length, REFRESH_STEPS):
        now, (two, one) = table[:, i:i + REFRESH_STEPS].T.astype(np.int64), found[:, i:i + REFRESH_STEPS]
        kinds = np.where(two >> 2 == now, 0, np.where(one >> 2 == now, 1, 2))
        outcomes = (kinds * 16 + (two & 3) * 4 + (one & 3)) * blocks + rows
        classes = np.where(kinds == 2, np.frexp(now.astype(np.float64))[1], CLASSES - 1)
        bits = LOW_BITS.take(classes)
        classes = classes * blocks + rows
        begins = models.outcome_from.take(outcomes)
        for begin, share, class_from, class_share, bits, rest in zip(
                begins, models.outcome_from.take(outcomes + 16 * blocks) - begins, models.class_from.take(classes),
                models.class_share.take(classes), bits, now.view(U) & ((U(1) << bits) - U(1))):
            unit = span >> SCALE
            part = (unit * share) >> SCALE
            span = (part * class_share) >> bits
            add(unit * begin + part * class_from + rest * span)
            due = np.flatnonzero(span < 1 << WORD)
            ends = at[due]
            words[ends] = low[due] >> WORD
            at[due] = ends + 1
            low[due] <<= WORD
            span[due] <<= WORD
        models.learn(outcomes, classes)
    add(np.full(blocks, (1 << WORD) - 1, U))
    words[at] = low >> WORD
    while (over := out >> WORD).any():
        out &= (1 << WORD) - 1
        out[:, :-1] += over[:, 1:]
    return (length, [o[:n].astype("<u4").tobytes() for o, n in zip(out, at - starts + 1)],
            [zlib.crc32(t.astype("<u4").tobytes()) for t in table])


def decompress(length: int, coded: list[bytes], checks: list[int]) -> np.ndarray:
    """The ids of blocks of one length, the last block's filling included; fails where a checksum differs."""
    blocks = len(coded)
    if not blocks:
        return np.zeros(0, np.uint32)
    words = np.zeros((blocks, max(map(len, coded)) // 4 + 2), U)
    for row, c in zip(words, coded):
        row[:len(c) // 4] = np.frombuffer(c, "<u4")
    code, span = (words[:, 0] << WORD) | words[:, 1], np.full(blocks, 2**64 - 1, U)
    rows, full, last_class = np.arange(blocks), U(1 << SCALE), np.int64(CLASSES - 1)
    at, words = rows * words.shape[1] + 2, words.ravel()
    models, table = _Models(blocks), np.empty((length, blocks), np.uint32)
    seen, base = np.zeros(2 * blocks * SLOTS, np.int32), np.arange(2 * blocks).reshape(2, blocks) * SLOTS
    slots, before, last = base.copy(), np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
    for i in range(0, length, REFRESH_STEPS):
        outcomes, classes = np.empty((2, min(REFRESH_STEPS, length - i), blocks), np.int64)
        _, first_end, second_end, _ = models.outcome_from
        for step in range(len(outcomes)):
            np.add(base[0], _contexts(before, last), out=slots[0])
            np.add(base[1], last & (SLOTS - 1), out=slots[1])
            found = seen.take(slots)
            guesses, trust = found >> 2, found & 3
            cells = (trust[0] * 4 + trust[1]) * blocks + rows
            unit = span >> SCALE
            ends = unit * first_end.take(cells), unit * second_end.take(cells)
            later, new = code >= ends[0], code >= ends[1]
            begin = np.where(new, ends[1], ends[0] * later)
            part = (np.where(new, unit * full, np.where(later, ends[1], ends[0])) - begin) >> SCALE
            code -= begin
            level = np.minimum(code // part, full - U(1)).astype(np.int16)
            kinds = np.where(new, np.add.reduce((models.class_edges <= level).view(np.uint8), 0, np.uint8), last_class)
            bits = LOW_BITS.take(kinds)
            places = np.add(kinds * blocks, rows, out=classes[step])
            span = (part * models.class_share.take(places)) >> bits
            code -= part * models.class_from.take(places)
            top = U(1) << bits
            rest = np.minimum(code // span, top - U(1))
            code -= rest * span
            now = np.where(new, (rest | top).view(np.int64) * (kinds > 0), np.where(later, guesses[1], guesses[0]))
            due = np.flatnonzero(span < 1 << WORD)
            place = at[due]
            code[due] = (code[due] << WORD) | words.take(place, mode="clip")
            at[due] = place + 1
            span[due] <<= WORD
            seen[slots] = (now << 2) | (np.minimum(trust + 1, 3) * (guesses == now))
            np.add(cells, (later.view(np.int8) + new.view(np.int8)) * np.int64(16 * blocks), out=outcomes[step])
            table[i + step] = now
            before, last = last, now
        models.learn(outcomes, classes)
    table = np.ascontiguousarray(table.T)
    for i, (ids, check) in enumerate(zip(table, checks)):
        if zlib.crc32(ids.astype("<u4").tobytes()) != check:
            raise ValueError(f"block {i} of {blocks} is damaged: its checksum differs")
    return table.reshape(-1)
