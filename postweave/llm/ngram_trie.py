"""A word n-gram trie in compact memory-mapped levels, after Elias and Fano.

The successors of a context lie next to each other in the level below it. Where they begin is a rising
sequence, stored as its low bits and a bitmap of how the high ones rise, and a successor is found by a
search between two such pointers. Probabilities are one byte each, rounded down; a context leaves the
rest of 1 to shorter contexts, so that its probabilities still sum to 1.
"""

from __future__ import annotations

import tempfile

import numpy as np

STEP = 0.03
LEFT_STEPS = 65535
PIECE = 1 << 18
ONE = np.uint64(1)
ALL = np.uint64(2 ** 64 - 1)


def mapped(values: np.ndarray) -> np.ndarray:
    """The values in an unnamed temporary file, read through memory mapping; it goes with the array."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


def quantise(probability: np.ndarray) -> np.ndarray:
    """1 to 255 for the logarithm in steps of ``STEP`` decades, rounded down; 0 for what is smaller still."""
    with np.errstate(divide="ignore"):
        steps = np.ceil(-np.log10(np.minimum(probability, 1)) / STEP - 1e-9)
    return np.where(steps <= 254, steps + 1, 0).astype(np.uint8)


def restore(codes: np.ndarray) -> np.ndarray:
    table = np.r_[0.0, 10.0 ** (-STEP * np.arange(255))]
    return table[codes]


class EliasFano:
    """Rising unsigned 64-bit integers; ``[index]`` reads them and :meth:`find` gives the index of keys."""

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, np.uint64)
        count = self.count = len(values)
        top = int(values[-1]) if count else 0
        self.low_bits = max(0, min(63, (top // max(count, 1)).bit_length() - 1))
        low = np.uint64(self.low_bits)
        self._mask = np.uint64((1 << self.low_bits) - 1)
        at = np.arange(count, dtype=np.uint64) * low
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        part = values & self._mask
        packed = np.zeros(count * self.low_bits // 64 + 2, np.uint64)
        over = np.where(shift > 0, part >> (np.uint64(64) - np.maximum(shift, ONE)), np.uint64(0))
        if count:
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            packed[word[first]] |= np.bitwise_or.reduceat(part << shift, first)
            packed[word[first] + 1] |= np.bitwise_or.reduceat(over, first)
        high = (values >> low).astype(np.int64)
        self._highest = int(high[-1]) if count else -1
        rising = np.zeros((self._highest + count + 64) // 64 * 64, bool)
        rising[high + np.arange(count)] = True
        bits = np.packbits(rising, bitorder="little").view("<u8")
        self._low, self._high = mapped(packed), mapped(bits)
        self._ones = mapped(np.r_[0, np.cumsum(np.bitwise_count(bits))[:-1]].astype(np.uint32)) if len(bits) else bits

    @property
    def nbytes(self) -> int:
        return self._low.nbytes + self._high.nbytes + self._ones.nbytes

    def _place(self, rank: np.ndarray, ones: bool) -> np.ndarray:
        """Where in the bitmap the one (or zero) with this rank is."""
        before = self._ones if ones else 64 * np.arange(len(self._ones)) - self._ones
        word = np.searchsorted(before, rank.astype(before.dtype), "right") - 1
        bits, rank = self._high[word] ^ (np.uint64(0) if ones else ALL), rank - before[word]
        place = word * 64
        for width in (32, 16, 8, 4, 2, 1):
            lower = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            above = rank >= lower
            rank = rank - lower * above
            bits = bits >> (above * np.uint64(width))
            place += above * width
        return place

    def _low_part(self, index: np.ndarray) -> np.ndarray:
        at = index.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        above = np.where(shift > 0, self._low[word + 1] << (np.uint64(64) - np.maximum(shift, ONE)), np.uint64(0))
        return ((self._low[word] >> shift) | above) & self._mask

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        high = (self._place(index, True) - index).astype(np.uint64)
        return (high << np.uint64(self.low_bits)) | self._low_part(index)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key among distinct values, or -1."""
        if not self.count:
            return np.full(len(keys), -1)
        high = keys >> np.uint64(self.low_bits)
        known = high <= np.uint64(self._highest)
        high = np.where(known, high, 0).astype(np.int64)
        # Values with this high part lie between two zeros of the bitmap.
        low = np.where(high > 0, self._place(np.maximum(high - 1, 0), False) - high + 1, 0)
        end = np.where(high < self._highest, self._place(np.minimum(high, self._highest - 1), False) - high
                       if self._highest else self.count, self.count)
        return np.where(known, search(self._low_part, low, end, keys & self._mask), -1)


def search(read, low: np.ndarray, end: np.ndarray, want: np.ndarray) -> np.ndarray:
    """Index of each wanted value in its own sorted range ``low:end`` of what ``read(index)`` gives, or -1."""
    found = np.full(len(want), -1)
    open_ = np.flatnonzero(low < end)
    low, end, want = low[open_], end[open_], want[open_]
    while len(open_):
        middle = (low + end) // 2
        value = read(middle)
        hit = value == want
        found[open_[hit]] = middle[hit]
        low, end = np.where(value < want, middle + 1, low), np.where(value < want, end, middle)
        left = np.flatnonzero((low < end) & ~hit)
        open_, low, end, want = open_[left], low[left], end[left], want[left]
    return found


class Level:
    """Successors of the contexts in the level above.

    Successor ``i`` belongs to context ``owner[i]`` and has the hash ``following[i]``, sorted by both and
    distinct; it was seen ``counts[i]`` times.
    """

    def __init__(self, contexts: int, owner: np.ndarray, following: np.ndarray, counts: np.ndarray, discount: float):
        self._begin = EliasFano(np.searchsorted(owner, np.arange(contexts + 1)))
        self._next = mapped(following)
        total = np.bincount(owner, counts, contexts)
        share = quantise((counts - discount) / total[owner])
        self._share = mapped(share)
        left = 1 - np.bincount(owner, restore(share), contexts)
        self._left = mapped(np.clip(np.rint(left * LEFT_STEPS), 1, LEFT_STEPS).astype(np.uint16))

    @property
    def nbytes(self) -> int:
        return self._begin.nbytes + self._next.nbytes + self._share.nbytes + self._left.nbytes

    def left(self, context: np.ndarray) -> np.ndarray:
        """What contexts leave to shorter ones, in ``LEFT_STEPS``; all of it if a context is unknown (-1)."""
        if not len(self._left):
            return np.full(len(context), LEFT_STEPS, np.uint16)
        return np.where(context >= 0, self._left[np.maximum(context, 0)], np.uint16(LEFT_STEPS))

    def find(self, context: np.ndarray, degree: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Index of successors, of which ``degree`` in turn are asked of each context; -1 if never seen there."""
        known = np.maximum(context, 0)
        low, end = self._begin[known].astype(np.int64), self._begin[known + 1].astype(np.int64)
        end = np.where(context >= 0, end, low)
        last, out = np.cumsum(degree, dtype=np.int64), []
        for a in range(0, len(following), PIECE):
            owner = np.searchsorted(last, np.arange(a, min(a + PIECE, len(following))), "right")
            out.append(search(self._next.__getitem__, low[owner], end[owner], following[a:a + PIECE]).astype(np.int32))
        return np.concatenate(out) if out else np.zeros(0, np.int32)

    def share(self, index: np.ndarray) -> np.ndarray:
        """Code of each successor's own probability; 0 if it was never seen."""
        if not len(self._share):
            return np.zeros(len(index), np.uint8)
        return np.where(index >= 0, self._share[np.maximum(index, 0)], np.uint8(0))
