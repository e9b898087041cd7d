"""Vectorised helpers for UTF-8 text in Arrow columns: byte buffers, word spans and 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Odd multiplier of the polynomial hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
CHUNK = 1 << 16
_powers: dict[int, np.ndarray] = {}


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row in them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return values[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every input bit over the 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64."""
    if base not in _powers or len(_powers[base]) < count:
        out = np.full(max(count, CHUNK), base, np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:count]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``prefix[i]`` is the polynomial sum of the first ``i`` bytes, one entry more than bytes."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))[data]
    codes *= powers(BASE, len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; equal strings hash alike wherever they stand."""
    shift = powers(INVERSE, len(prefix))
    return mix((prefix[ends] - prefix[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes other than space and 0x09 to 0x0D; none crosses rows."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(~inside)
    row = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(stops[np.searchsorted(stops, starts)], offsets[row + 1])
    return starts, ends, row


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case; every other byte as it is."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
