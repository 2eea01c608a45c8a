"""Hashing the words of many texts at once, straight from the UTF-8 bytes of an Arrow column.

A word is a run of bytes that are not separators; A-Z counts as a-z. Its hash is a
polynomial over per-byte random values, taken from one running sum over the whole
buffer, so no word ever becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPREAD = np.array([pow(0xD1342543DE82EF95, k + 1, 1 << 64) for k in range(64)], np.uint64)
_powers: dict[int, np.ndarray] = {}


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of texts of about ``SLICE_BYTES``; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def byte_values(separators: np.ndarray, seed: int) -> np.ndarray:
    """A random value for each byte, equal for both cases of a letter and 0 for separators."""
    values = np.random.default_rng(seed).integers(1, 1 << 63, 256, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[separators] = 0
    return values


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64; kept for slices of the usual size."""
    known = _powers.get(base)
    if known is None or len(known) <= n:
        known = np.full(n + 1, base, np.uint64)
        known[0] = 1
        known = np.cumprod(known)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = known
    return known[:n + 1]


def words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, first byte and end byte of every word, in order."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    inside = (values != 0)[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    last[begins[1:] - 1] = inside[begins[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * _power(BASE, n)[:n], out=total[1:])
    hashes = (total[ends] - total[starts]) * _power(pow(BASE, -1, 1 << 64), n)[starts]
    return mixed(hashes), np.searchsorted(offsets, starts, "right") - 1, starts, ends


def windows(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of ``size`` words that lies within one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:n] * SPREAD[0]
    for k in range(1, size):
        total += hashes[k:k + n] * SPREAD[k]
    at = np.flatnonzero(owner[:n] == owner[size - 1:])
    return mixed(total[at] + np.uint64(size)), at
