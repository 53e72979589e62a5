"""Words and shingles of many texts at once, as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
# One random number for each byte: the same for both cases of A-Z, none for white space.
BYTE_CODES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
BYTE_CODES[[9, 10, 11, 12, 13, 32]] = 0
BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """Powers 0 to n - 1 of an odd number modulo 2^64, and of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, max(n, SLICE_BYTES)), dtype=np.uint64)
        steps[:, 1:] = np.array([[BASE], [pow(BASE, -1, 2**64)]], dtype=np.uint64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers[:, :n]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of rows of about ``most`` bytes, each with its first row's number. A longer text is a run of its own."""
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    row = 0
    while row < len(texts):
        after = max(row + 1, int(np.searchsorted(ends, ends[row] + most, side="right")) - 1)
        yield row, texts.slice(row, after - row)
        row = after


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and for each text where its words begin, with the end last.

    Words are runs of anything but white space ``[\\x20\\x09-\\x0D]``; the case of A-Z does not count.
    """
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    codes = BYTE_CODES[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]]]
    ends = ends - ends[0]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = ends[:-1][np.diff(ends) > 0]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    up, down = powers(len(codes))
    return scramble(np.add.reduceat(codes * up, starts) * down[starts]), np.searchsorted(starts, ends)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the number of the text of each.

    A text of fewer words is one shingle; one without words has none.
    """
    counts = np.diff(bounds)
    each = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), each)
    first = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + bounds[:-1][text]
    end, total = bounds[1:][text], np.zeros(len(text), dtype=np.uint64)
    for k in range(size):
        at = first + k
        there = at < end
        total[there] += scramble(words[at[there]] + np.uint64(k + 1))
    return scramble(total), text
