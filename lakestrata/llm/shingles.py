"""Word shingles of whole text columns, hashed in numpy straight from Arrow's buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 20
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins and ends. Null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def slices(column: pa.Array, size: int = 4 * PIECE) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text; a longer text is a range of its own."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if held and held + n > size:
            yield start, i
            start, held = i, 0
        held += n
    if start < len(lengths):
        yield start, len(lengths)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(30))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse
    if len(_powers) < n:
        size = max(n, PIECE + 1)
        for_each = np.full(size, BASE, np.uint64)
        for_each[0] = 1
        _powers = np.cumprod(for_each)
        for_each[1:] = pow(BASE, -1, 1 << 64)
        _inverse = np.cumprod(for_each)
    return _powers, _inverse


def hashed_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, A-Z taken as a-z, and the number of the text that it is in.

    A word's hash is a polynomial in its bytes, read off running sums over the whole buffer,
    so no word becomes a Python object.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    edge[0] = edge[n] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:n]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    lower = data + np.uint8(1) + ((data >= 65) & (data <= 90)) * np.uint8(32)
    hashes = np.empty(len(begins), np.uint64)
    i = 0
    while i < len(begins):
        base = begins[i]
        j = max(i + 1, int(np.searchsorted(ends, base + PIECE, side="right")))
        length = int(ends[j - 1] - base)
        powers, inverse = _power_tables(length + 1)
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(lower[base:base + length] * powers[:length], out=sums[1:])
        at = begins[i:j] - base
        hashes[i:j] = (sums[ends[i:j] - base] - sums[at]) * inverse[at]
        i = j
    return mix(hashes), np.searchsorted(bounds, begins, side="right") - 1


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words, but at least one, has its whole word sequence as its only
    shingle. A text without words, and a null, has none.
    """
    for start, end in slices(column):
        data, bounds = text_bytes(column.slice(start, end - start))
        words, owner = hashed_words(data, bounds)
        first = np.searchsorted(owner, np.arange(end - start + 1))
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            runs = runs * np.uint64(BASE) + words[k:k + len(runs)]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            elif b > a:
                short = b - a
                for word in words[a:b].tolist():
                    short = (short * BASE + word + 1) % (1 << 64)
                yield mix(np.array([short], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
