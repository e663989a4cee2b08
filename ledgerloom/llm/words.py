"""Words, lines and shingles of many texts at once, as arrays of 64-bit hashes.

A word is a maximal run of bytes other than space and the controls 9 to 13, which is also
what ``bytes.split()`` gives. The texts of one Arrow column lie in one buffer, so that a
few array operations find and hash the words of thousands of documents. The hash of a
byte range comes from prefix sums of a polynomial over random byte values, mixed once more
at the end; two different strings share one with probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A to Z
VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
VALUES_FOLDED = VALUES[LOWER]
# Bytes of text handled at once: the temporary arrays take about forty times as much. Of a
# longer text, words and their hashes are held whole, which takes about ten times its size.
BLOCK_BYTES = 1 << 20

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((BASE, INVERSE)):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of a polynomial over ``values`` up to each place, from which any range can be hashed."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power_tables(len(values) + 1)[0][: len(values)], out=sums[1:])
    return sums


class RangeHashes:
    """Hashes of byte ranges of ``data``, given in the order of their starts.

    Sums of a text longer than ``BLOCK_BYTES`` are made for one part of it at a time.
    """

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        self.data, self.values = data, VALUES_FOLDED if fold_case else VALUES
        self.sums = prefix_sums(self.values[data]) if len(data) <= BLOCK_BYTES else None

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if self.sums is not None:
            return mix((self.sums[ends] - self.sums[starts]) * power_tables(len(self.sums))[1][starts])
        total, open_ = np.zeros(len(starts), np.uint64), np.zeros(0, np.int64)
        for low in range(0, len(self.data), BLOCK_BYTES):
            high = min(low + BLOCK_BYTES, len(self.data))
            sums, down = prefix_sums(self.values[self.data[low:high]]), power_tables(BLOCK_BYTES + 1)[1]
            first, last = np.searchsorted(starts, (low, high))
            at = np.arange(first, last)
            total[at] = (sums[np.minimum(ends[at], high) - low] - sums[starts[at] - low]) * down[starts[at] - low]
            shift = np.array([pow(BASE, low - k, 2**64) for k in starts[open_].tolist()], np.uint64)
            total[open_] += sums[np.minimum(ends[open_], high) - low] * shift  # these began in an earlier part
            at = np.append(open_, at)
            open_ = at[ends[at] > high]
        return mix(total)


@dataclass
class Texts:
    """A block of texts: their bytes, and the bounds of each (a null text is empty)."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        sums = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=sums[1:])
        return np.diff(sums[self.bounds])


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string or binary column into blocks of about ``limit`` bytes of whole texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, values = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield Texts(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def pieces(texts: Texts, overlap: int, limit: int = BLOCK_BYTES) -> Iterator[tuple[Texts, int]]:
    """Cut a block that is one long text into pieces that share ``overlap`` bytes, with the place of each."""
    if len(texts.data) <= limit:
        yield texts, 0
        return
    for low in range(0, len(texts.data) - overlap, limit):
        data = texts.data[low : low + limit + overlap]
        yield Texts(texts.first, data, np.array([0, len(data)])), low


@dataclass
class Words:
    """Words of a block of texts: byte bounds, hashes, and the number of the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(texts: Texts, fold_case: bool, hashes: RangeHashes | None = None, separators: np.ndarray = SPACE) -> Words:
    """The words of a block; ``separators`` marks the bytes that lie between words."""
    data, bounds = texts.data, texts.bounds
    inside = ~separators[data]
    filled = bounds[:-1][np.diff(bounds) > 0]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    begin[filled] = inside[filled]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    last = filled[1:] - 1
    end[last] = inside[last]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    hashes = hashes or RangeHashes(data, fold_case)
    return Words(starts, ends, hashes(starts, ends), np.searchsorted(starts, bounds))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (runs across two texts included)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= np.uint64(BASE)
        total += hashes[k : k + n]
    return mix(total + np.uint64(size))


def shingle_sets(texts: Texts, size: int = 5) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, case of A-Z ignored.

    A text with fewer than ``size`` words has its whole word sequence as its only
    shingle; one without words has none.
    """
    words = find_words(texts, fold_case=True)
    grams = window_hashes(words.hashes, size)
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= size:
            run = np.sort(grams[a : b - size + 1])
            keep = np.empty(len(run), bool)
            keep[0] = True
            np.not_equal(run[1:], run[:-1], out=keep[1:])
            out.append(run[keep])
        elif b > a:
            out.append(window_hashes(words.hashes[a:b], b - a))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
