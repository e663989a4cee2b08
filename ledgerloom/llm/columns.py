"""Number columns packed into one binary value, so that a shuffle moves few bytes and few rows."""

from __future__ import annotations

import struct

import numpy as np


def pack(*columns: np.ndarray) -> bytes:
    """Pack equally long integer columns; each takes only as many bytes a value as its range needs."""
    n = len(columns[0])
    parts = [struct.pack("<IB", n, len(columns))]
    for c in columns:
        unsigned = c.dtype == np.uint64
        low = int(c.min()) if n else 0
        spread = (int(c.max()) - low) if n else 0
        width = (spread.bit_length() + 7) // 8
        moved = c - np.uint64(low) if unsigned else (c.astype(np.int64) - np.int64(low)).view(np.uint64)
        parts.append(struct.pack("<?BQ", unsigned, width, low & (2**64 - 1)))
        parts.append(np.ascontiguousarray(moved).astype("<u8").view(np.uint8).reshape(n, 8)[:, :width].tobytes())
    return b"".join(parts)


def unpack(data: bytes) -> list[np.ndarray]:
    """The columns given to :func:`pack`: uint64 where they were, else int64."""
    n, count = struct.unpack_from("<IB", data)
    at, out = 5, []
    for _ in range(count):
        unsigned, width, low = struct.unpack_from("<?BQ", data, at)
        at += 10
        full = np.zeros((n, 8), np.uint8)
        if width:
            full[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
        at += n * width
        column = full.reshape(-1).view("<u8") + np.uint64(low)
        out.append(column if unsigned else column.view(np.int64))
    return out


def unpack_all(rows: list[bytes]) -> list[np.ndarray]:
    """The columns of several packed values, one after the other."""
    return [np.concatenate(parts) for parts in zip(*map(unpack, rows), strict=True)]


def runs(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins, in columns that are sorted together."""
    if not len(sorted_columns[0]):
        return np.zeros(0, np.int64)
    new = np.zeros(len(sorted_columns[0]), bool)
    new[0] = True
    for c in sorted_columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def stops(starts: np.ndarray, n: int) -> np.ndarray:
    """Where the runs that begin at ``starts`` end, in columns of ``n`` rows."""
    return np.append(starts[1:], n)[: len(starts)]
