"""Vectorised text helpers that run inside Spark tasks.

Texts arrive as Arrow columns.  Everything here works on the bytes of many
texts at once with NumPy, in pieces of bounded size, so that memory does not
grow with the number of rows in an Arrow batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
#: Space and the control characters from tab to carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_STEP = np.uint64(0x9E3779B97F4A7C13)
_BACK = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(max(n, PIECE_BYTES + 4096), _STEP if which == "up" else _BACK, np.uint64)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which][:n]


class Prints:
    """Fingerprints of any stretch of a symbol sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _power("up", len(symbols)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit fingerprints of the stretches [start, end)."""
        raw = (self.sums[end] - self.sums[start]) * _power("down", len(self.sums))[start]
        return mix(raw + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def windows(self, length: int) -> np.ndarray:
        """Fingerprints of every stretch of one length, by start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * _power("down", n) + np.uint64(length))


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of at most ``limit`` bytes.

    Yields the first row, the bytes of the run and the rows' offsets in them;
    a longer text comes alone and whole.  Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(n, max(end, row + 1))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    pa.default_memory_pool().release_unused()  # idle workers should not hold on to it


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in a piece, and each row's first word.

    A word is a run of bytes that are not ``gaps`` (by default white space); it
    ends with its row.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gaps[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # one row ends in a word and the next begins with one
    starts[joined] = ends[joined] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return start, end, np.searchsorted(start, offsets)


#: The symbol that stands for each byte in fingerprints of words.
_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))


def word_prints(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A fingerprint for each word."""
    return Prints(_SYMBOLS[data]).of(start, end)


def sha256_hex(data: bytes | memoryview | np.ndarray) -> str:
    return hashlib.sha256(data).hexdigest()


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and all others unchanged."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
