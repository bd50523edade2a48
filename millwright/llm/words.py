"""Words and word hashes of whole Arrow string columns.

Helpers for functions that run inside Spark tasks (``mapInArrow``).  A column
of texts is read as bytes, a few megabytes at a time, and words are found with
array operations instead of one Python step per word.  Every text is read to
its end, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes that separate words: the space and the control characters 9 to 13.
SPACES = np.ones(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = False

# Letters, digits and every byte of a non-ASCII character; used by lower-cased text.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 16
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_K1, _K2, _K3 = (np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits look random."""
    h = (h ^ (h >> np.uint64(30))) * _K2
    h = (h ^ (h >> np.uint64(27))) * _K3
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of a run of texts.

    ``data`` holds the texts' bytes, ``first``/``last`` each word's start and
    end in it, and ``rows[i]:rows[i + 1]`` the words of text ``i``.  A null
    text has no words.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, inside: np.ndarray):
        self.data, self.bounds = data, bounds
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        if len(data):
            edge[0], edge[-1] = inside[0], inside[-1]
        # A text's first and last byte end words too: texts touch each other in the buffer.
        cuts = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
        both = cuts[inside[cuts] & inside[cuts - 1]] if len(cuts) else cuts
        edges = np.flatnonzero(edge)
        if len(both):
            edges = np.sort(np.concatenate([edges, both, both]), kind="stable")
        self.first, self.last = edges[0::2], edges[1::2]
        self.rows = np.searchsorted(self.first, bounds)

    def texts(self, which: np.ndarray) -> pa.Array:
        """The bytes of the chosen words."""
        first, size = self.first[which], self.last[which] - self.first[which]
        ends = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)
        return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(self.data[at])])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        at, left = self.first, self.last - self.first
        out = mix((eight[at] & _MASKS[np.minimum(left, 8)]) + left.astype(np.uint64) * _K1)
        more = np.flatnonzero(left > 8)
        at, left = at[more] + 8, left[more] - 8
        while len(more):
            out[more] = mix((eight[at] & _MASKS[np.minimum(left, 8)]) ^ (out[more] * _K1))
            go = left > 8
            more, at, left = more[go], at[go] + 8, left[go] - 8
        return out


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(from_row, to_row, bytes, bounds)`` for runs of texts of about ``limit`` bytes.

    ``bounds`` has one entry more than there are rows.  A longer text makes a
    run of its own.
    """
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    column = column.fill_null(b"") if column.null_count else column
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    raw = column.buffers()[2] if n else None
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        to = min(to, row + SLICE_ROWS)
        yield row, to, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row]
        row = to


def words_of(data: np.ndarray, bounds: np.ndarray, keep: np.ndarray = SPACES, lower: bool = True) -> Words:
    data = LOWER[data] if lower else data
    return Words(data, bounds, keep[data])


def word_runs(
    column: pa.Array, keep: np.ndarray = SPACES, lower: bool = True, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int, Words]]:
    """The words of a column, a run of texts of about ``limit`` bytes at a time."""
    for row, to, data, bounds in text_slices(column, limit):
        yield row, to, words_of(data, bounds, keep, lower)
