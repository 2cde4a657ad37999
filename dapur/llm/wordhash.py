"""Words of many texts as arrays: positions and 64-bit hashes, without a Python object per word.

An Arrow string column keeps its texts in one byte buffer. The functions here
find all words of a slice of such a column at once and hash them with one
polynomial prefix sum, so a word, a word's beginning or a run of words is
hashed in constant time wherever it starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_WORD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_240_607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACES = np.zeros(256, bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, for at least ``n`` positions."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_MULTIPLIER, _INVERSE)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers[k] = np.multiply.accumulate(row)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _WORD_MULTIPLIER
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    Yields (first row, bytes, offsets of the texts in them). Null texts are
    empty. A text longer than the limit makes a run of its own.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of a run of texts; ``starts`` and ``ends`` are byte positions, ``docs`` the text of each word."""

    starts: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    firsts: np.ndarray  # index of each text's first word, plus the number of words
    prefix: np.ndarray  # prefix sums of the bytes' hash terms

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans; equal bytes give equal hashes wherever they stand."""
        inverse = _power_tables(len(self.prefix))[1]
        return mix((self.prefix[ends] - self.prefix[starts]) * inverse[starts])

    def hashes(self) -> np.ndarray:
        return self.span_hash(self.starts, self.ends)


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACES,
               fold: np.ndarray | None = None) -> Words:
    """All maximal runs of bytes that are no separators; no word crosses from one text into the next."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~separators[data]
    starts_at = inside[1:-1] & ~inside[:-2]
    cuts = offsets[:-1][offsets[:-1] < n]
    starts_at[cuts] = inside[1:-1][cuts]
    starts = np.flatnonzero(starts_at)
    ends_at = inside[1:-1] & ~inside[2:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends_at[last] = inside[1:-1][last]
    ends = np.flatnonzero(ends_at) + 1
    firsts = np.searchsorted(starts, offsets)
    docs = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * _power_tables(n + 1)[0][:n], out=prefix[1:])
    return Words(starts, ends, docs, firsts, prefix)


def windows(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they all lie in one text."""
    n = len(hashes)
    total = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        total[:n - k] = total[:n - k] * np.uint64(_MULTIPLIER) + hashes[k:]
        if k:
            total[n - k:] = 0
    room = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(n)
    return mix(total), room >= size
