"""Whole Arrow batches of text as flat NumPy arrays: bytes, words and word shingles.

The helpers work on the UTF-8 bytes of many texts at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@cache
def lowered_bytes() -> np.ndarray:
    """Per byte: 0 outside words, else the lower-case byte. Bytes of non-ASCII letters are word bytes."""
    table = np.zeros(256, np.uint64)
    for byte in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
        table[byte] = byte
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


MAX_ROWS = 1 << 16  # in a block, so that a row's number fits above a 48-bit hash

_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of them."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, 1 << 21)
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 1 << 64))):
            out = np.full(size, base, np.uint64)
            out[0] = 1
            _POWERS[name] = np.multiply.accumulate(out)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    return h ^ (h >> np.uint64(29))


def text_blocks(column: pa.Array, block_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of rows of about ``block_bytes`` (one row at least).

    Yields the first row's index, the run's bytes, and its rows' offsets in them. Null is empty.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), first + MAX_ROWS, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """64-bit hashes of the bytes between each start and end."""
    up, down = _powers(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up, dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Case-blind 64-bit hashes of all words (runs of letters and digits), and each one's row."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    values = lowered_bytes()[data]
    inside = values > 0
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~row_start[:-1]
    after = np.concatenate((inside[1:], [False])) & ~row_start[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = _powers(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up, dtype=np.uint64)))
    hashes = (sums[ends] - sums[starts]) * down[starts]
    return mix(hashes), np.searchsorted(offsets, starts, "right") - 1


def shingle_hashes(words: np.ndarray, rows: np.ndarray, n_rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a row; a row with fewer words gives one shingle."""
    counts = np.bincount(rows, minlength=n_rows)
    first = np.cumsum(counts) - counts
    if not len(words):
        return words, rows
    combined, whole = np.zeros(len(words), np.uint64), np.zeros(len(words), bool)
    for k in range(width):
        there = np.flatnonzero(rows[k:] == rows[:len(rows) - k]) if k else np.arange(len(rows))
        combined[there] = combined[there] * _BASE + words[there + k]
        if k == width - 1:
            whole[there] = True
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole[first[short]] = True
    return mix(combined[whole]), rows[whole]
