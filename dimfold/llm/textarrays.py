"""Texts of an Arrow column as flat numpy arrays.

The helpers work on the UTF-8 bytes of many texts at once, so a batch costs
a few array passes instead of a Python loop over words.  Blocks hold about
``BLOCK_BYTES`` bytes (one longer text makes a block of its own), which
bounds the memory of the passes whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

# White space that separates words: blank, tab, line feed, vertical tab,
# form feed and carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_RNG = np.random.default_rng(20240229)
_BYTE_VALUE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SLOT_FACTOR = _RNG.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: tuple[np.ndarray, np.ndarray] | None = None


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows; a NULL text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    if len(column) == 0:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        if n > 2 * BLOCK_BYTES:  # one very long text: not kept
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and where each text's words start.

    Words are runs of bytes other than white space, within one text.
    """
    word = ~IS_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= word[edges]
    ends[edges - 1] |= word[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    power, inverse = _power_tables(len(data))
    values = _BYTE_VALUE[data] * power[:len(data)]
    total = np.cumsum(values, dtype=np.uint64)
    hashes = (total[stops] - total[starts] + values[starts]) * inverse[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, word_offsets: np.ndarray, size: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and where each text's runs start.

    A text of fewer words has one run holding them all; one without words
    has none.
    """
    counts = np.diff(word_offsets)
    ends = np.repeat(word_offsets[1:], counts)
    first = np.repeat(word_offsets[:-1], counts)
    index = np.arange(len(words))
    keep = (index + size <= ends) | (index == first)
    index, ends = index[keep], ends[keep]
    hashes = np.zeros(len(index), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        part = padded[index + k] * _SLOT_FACTOR[k]
        hashes += np.where(index + k < ends, part, np.uint64(0))
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix(hashes), np.concatenate([[0], np.cumsum(runs)])


# Lower-case ASCII letters and all bytes of non-ASCII characters stay; every
# other byte becomes a blank, so subwords never cross a word's edge.
_LETTER = np.full(256, 0x20, np.uint8)
_LETTER[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTER[0x80:] = np.arange(0x80, 0x100)


def subwords(data: np.ndarray, offsets: np.ndarray, size: int
             ) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` bytes (up to 7) inside words, one edge blank allowed at
    either end, packed into integers; and the text each belongs to.

    Letters are compared in lower case where they are ASCII.  Each text is
    read as if a blank stood before and after it.
    """
    return placed_subwords(data, offsets, size)[:2]


def placed_subwords(data: np.ndarray, offsets: np.ndarray, size: int
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The :func:`subwords`, the text each belongs to, and the byte of that
    text at which each starts (-1 for the blank before the text)."""
    n = len(offsets) - 1
    rows = np.repeat(np.arange(n), np.diff(offsets) + 2)
    padded = np.full(len(data) + 2 * n, 0x20, np.uint8)
    padded[np.arange(len(data)) + 2 * np.repeat(np.arange(n), np.diff(offsets)) + 1] = _LETTER[data]
    count = len(padded) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.zeros(count, np.int64)
    inner = np.ones(count, bool)
    for k in range(size):
        piece = padded[k:k + count]
        codes = (codes << 8) | piece
        if 0 < k < size - 1:
            inner &= piece != 0x20
    inner &= (rows[:count] == rows[size - 1:]) & ((padded[:count] != 0x20) | (padded[size - 1:] != 0x20))
    at = np.flatnonzero(inner)
    rows = rows[at]
    return codes[at], rows, at - offsets[rows] - 2 * rows - 1
