"""Words, word hashes and shingles of whole texts, computed on Arrow buffers.

Texts stay UTF-8 bytes in one buffer for a block of rows, so that numpy
handles all words of the block at once.  A-Z count as a-z.  Nulls are empty
texts.  Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_byte_codes = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_byte_codes[65:91] = _byte_codes[97:123]
_is_word_byte = np.ones(256, bool)
_is_word_byte[[9, 10, 11, 12, 13, 32]] = False
_powers = {0: np.ones(1, np.uint64), 1: np.ones(1, np.uint64)}


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, row offsets, bytes) of consecutive rows of about max_bytes; a longer text is a block by itself."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def _powers_up_to(inverse: int, size: int) -> np.ndarray:
    if len(_powers[inverse]) < size:
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        steps = np.full(max(size, 2 * BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[inverse] = np.multiply.accumulate(steps)
    return _powers[inverse][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    return values ^ (values >> np.uint64(29))


def words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word between white space, and each row's first word (with a last bound)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _is_word_byte[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    opens[cuts] = inside[1:-1][cuts]
    closes[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes: a polynomial of its byte codes, cut out of running sums."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes[data] * _powers_up_to(0, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_up_to(1, len(data) + 1)[starts])


def shingles(hashes: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, row by row, and each row's first one (with a last bound).

    A row with fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(first_word)
    left = np.repeat(first_word[1:], counts) - np.arange(len(hashes))
    runs = hashes.copy()
    for step in range(1, size):
        further = np.flatnonzero(left > step)
        runs[further] = runs[further] * _STEP + hashes[further + step]
    keep = left >= size
    keep[first_word[:-1][counts > 0]] = True
    number = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(number)])


def shingle_blocks(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, shingle hashes, each row's first shingle) of consecutive rows."""
    for first, offsets, data in blocks(column):
        starts, ends, first_word = words(offsets, data)
        yield first, *shingles(hash_spans(data, starts, ends), first_word, size)
