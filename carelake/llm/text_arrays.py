"""Words and hashes of many texts at once, as numpy arrays over Arrow's text buffer.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Words, windows of words and character n-grams are
hashed as Rabin-Karp polynomials over prefix sums, so a batch of documents
takes a handful of array operations and no Python loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose words are hashed in one go; the arrays of one block stay in the cache.
BLOCK = 1 << 19

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _RADIX)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    radix = int(_RADIX)
    out = []
    for base in (radix, pow(radix, -1, 1 << 64)):
        powers = np.full(1 << bits, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every range; equal contents hash alike wherever they stand."""
    power, inverse = _powers(max(8, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) * _RADIX)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and each text's offset (one more at the end); null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``max_bytes`` of text (a longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = flat_text(batch.column(column))[1]
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text (one more at the end).

    ``inside`` marks the bytes that belong to words, if they are not all but white space.
    """
    inside = ~_SPACE[data] if inside is None else inside
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of every byte range (ascending, not overlapping); ``lower`` reads A-Z as a-z."""
    table = _LOWER_VALUES if lower else _BYTE_VALUES
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, side="right")))
        base = starts[i]
        out[i:j] = range_hashes(table[data[base : ends[j - 1]]], starts[i:j] - base, ends[i:j] - base)
        i = j
    return out


def window_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words that lie within one text, and the word each starts at."""
    if len(words) < width:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    counts = np.diff(first)
    at = np.arange(len(words), dtype=np.int64)
    at = at[at + width <= np.repeat(first[1:], counts)]
    return range_hashes(words, at, at + width), at


def take_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given byte ranges of UTF-8 ``data`` as one string array."""
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    taken = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(taken))).cast(pa.string())


def pack_positions(positions: np.ndarray) -> bytes:
    """Ascending positions as one byte per gap; 255 means that the gap goes on in the next byte."""
    more, rest = np.divmod(np.diff(positions, prepend=0), 255)
    ends = np.cumsum(more + 1)
    out = np.full(int(ends[-1]) if len(ends) else 0, 255, dtype=np.uint8)
    out[ends - 1] = rest
    return out.tobytes()


def unpack_positions(packed: bytes) -> np.ndarray:
    """The positions that :func:`pack_positions` packed."""
    gaps = np.frombuffer(packed, dtype=np.uint8)
    return np.cumsum(gaps, dtype=np.int64)[gaps != 255]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of every value among them."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.ones(len(ranked), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    places = np.empty(len(values), dtype=np.int64)
    places[order] = np.cumsum(new) - 1
    return ranked[new], places
