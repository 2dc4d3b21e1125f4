"""Hashed character n-grams of many texts at once."""

from __future__ import annotations

import numpy as np

from carelake.llm.text_arrays import mix

_RADIX, _SPREAD = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)
#: Small letters for the code points of the Latin, Greek, Cyrillic and Armenian alphabets.
_LOWER = np.array([ord(chr(i).lower()) if len(chr(i).lower()) == 1 else i for i in range(0x590)], dtype=np.uint32)


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 texts one after another, and where every text's begin."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.concatenate([data, np.zeros(3, dtype=np.uint8)])
    codes = data[first].astype(np.uint32)
    for size, least, bits in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        long = np.flatnonzero((codes >= least) & (codes < 256)) if size == 2 else long[data[first[long]] >= least]
        value = data[first[long]].astype(np.uint32) & bits
        for k in range(1, size):
            value = (value << np.uint32(6)) | (padded[first[long] + k] & np.uint32(0x3F))
        codes[long] = value
    return codes, np.searchsorted(first, offsets)


def char_grams(codes: np.ndarray, offsets: np.ndarray, size: int, bits: int, lower: bool = False) -> np.ndarray:
    """For every character the bucket, below ``2**bits``, of the n-gram of ``size`` characters that begins there.

    N-grams that would run past the end of their text get the bucket
    ``2**bits``.  ``lower`` reads capital letters as small ones.
    """
    if lower:
        codes = np.where(codes < len(_LOWER), _LOWER[np.minimum(codes, len(_LOWER) - 1)], codes)
    values = (mix(codes) >> np.uint64(32)).astype(np.uint32)
    total = values.copy()
    for k in range(1, size):
        total *= _RADIX
        total[:-k] += values[k:]
    total ^= total >> np.uint32(15)
    buckets = ((total * _SPREAD) >> np.uint32(32 - bits)).astype(np.int64)
    for k in range(1, size):
        ends = offsets[1:] - k
        buckets[ends[ends >= offsets[:-1]]] = 1 << bits
    return buckets


def sums_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between each pair of offsets; 0 for an empty text."""
    out = np.zeros(len(offsets) - 1)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full])
    return out
