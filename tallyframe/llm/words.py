"""Hashes of words and of runs of words, computed for a whole batch of texts at once.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are UTF-8, whose multi-byte characters hold none of these bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
#: Words of more bytes than this are hashed one by one.
_LONG_WORD = 64


@dataclass
class Words:
    """The words of a batch of texts, in order. Word ``i`` of text ``t`` is at
    ``first[t] + i``; its bytes are ``data[start[j]:end[j]]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all bits."""
    h = (h ^ (h >> _SHIFT)) * _MIX
    h = (h ^ (h >> _SHIFT)) * _MIX
    return h ^ (h >> _SHIFT)


def text_slices(column: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``limit`` bytes each, one row at least."""
    ends = np.frombuffer(column.buffers()[1], dtype=_offset_type(column),
                         count=column.offset + len(column) + 1)[column.offset:]
    row = 0
    while row < len(column):
        upto = int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1
        upto = min(max(upto, row + 1), len(column))
        yield row, upto
        row = upto


def _offset_type(column: pa.Array):
    return np.int64 if pa.types.is_large_string(column.type) else np.int32


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text; a null has none. ``lower``: A-Z become a-z."""
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=_offset_type(column),
                            count=column.offset + len(column) + 1)[column.offset:].astype(np.int64)
    low, high = int(offsets[0]), int(offsets[-1])
    size = high - low
    data = np.zeros(size + 8, dtype=np.uint8)
    if size:
        data[:size] = np.frombuffer(column.buffers()[2], dtype=np.uint8, count=high)[low:]
    if lower:
        data = _LOWER[data]
    offsets = offsets - low
    inside = np.zeros(size + 1, dtype=bool)
    inside[:size] = _IS_WORD[data[:size]]
    before = np.zeros(size + 1, dtype=bool)
    before[1:] = inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < size)]
    start_mark = inside & ~before
    start_mark[cuts] = inside[cuts]
    end_mark = before & ~inside
    end_mark[cuts] = before[cuts]
    start, end = np.flatnonzero(start_mark), np.flatnonzero(end_mark)
    first = np.searchsorted(start, offsets)
    return Words(data, start, end, first, _hash_words(data, start, end))


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    length = end - start
    h = length.astype(np.uint64) * _MULTIPLIER
    if not len(start):
        return h
    eights = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    which = np.arange(len(start))
    for k in range(0, _LONG_WORD, 8):
        part = eights[start[which] + k] & _LOW_BYTES[np.minimum(length[which] - k, 8)]
        x = (h[which] ^ part) * _MIX
        h[which] = x ^ (x >> _SHIFT)
        which = which[length[which] > k + 8]
        if not len(which):
            return mixed(h)
    for j in which:
        word = data[start[j]:end[j]].tobytes()
        h[j] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return mixed(h)


def run_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every run of ``length`` words that lies within one text.

    Returns the hashes and, per text, where its runs start in them (one entry more than texts).
    """
    h = words.hashes
    counts = np.maximum(words.counts() - length + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    n = len(h) - length + 1
    if n <= 0 or not first[-1]:
        return np.zeros(0, dtype=np.uint64), first
    rolled = h[:n].copy()
    for k in range(1, length):
        rolled *= _MULTIPLIER
        rolled += h[k:n + k]
    at = np.repeat(words.first[:-1] - first[:-1], counts) + np.arange(first[-1])
    return mixed(rolled[at]), first
