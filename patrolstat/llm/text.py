"""Words and word shingles of many texts at once, as numpy arrays.

A word is a run of characters other than ASCII white space. Word and shingle
hashes have 64 bits and depend on nothing but the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Byte positions, text number and hash of each word, in text order."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and the position where each begins (and the last ends). NULL is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `limit` bytes of text (or one row), so that memory stays bounded."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = utf8(batch.column(column))[1][1:]
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def eight_bytes(blocks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position `at` on, as an integer; `blocks` comes from `in_blocks`."""
    block, shift = at >> 3, ((at & 7) << 3).astype(np.uint64)
    high = (blocks[block + 1] << np.uint64(1)) << (np.uint64(63) - shift)
    return (blocks[block] >> shift) | high


def in_blocks(data: np.ndarray) -> np.ndarray:
    """The bytes as 64-bit integers, with zeros behind the end."""
    padded = np.zeros((len(data) // 8 + 3) * 8, dtype=np.uint8)
    padded[:len(data)] = data
    return padded.view("<u8")


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = ~_WHITE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = inside.copy(), inside.copy()
    before[1:] &= ~inside[:-1] | edge[1:-1]
    after[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(before), np.flatnonzero(after) + 1
    doc = np.searchsorted(offsets, start, side="right") - 1

    blocks, length = in_blocks(data), end - start
    value = mix(length.astype(np.uint64) + _STEP)
    todo, at = np.arange(len(start)), 0
    while len(todo):
        left = length[todo] - at
        part = eight_bytes(blocks, start[todo] + at)
        short = left < 8
        part[short] &= (np.uint64(1) << (8 * left[short]).astype(np.uint64)) - np.uint64(1)
        value[todo] = mix(value[todo] * _STEP ^ part)
        todo, at = todo[left > 8], at + 8
    return Words(start, end, doc, value)


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the first word, and hash, of each run of `size` words within a text."""
    n = len(found.hash) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    first = np.flatnonzero(found.doc[:n] == found.doc[size - 1:])
    value = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        value = value * _STEP + found.hash[first + k]
    return first, mix(value)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each shingle of `size` words. A text with fewer words has one shingle of them all;
    one without words has none."""
    data, offsets = utf8(texts)
    found = words(data, offsets)
    first, value = windows(found, size)
    count = np.bincount(found.doc, minlength=len(texts))
    short = np.flatnonzero((count > 0) & (count < size))
    if not len(short):
        return found.doc[first], value
    begin = np.cumsum(count) - count
    whole = np.zeros(len(short), dtype=np.uint64)
    for k in range(size - 1):
        has = count[short] > k
        whole[has] = whole[has] * _STEP + found.hash[begin[short[has]] + k]
    doc = np.concatenate([found.doc[first], short])
    order = np.argsort(doc, kind="stable")
    return doc[order], np.concatenate([value, mix(whole)])[order]
