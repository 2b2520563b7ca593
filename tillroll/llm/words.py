"""Hashes of words and word n-grams for whole columns of text.

The functions take an Arrow column of texts and return numpy arrays, so a
task handles millions of words without a Python step for each.  Word
separators are ASCII, which lets UTF-8 text be split byte by byte.  A word's
hash depends only on its bytes and is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000  # text handled at a time; a longer text is handled alone
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so no two values meet)."""
    values = (values ^ (values >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> _SHIFT)


def byte_values(separators: bytes, lower: bool = True) -> np.ndarray:
    """A random value for each byte, 0 for separators; A-Z count as a-z if ``lower``."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


WHITE_SPACE = bytes([32, *range(9, 14)])
BLANK_SEPARATED = byte_values(WHITE_SPACE)
LETTERS_AND_DIGITS = byte_values(bytes([*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)]))


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(SLICE_BYTES)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    both = []
    for factor in (_BASE, inverse):
        powers = np.full(size, factor, dtype=np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


class Words(NamedTuple):
    """Word hashes of consecutive texts; text i has ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text starts (NULL: empty)."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _hash_bytes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> Words:
    size = len(data)
    if size == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    powers, inverse = _usual_powers() if size <= SLICE_BYTES else _powers(size)  # tables for a long text are not kept
    value = values[data]
    inside = value != 0
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < size)]  # words never span two texts
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, last = np.flatnonzero(starts), np.flatnonzero(ends)
    value *= powers[:size]
    total = np.cumsum(value, dtype=np.uint64)
    before = np.where(start > 0, total[start - 1], np.uint64(0))
    return Words(mix((total[last] - before) * inverse[start]), np.searchsorted(start, offsets))


def word_slices(texts: pa.Array, values: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """Yield ``(from_row, to_row, words)`` for runs of texts of bounded size."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, to, _hash_bytes(data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row], values)
        row = to


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words, at the run's first word."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total += hashes[i:i + count] * _usual_powers()[0][i + 1]
    return mix(total)


def shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct ``n``-word shingle hashes.

    A text of fewer than ``n`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    grams = ngram_hashes(words.hashes, n)
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if hi - lo >= n:
            found = np.sort(grams[lo:hi - n + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif hi > lo:
            yield ngram_hashes(words.hashes[lo:hi], hi - lo) ^ np.uint64(hi - lo)
        else:
            yield np.zeros(0, np.uint64)


def set_digest(hashes: np.ndarray) -> bytes | None:
    """16 bytes that tell a set of distinct hashes from others; none for an empty set."""
    if not len(hashes):
        return None
    return np.array([mix(hashes).sum(), mix(hashes ^ np.uint64(0x5555)).sum() + np.uint64(len(hashes))]).tobytes()


def pack_ascending(values: np.ndarray) -> bytes:
    """Ascending values of up to 56 bits as bytes that shuffles compress well.

    Gaps are small, so their high bytes, stored side by side, are nearly all zero.
    """
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)[:, :7].T.tobytes()


def unpack_ascending(data: bytes) -> np.ndarray:
    """The values that ``pack_ascending`` was given."""
    gaps = np.zeros((len(data) // 7, 8), np.uint8)
    gaps[:, :7] = np.frombuffer(data, np.uint8).reshape(7, -1).T
    return np.cumsum(gaps.view(np.uint64).ravel(), dtype=np.uint64)
