"""Hashes of the words and word shingles of many texts at once, over Arrow string arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LONG_WORD = 64
_FACTORS = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def byte_table(separators: str) -> np.ndarray:
    """For each byte what it counts as in a word: A-Z in lower case, ``separators`` (ASCII) as zero."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[0, *map(ord, separators)]] = 0
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    values = (values ^ values >> np.uint64(33)) * _FACTORS[0]
    values = (values ^ values >> np.uint64(33)) * _FACTORS[1]
    return values ^ values >> np.uint64(33)


def slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Runs of ``texts`` (string array, no nulls) of about ``max_bytes``, each with its first position."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def hash_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and where each text's words begin and end among them.

    A word is a longest run of bytes that ``table`` does not map to zero.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    size = int(ends[-1] - ends[0])
    ends -= ends[0]
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(texts.buffers()[2], np.uint8, size, int(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset]))
    content = np.zeros(size + 8, np.uint8)
    content[:size] = table[raw]
    inside = content[:size] != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = ends[(ends > 0) & (ends < size)]
    opens[cuts] |= inside[cuts]
    closes[cuts - 1] |= inside[cuts - 1]
    starts = np.flatnonzero(opens)
    lengths = np.flatnonzero(closes) + 1 - starts
    # Eight bytes at a time, read from any place.
    eights = np.ndarray((size + 1,), "<u8", content, strides=(1,))
    hashes = mix(lengths.astype(np.uint64))
    left = np.flatnonzero(lengths <= _LONG_WORD)
    for done in range(0, _LONG_WORD, 8):
        if not len(left):
            break
        rest = np.minimum(lengths[left] - done, 8)
        part = eights[starts[left] + done] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> ((8 - rest) * 8).astype(np.uint64))
        hashes[left] = mix(hashes[left] * np.uint64(3) ^ part)
        left = left[lengths[left] > done + 8]
    for word in np.flatnonzero(lengths > _LONG_WORD):
        whole = content[starts[word]:starts[word] + lengths[word]].tobytes()
        hashes[word] = int.from_bytes(hashlib.blake2b(whole, digest_size=8).digest(), "little")
    return hashes, np.searchsorted(starts, ends)


def hash_shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words; empty with fewer words."""
    count = max(0, len(words) - length + 1)
    hashes = mix(np.full(count, length, np.uint64))
    for k in range(length):
        hashes = mix(hashes * np.uint64(3) ^ words[k:k + count])
    return hashes
