"""Hashing of word sequences over the raw bytes of Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Text bytes hashed at once; bounds the memory of one step.
CHUNK_BYTES = 500_000

#: A value for every byte: A-Z count as a-z, white space as nothing.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
for _upper in range(ord("A"), ord("Z") + 1):
    BYTE_VALUES[_upper] = BYTE_VALUES[_upper + 32]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITE_SPACE)] = True
BYTE_VALUES[_IS_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15 | 1


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of about ``most`` bytes: first row, bytes, offsets from 0.

    Nulls count as empty texts. A longer text forms a run of its own.
    """
    texts = pa.array(texts, pa.large_string()) if not isinstance(texts, pa.Array) else texts.cast(pa.large_string())
    texts = texts.fill_null("")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield start, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


_cached_powers = (_powers(_BASE, 1), _powers(_BASE, 1))


def _position_factors(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for positions 0 to count - 1."""
    global _cached_powers
    if len(_cached_powers[0]) < count:
        size = max(count, CHUNK_BYTES)
        tables = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        if size > CHUNK_BYTES:
            return tables
        _cached_powers = tables
    return _cached_powers


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the values from each start to the next; zeros do not count but keep their place."""
    up, down = _position_factors(len(values))
    return mix(np.add.reduceat(values * up[: len(values)], starts) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z read as a-z, and the number of words of every text."""
    if len(data) == 0:
        return np.empty(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[text_starts] = inside[text_starts]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, offsets))
    if len(starts) == 0:
        return np.empty(0, np.uint64), counts
    return run_hashes(BYTE_VALUES[data], starts), counts


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of every text: text index and hash, sorted by both.

    A text of fewer than ``width`` words has its whole word sequence as one
    shingle; a text without words has none.
    """
    words, counts = word_hashes(data, offsets)
    if len(words) == 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    left = (first + counts)[text] - np.arange(len(words))
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    sums = np.zeros(len(words), np.uint64)
    for place in range(width):
        factor = np.uint64(pow(_BASE, place + 3, 2**64))
        sums += np.where(left > place, mix(padded[place : place + len(words)] + factor) * factor, np.uint64(place + 1))
    whole = (left >= width) | (np.arange(len(words)) == first[text])
    text, hashes = text[whole], mix(sums[whole])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[fresh], hashes[fresh]
