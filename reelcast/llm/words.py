"""Vectorised word splitting and hashing of Arrow text columns.

Texts arrive in Spark's Arrow batches. Words are found and hashed with numpy
over the raw UTF-8 bytes of about a megabyte of texts at a time, so memory
stays flat whatever the batch holds and no Python object is made per word.
Upper-case A-Z counts as lower case everywhere; other bytes stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_class(separators: bytes) -> np.ndarray:
    """Lookup table: True for bytes that belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


# Words end at ASCII white space only.
SPACED = byte_class(bytes([0x20, *range(0x09, 0x0E)]))
# Words are runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_class(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scramble of unsigned 64-bit values (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    lowered = np.arange(256, dtype=np.uint64)
    lowered[65:91] += np.uint64(32)
    return mix(lowered + np.uint64(1)) | np.uint64(1)


_VALUES = _byte_values()


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


class Words(NamedTuple):
    """Words of some consecutive texts: the texts' positions in the batch, where
    each text's words begin in ``hashes`` (one more entry than texts), the word
    hashes, and the byte range of each word in ``data``."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def split_words(column: pa.Array, is_word: np.ndarray = SPACED) -> Iterator[Words]:
    """The words of every text in ``column``, about a megabyte of text at a time."""
    if len(column) == 0:
        return
    data, offsets = text_buffers(column)
    power, inverse = powers(_ODD, CHUNK_BYTES), powers(_ODD_INVERSE, CHUNK_BYTES)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        chunk = data[offsets[first]: offsets[last]]
        edges = offsets[first: last + 1] - offsets[first]
        if len(chunk) > len(power):
            power, inverse = powers(_ODD, len(chunk)), powers(_ODD_INVERSE, len(chunk))
        inside = np.zeros(len(chunk) + 2, dtype=bool)
        inside[1:-1] = is_word[chunk]
        starts_here = inside[1:-1] & ~inside[:-2]
        ends_here = inside[1:-1] & ~inside[2:]
        inner = edges[(edges > 0) & (edges < len(chunk))]
        starts_here[inner] = inside[1:-1][inner]  # a text's first byte never continues the text before it
        ends_here[inner - 1] = inside[1:-1][inner - 1]
        starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
        sums = np.zeros(len(chunk) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[chunk] * power[: len(chunk)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts]) if len(starts) else np.zeros(0, np.uint64)
        yield Words(first, np.searchsorted(starts, edges), hashes, starts, ends, chunk)
        first = last


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (empty if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * _ODD + hashes[k: k + n]
    return mix(out)


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words than
    ``size`` is one shingle, a text without words has none."""
    runs = windows(words.hashes, size)
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= size:
            yield np.unique(runs[start: end - size + 1])
        elif end > start:
            yield windows(words.hashes[start:end], end - start)
        else:
            yield np.zeros(0, dtype=np.uint64)


def count_words(column: pa.Array, is_word: np.ndarray = SPACED) -> np.ndarray:
    """Number of words of each text."""
    data, offsets = text_buffers(column)
    out, first = np.zeros(len(column), dtype=np.int64), 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        edges = offsets[first: last + 1] - offsets[first]
        inside = np.r_[False, is_word[data[offsets[first]: offsets[last]]]]
        begins = inside[1:] & ~inside[:-1]
        inner = edges[(edges > 0) & (edges < len(begins))]
        begins[inner] = inside[1:][inner]
        out[first:last] = np.diff(np.searchsorted(np.flatnonzero(begins), edges))
        first = last
    return out
