"""Vectorised word hashing over Arrow string columns.

Texts are taken as UTF-8 bytes.  A polynomial rolling sum over the whole buffer
gives the hash of any byte range in constant time, so words, word prefixes and
word windows are hashed without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    if base not in _POWERS or len(_POWERS[base]) < n:
        values = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
        values[0] = 1
        _POWERS[base] = np.multiply.accumulate(values)
    return _POWERS[base][:n]


#: A value for each byte: all bytes differ, or A-Z count as a-z.
EXACT = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED = mix(np.array([b + 32 if 65 <= b < 91 else b for b in range(256)], dtype=np.uint64) + np.uint64(1))

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_LETTER_OR_DIGIT = bytes(b for b in range(128) if not chr(b).isalnum())


@dataclass
class Words:
    """The words of a run of texts: byte range and hash of each, and where each
    text's words begin (``first`` has one entry more than there are texts)."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def inverse_powers(self) -> np.ndarray:
        """Factors that make ``sums`` differences independent of their place."""
        return _powers(_BASE_INVERSE, len(self.sums))

    def hashes(self, length: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first ``length`` bytes (all, if shorter)."""
        end = self.end if length is None else np.minimum(self.end, self.start + length)
        raw = (self.sums[end] - self.sums[self.start]) * self.inverse_powers()[self.start]
        return mix(raw + (end - self.start).astype(np.uint64))


def chunks(column: pa.Array, separators: bytes = WHITE_SPACE, values: np.ndarray = FOLDED) -> Iterator[tuple[int, Words]]:
    """Split a string column (null: empty) into runs of about ``CHUNK_BYTES`` and
    yield the index of each run's first text with its words, hashed by ``values``."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        data = whole[offsets[at]:offsets[to]]
        bounds = offsets[at:to + 1] - offsets[at]
        yield at, split_words(data, bounds, inside[data], values=values)
        at = to


def split_words(data: np.ndarray, bounds: np.ndarray, within: np.ndarray, breaks: np.ndarray | None = None,
                values: np.ndarray = FOLDED) -> Words:
    """Words are runs of bytes for which ``within`` holds; a byte in ``breaks``
    begins a new word in any case.  Texts end at ``bounds``."""
    begins, ends = within.copy(), within.copy()
    begins[1:] &= ~within[:-1]
    ends[:-1] &= ~within[1:]
    if breaks is not None:
        begins |= breaks
        ends[:-1] |= breaks[1:]
    edge = bounds[:-1][np.diff(bounds) > 0]  # a text's first and last byte also bound words
    begins[edge] = within[edge]
    ends[edge[1:] - 1] = within[edge[1:] - 1]
    start = np.flatnonzero(begins)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * _powers(_BASE, len(data)), out=sums[1:])
    return Words(data, bounds, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds), sums)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, and where each text's
    begin.  A text with fewer words has one: its whole sequence."""
    hashes, count = words.hashes(), np.diff(words.first)
    runs = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    first = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    length = np.repeat(np.minimum(count, size), runs)
    out = length.astype(np.uint64)
    padded = np.concatenate((hashes, np.zeros(size, dtype=np.uint64)))
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(k < length, padded[at + k], np.uint64(0))
    return mix(out), first
