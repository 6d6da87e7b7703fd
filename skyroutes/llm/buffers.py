"""Whole columns of text as one byte array, for vectorised work inside a task.

Functions here take the Arrow batches that Spark hands to a task and never
loop over characters or words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column end to end, and each row's start (plus the end); null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 512 << 10) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows holding about ``most_bytes`` of text each, or one longer row.

    Arrow keeps freed memory for later. Workers live long and share a machine, so what the work on one run has freed
    is given back before the next.
    """
    _, ends = text_bytes(batch.column(column))
    start = 0
    while start < len(batch):
        stop = int(np.searchsorted(ends, ends[start] + most_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(batch))
        yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()
        start = stop


def slices_of(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between successive ``ends`` as a binary array, without copying."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(ends, np.int64)), pa.py_buffer(data)])


def mix(values: np.ndarray) -> np.ndarray:
    """A random-looking, invertible map of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = values + _BASE
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))


def _all_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash base and of its inverse."""
    return tuple(np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base)]))
                 for base in (_BASE, _BASE_INVERSE))


_kept_powers = lru_cache(maxsize=1)(_all_powers)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers; a worker keeps those for usual slices, and longer ones go after use."""
    usual = 1 << 20
    return _kept_powers(usual) if size <= usual else _all_powers(size)


class SubstringHashes:
    """Hashes of any substring of a byte array in constant time.

    A substring's value is the polynomial of its bytes modulo 2**64, taken as
    the difference of two prefix sums and shifted back to position 0, so equal
    substrings have equal values wherever they stand.
    """

    def __init__(self, data: np.ndarray) -> None:
        powers, self._back = _powers(1 << len(data).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        terms = _BYTE_VALUES[data]
        terms *= powers[:len(data)]
        np.cumsum(terms, out=self._sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash of each substring [start, stop)."""
        return mix((self._sums[stops] - self._sums[starts]) * self._back[starts])

    def all_of_length(self, length: int) -> np.ndarray:
        """Hash of the substring of ``length`` bytes at every position that has one."""
        if len(self._sums) <= length:
            return np.zeros(0, np.uint64)
        values = self._sums[length:] - self._sums[:-length]
        values *= self._back[:len(values)]
        return mix(values)


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of every run of bytes above ASCII space, and each row's first word (plus the end).

    A word never crosses from one row into the next.
    """
    seen = data > 32
    left = np.ones(len(data), bool)
    left[1:] = ~seen[:-1]
    left[ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(seen & left)
    right = np.ones(len(data), bool)
    right[:-1] = left[1:] | ~seen[1:]
    stops = np.flatnonzero(seen & right) + 1
    return starts, stops, np.searchsorted(starts, ends)


def shingle_hashes(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``words`` successive lower-cased words, with the row of each.

    A row with fewer words than that gives one shingle of all its words; a row
    without words gives none.
    """
    data, ends = text_bytes(pc.utf8_lower(column))
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts, stops, first = word_spans(data, ends)
    hashes = SubstringHashes(data).of(starts, stops)
    counts = np.diff(first)
    given = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    rows = np.repeat(np.arange(len(counts)), given)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(given) - given, given) + first[rows]
    last = first[rows + 1]
    out = np.zeros(len(rows), np.uint64)
    for k in range(words):
        inside = at + k < last
        out = np.where(inside, mix(out ^ hashes[np.minimum(at + k, len(hashes) - 1)]), out)
    return out, rows
