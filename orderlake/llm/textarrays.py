"""Texts of an Arrow batch as flat byte arrays: words, hashes of slices, packing by bucket.

Python workers see whole Arrow batches; these helpers turn a text column into one array of
UTF-8 bytes with an offset per text, so that words and windows are found and hashed by
array operations instead of loops over strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, so that the arrays made from them stay small. A longer
#: text is handled whole, on its own.
CHUNK_BYTES = 1 << 20
#: Most texts handled at once.
CHUNK_TEXTS = 2048

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.default_rng(20240229)
_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def flat_texts(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each begins (one more entry for the end); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, starts - starts[0]


def chunks(starts: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of at most CHUNK_TEXTS texts, of about ``limit`` bytes together; every text is in one range."""
    first, count = 0, len(starts) - 1
    while first < count:
        last = int(np.searchsorted(starts, starts[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + CHUNK_TEXTS, count)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any range of bits serves as a hash."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(base: int, count: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < count:
        steps = np.full(max(count, CHUNK_BYTES * 2), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps)
        if count <= CHUNK_BYTES * 2:
            _powers[base] = have
    return have


class SliceHashes:
    """Hashes of any slices of a byte array, each in constant time (a polynomial modulo 2^64)."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        n = len(data)
        self._inverse = _power(_INVERSE, n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        codes = (_LOWER_CODES if lower else _CODES)[data]
        codes *= _power(_BASE, n + 1)[:n]
        np.cumsum(codes, out=self._sums[1:])

    def __call__(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[begins]) * self._inverse[begins] + (ends - begins).astype(np.uint64))


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each word (a run of bytes that are no ASCII white space), and its text's number."""
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    gap = _SPACE[data] if len(data) else np.zeros(0, bool)
    begin, end = ~gap, ~gap
    begin[1:] &= gap[:-1] | edge[1:-1]
    end[:-1] &= gap[1:] | edge[1:-1]
    begins, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return begins, ends, np.searchsorted(starts, begins, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word in order, and its text's number."""
    begins, ends, text = words(data, starts)
    return SliceHashes(data, lower)(begins, ends), text


def first_of_runs(values: np.ndarray) -> np.ndarray:
    """True where a sorted array's value differs from the one before."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def buckets_of(keys: np.ndarray, count: int) -> np.ndarray:
    """Bucket of each hash: its upper 32 bits scaled to ``count``."""
    return ((keys >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)


def packed(keys: np.ndarray, columns: dict[str, np.ndarray], count: int) -> pa.RecordBatch:
    """One row for each bucket that has keys: their columns as bytes, so that a shuffle moves few, large rows."""
    bucket = buckets_of(keys, count).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.append(np.flatnonzero(first_of_runs(bucket)), len(bucket)) if len(bucket) else np.zeros(1, int)
    out = {"bucket": pa.array(bucket[cuts[:-1]], pa.int32())}
    for name, values in columns.items():
        values = values[order]
        offsets = pa.py_buffer((cuts * values.itemsize).astype(np.int32).tobytes())
        out[name] = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, offsets, pa.py_buffer(values.tobytes())])
    return pa.RecordBatch.from_pydict(out)


def unpacked(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """The values of all rows of a packed column, one after another."""
    return flat_texts(column)[0].copy().view(kind)
