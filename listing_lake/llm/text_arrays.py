"""Words, lines and hashes of whole text columns as numpy arrays.

The Arrow buffers of a text column are read as one byte array, so splitting
and hashing cost a few array passes instead of a Python step per word.  A
batch is worked through in slices of a few megabytes, which bounds the memory
of a task whatever the number of rows in a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

#: Spans of more bytes than this are hashed one by one: the sums that hash many short spans at once cannot tell some long
#: ones apart, such as a Thue-Morse sequence and its complement.
LONG_SPAN = 32

_SEED = np.random.Generator(np.random.PCG64(20240517))
_BYTE_CODE = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True

NOT_ALPHANUMERIC = np.zeros(256, bool)
for _first, _last in ((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)):
    NOT_ALPHANUMERIC[_first:_last + 1] = True


@lru_cache
def _powers(base: int) -> np.ndarray:
    """Powers of the base, as many as the bytes hashed together; made once in each process, not sent to it."""
    out = np.full(SLICE_BYTES + LONG_SPAN + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of rows: first row, row after the last, their bytes, and where each row starts.

    The offsets have one more entry than there are rows.  A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def spans(text: np.ndarray, rows: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest runs of bytes that are not in ``gap`` and do not cross rows: starts, ends, and each row's first span."""
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = ~gap[text]
    edge = np.zeros(len(text) + 1, bool)
    edge[rows] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return starts, ends, np.searchsorted(starts, rows)


def hash_spans(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; spans are in order and do not overlap."""
    out = np.zeros(len(starts), np.uint64)
    long = ends - starts > LONG_SPAN
    if long.any():
        whole = memoryview(np.ascontiguousarray(text))
        digests = [hashlib.blake2b(whole[a:b], digest_size=8).digest()
                   for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True)]
        out[long] = np.frombuffer(b"".join(digests), np.uint64)
        out[~long] = hash_spans(text, starts[~long], ends[~long])
        return out
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + SLICE_BYTES, "right")))
        part = text[low:ends[last - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[part] * _powers(_BASE)[:len(part)], out=sums[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[end] - sums[begin]) * _powers(_BASE_INVERSE)[begin] + (end - begin).astype(np.uint64)
        first = last
    return mix(out)


def hash_text(text: str) -> int:
    """The hash that ``hash_spans`` gives a span with this text."""
    data = np.frombuffer(text.encode(), np.uint8)
    return int(hash_spans(data, np.array([0]), np.array([len(data)]))[0])


def word_hashes(text: np.ndarray, rows: np.ndarray, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all rows, A-Z lower-cased, and each row's first word (one more entry than rows)."""
    lower = LOWER[text]
    starts, ends, first = spans(lower, rows, gap)
    return hash_spans(lower, starts, ends), first


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and each row's first shingle.

    A row with some words but fewer than ``size`` has one shingle, its whole sequence.
    """
    counts = np.diff(first)
    short = (counts > 0) & (counts < size)
    windows = np.where(short, 1, np.maximum(counts - size + 1, 0))
    begin = np.concatenate(([0], np.cumsum(windows)))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], windows)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    for step in range(size):
        out = (out ^ padded[at + step]) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    for row in np.flatnonzero(short):
        value = np.uint64(counts[row])
        for word in words[first[row]:first[row + 1]]:
            value = mix(np.array([value ^ word], np.uint64))[0]
        out[begin[row]] = value
    return mix(out), begin
