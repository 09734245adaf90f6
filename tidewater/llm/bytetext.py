"""Vectorised work on whole columns of text, used inside Spark's Arrow tasks.

A batch of texts is handled as one array of UTF-8 bytes with row offsets, so
that splitting into words or lines and hashing the pieces costs a few passes
over the bytes instead of Python work for each word. White space is always
the ASCII set: space and the codes 9 to 13.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_ROWS = 1 << 16
SLICE_BYTES = 2 << 20  # texts worked on at once; one longer text is taken alone

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = -(-n // SLICE_BYTES) * SLICE_BYTES + 1  # in steps, so that it rarely grows
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if size > 4 * SLICE_BYTES:  # not kept, so that one huge text holds no memory for ever
            return tables[0], tables[1]
        _powers[:] = tables
    return _powers[0], _powers[1]


def _prefix(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums, down


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; equal bytes hash equally
    wherever they stand."""
    sums, down = _prefix(_BYTE_CODES[data])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _BASE)


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of values, such as the hashes of consecutive words."""
    sums, down = _prefix(hashes)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def ramps(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... restarted for each size."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)


class Texts:
    """Consecutive rows of a text column: `data` holds the bytes of all rows,
    row i those from `offsets[i]` to `offsets[i + 1]`. Nulls are empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "")
        self.rows = len(column)
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + self.rows + 1].astype(np.int64)
        self.data = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, dtype=np.uint8)
        self.offsets = at - at[0]

    def words(self, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and for each row the index of its
        first word, closed by the number of words. `between` marks the bytes
        that separate words."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = ~between[self.data]
        first = inside[1:] & ~inside[:-1]
        last = inside[:-1] & ~inside[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        both = cuts[inside[cuts] & inside[cuts + 1]]  # rows that meet without a space
        first[both] = True
        last[both] = True
        starts, ends = np.flatnonzero(first[:-1]), np.flatnonzero(last)
        return starts, ends, np.searchsorted(starts, self.offsets)


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about max_bytes together, one row at least."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64))
    start = 0
    while start < len(column):
        done = sizes[start - 1] if start else 0
        stop = min(start + SLICE_ROWS, max(start + 1, int(np.searchsorted(sizes, done + max_bytes, side="right"))))
        yield start, stop
        start = stop


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches into pieces of bounded text size."""
    for batch in batches:
        texts = batch.column(column)
        for start, stop in slices(texts, max_bytes):
            part = batch.slice(start, stop - start)
            yield part, Texts(part.column(column))


class Lines:
    """The lines of some texts, split at line feeds; an empty text is one
    empty line. `rows` gives each line's row, `first` each row's first line,
    closed by the number of lines."""

    def __init__(self, texts: Texts):
        data, offsets = texts.data, texts.offsets
        feeds = np.flatnonzero(data == 10)
        feed_rows = np.searchsorted(offsets, feeds, side="right") - 1
        before = feed_rows + np.arange(len(feeds))  # the line that each feed ends
        self.first = np.arange(texts.rows + 1) + np.searchsorted(feeds, offsets)
        total = int(self.first[-1])
        self.starts, self.ends = np.empty(total, dtype=np.int64), np.empty(total, dtype=np.int64)
        self.starts[self.first[:-1]] = offsets[:-1]
        self.starts[before + 1] = feeds + 1
        self.ends[self.first[1:] - 1] = offsets[1:]
        self.ends[before] = feeds
        self.rows = np.repeat(np.arange(texts.rows), np.diff(self.first))


def code_points(data: np.ndarray) -> np.ndarray:
    """Number of characters that begin before each byte, closed by the total."""
    return np.append(0, np.cumsum((data & 0xC0) != 0x80))
