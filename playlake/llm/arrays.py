"""Text columns as flat NumPy byte arrays, and word hashes over them.

Arrow keeps a text column as one run of UTF-8 bytes plus offsets. The functions
here work on that run directly, so a task handles thousands of texts with a few
vector operations instead of a Python loop over characters or words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The white space that ends a word: U+0020 and U+0009 to U+000D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

CHUNK_BYTES = 1 << 20

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: list[np.ndarray] = []


def flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its n + 1 offsets; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def row_chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about `size` bytes; a longer text is a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, min(stop, rows)
        row = stop


def word_spans(separator: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of non-separators, and how many runs each text has.

    `separator` marks the bytes between words. Words end with their text.
    """
    n = len(separator)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= separator[:-1]
    after[:-1] |= separator[1:]
    inside = ~separator
    starts = np.flatnonzero(inside & before)
    ends = np.flatnonzero(inside & after) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        n = max(n, CHUNK_BYTES + 1)
        tables = []
        for base in (_PRIME, _INVERSE):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[:] = tables
    return _powers[0], _powers[1]


class SpanHasher:
    """64-bit hashes of any byte spans of one buffer, each in constant time.

    Keeps the running sum of byte x prime^place (mod 2^64); the hash of a span is
    a difference of two sums, moved back to place 0 and mixed.
    """

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        return h


class HashIndex:
    """Numbers 64-bit keys 0, 1, 2, ... in the order in which they are first seen.

    An open-addressing table in two arrays, looked up and filled for whole arrays of hashes at a time.
    """

    def __init__(self) -> None:
        self.size = 0
        self._keys, self._places = np.zeros(1 << 16, np.uint64), np.full(1 << 16, -1, np.int32)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The first slot of each hash: the top bits of a product, which depend on all bits of the hash."""
        return (hashes * _PRIME) >> np.uint64(65 - len(self._keys).bit_length())

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        mask = np.uint64(len(self._keys) - 1)
        out = np.full(len(hashes), -1, np.int32)
        rest, slots, keys = None, self._slots(hashes), hashes
        while True:
            found = self._places[slots]
            out[slice(None) if rest is None else rest] = found
            going = np.flatnonzero((self._keys[slots] != keys) & (found >= 0))
            if not len(going):
                return out
            rest = going if rest is None else rest[going]
            slots, keys = (slots[going] + np.uint64(1)) & mask, keys[going]

    def add(self, hashes: np.ndarray) -> None:
        """Number new, distinct hashes."""
        places = np.arange(self.size, self.size + len(hashes), dtype=np.int32)
        self.size += len(hashes)
        if 2 * self.size > len(self._keys):
            used = self._places >= 0
            hashes, places = np.concatenate([self._keys[used], hashes]), np.concatenate([self._places[used], places])
            slots = 1 << (4 * self.size).bit_length()
            self._keys, self._places = np.zeros(slots, np.uint64), np.full(slots, -1, np.int32)
        mask = np.uint64(len(self._keys) - 1)
        slots = self._slots(hashes)
        while len(hashes):
            free = self._places[slots] < 0
            self._places[slots[free]] = places[free]
            won = free & (self._places[slots] == places)  # of several for one slot, the last was written
            self._keys[slots[won]] = hashes[won]
            hashes, places, slots = hashes[~won], places[~won], (slots[~won] + np.uint64(1)) & mask


def sum_by_row(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of `values` over consecutive runs of the given lengths; an empty run gives 0."""
    sums = np.concatenate([np.zeros(1, np.float64), np.cumsum(values, dtype=np.float64)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo `folds`; a null id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def filter_rows(docs: DataFrame, text_col: str, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text `keep` accepts, with all their columns."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column(place)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
