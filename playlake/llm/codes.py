"""Vectors compressed to a few bytes each: one codebook entry per part of the vector.

A vector's components become integers and are cut into equal parts. Every part position
has a codebook of a few entries, fitted by Lloyd's iteration: each part goes to its nearest
entry, each entry moves to the mean of its parts.

The nearest entry is found by Orchard's search. Every entry keeps the others sorted by their
distance from it. The search walks the list of the best entry so far and goes over to the list
of any better one; entries met before are not measured again. An entry further than twice the
current distance cannot be nearer than the current one, so there the search ends. Distances are
squared integers, so results are exact and ties go to the entry with the lower index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.session import stored

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Larger components count as this much, so that distances and sums of billions of vectors fit 64 bits.
LARGEST = 1 << 27


def to_integers(vectors: DataFrame, vector: str, scale: int = SCALE) -> DataFrame:
    """The rows of `vectors` in a struct `row` without the vector, and its `components`: floor(scale * x).

    Rows whose vector is null, or has null or non-finite components, are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    bounded = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    others = [c for c in vectors.columns if c != vector]
    return vectors.where(F.col(vector).isNotNull() & finite).select(F.struct(*others).alias("row"), bounded.alias("components"))


@dataclass(frozen=True)
class Codebooks:
    """`entries` has the integer components by part, entry and position within the part."""

    entries: np.ndarray

    def __post_init__(self) -> None:
        parts, size, width = self.entries.shape
        apart = ((self.entries[:, :, None] - self.entries[:, None]) ** 2).sum(-1)
        apart[:, np.arange(size), np.arange(size)] = -1  # an entry comes first in its own list
        order = np.argsort(apart, axis=-1, kind="stable")
        ended = np.full((parts, size, 1), np.iinfo(np.int64).max)
        gaps = np.concatenate([np.take_along_axis(apart, order, -1), ended], -1)[..., 1:]
        neighbours = np.concatenate([order, np.zeros_like(ended)], -1)[..., 1:]
        # All codebooks lie behind one another, so that the parts of many vectors are searched at once.
        object.__setattr__(self, "_flat", self.entries.reshape(parts * size, width))
        object.__setattr__(self, "_gaps", gaps.reshape(parts * size, size))
        object.__setattr__(self, "_neighbours", (neighbours + size * np.arange(parts)[:, None, None]).reshape(parts * size, size))

    def nearest(self, components: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry and squared distance to it, per vector (row) and part (column)."""
        parts, size, width = self.entries.shape
        points = components.reshape(-1, width)
        n = len(points)
        first = np.tile(np.arange(parts) * size, len(components))
        best, place = first.copy(), np.zeros(n, np.int64)
        distance = ((points - self._flat[best]) ** 2).sum(1)
        met = np.zeros((n, size), bool)
        met[:, 0] = True
        going = np.arange(n)
        while len(going):
            near = self._gaps[best[going], place[going]] // 4 <= distance[going]
            going = going[near]
            candidate = self._neighbours[best[going], place[going]]
            place[going] += 1
            new = ~met[going, candidate - first[going]]
            asked, candidate = going[new], candidate[new]
            met[asked, candidate - first[asked]] = True
            found = ((points[asked] - self._flat[candidate]) ** 2).sum(1)
            better = (found < distance[asked]) | ((found == distance[asked]) & (candidate < best[asked]))
            moved = asked[better]
            best[moved], distance[moved], place[moved] = candidate[better], found[better], 0
        return (best - first).reshape(-1, parts), distance.reshape(-1, parts)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The integer components that codes (vectors x parts) stand for."""
        return self.entries[np.arange(len(self.entries)), codes].reshape(len(codes), -1)

    def sha256(self) -> str:
        """Digest of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), length)


def _first_entries(vectors: DataFrame, order: str, parts: int, size: int) -> np.ndarray:
    key = F.col(f"row.{order}").alias("key")
    keys = [r.key for r in vectors.select(key).where("key IS NOT NULL").distinct().orderBy("key").limit(size).collect()]
    first = vectors.select(key, "components").where(F.col("key").isin(keys)).groupBy("key").agg(F.min("components").alias("c"))
    rows = [r.c for r in first.orderBy("key").collect()]
    if len({len(r) for r in rows}) > 1 or rows and len(rows[0]) % parts:
        raise ValueError(f"vectors need one length that {parts} divides")
    return np.array(rows, np.int64).reshape(len(rows), parts, -1 if rows else 0).swapaxes(0, 1)


def fit_codebooks(vectors: DataFrame, order: str, parts: int = PARTS, size: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for the result of `to_integers`, fitted on all of its rows.

    They start as the vectors with the `size` smallest values of the column `order` (the smallest vector where
    one repeats). Entries that no part is nearest to stay. Sums come back for each entry, not for each row.
    """
    books = Codebooks(_first_entries(vectors, order, parts, size))
    for _ in range(rounds if books.entries.size else 0):
        sums = vectors.select("components").mapInArrow(_summed(books), "place int, total long").groupBy("place").agg(F.sum("total"))
        parts, size, width = books.entries.shape
        total = np.zeros(parts * size * (width + 1), np.int64)
        for place, value in sums.collect():
            total[place] = value
        total = total.reshape(parts, size, width + 1)
        count = total[..., width:]
        books = Codebooks(np.where(count > 0, total[..., :width] // np.maximum(count, 1), books.entries))
    return books


def _summed(books: Codebooks):
    parts, size, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * size, width + 1), np.int64)
        for batch in batches:
            components = _matrix(batch.column(0), parts * width)
            chosen = (books.nearest(components)[0] + size * np.arange(parts)).ravel()
            points = components.reshape(-1, width)
            for k in range(width):
                # Sums of a batch stay below 2^53, where doubles are exact.
                total[:, k] += np.bincount(chosen, points[:, k], parts * size).astype(np.int64)
            total[:, width] += np.bincount(chosen, minlength=parts * size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total.ravel()[used])], ["place", "total"])

    return run


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """(row, code, error) for the result of `to_integers`: the entry of each part as two hex digits, and the squared distance."""
    parts, _, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, distance = books.nearest(_matrix(batch.column("components"), parts * width))
            code = [bytes(c).hex() for c in chosen.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(code, pa.string()), pa.array(distance.sum(1))], ["row", "code", "error"])

    row = vectors.schema["row"].dataType.simpleString()
    return vectors.mapInArrow(run, f"row {row}, code string, error long")


def with_label_error(coded: DataFrame, label: str) -> DataFrame:
    """Adds `label_error`, the sum of `error` over the rows with an equal value of `label`; nulls are equal.

    The sums are stored before the join, so Spark sends a small table to every task and splits the rows of a
    frequent label otherwise.
    """
    coded = stored(coded, "codes")
    sums = stored(coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error")), "errors")
    return coded.join(sums, F.col(label).eqNullSafe(F.col("_label"))).drop("_label")
