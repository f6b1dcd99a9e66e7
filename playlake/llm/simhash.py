"""SimHash fingerprints of word shingles, and links between near-equal ones.

A fingerprint takes every run of SHINGLE_WORDS words (A-Z lower-cased, joined by
one space) of a text, hashes it with 64-bit XXH64, and sets the bits that are set
in over half of the hashes. Repeated shingles count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrays import LOWER, SPACE, flat_bytes, row_chunks, word_spans
from playlake.operators.graph import connected_components
from playlake.session import stored

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
BLOCKS = 4
#: Number of reference fingerprints.
PIVOTS = 12


def fingerprints(texts: pa.Array, words_per_shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text; a text with fewer words is one shingle, one without words gives 0."""
    data, offsets = flat_bytes(texts)
    digest = partial(xxhash.xxh64_digest, seed=HASH_SEED)
    out = np.zeros(len(offsets) - 1, np.uint64)
    for a, b in row_chunks(offsets):
        part = LOWER[data[offsets[a]:offsets[b]]]
        starts, ends, words = word_spans(SPACE[part], offsets[a:b + 1] - offsets[a])
        # Copy the words with exactly one space after each, so that a shingle is one slice.
        lengths = ends - starts
        places = np.cumsum(lengths + 1) - (lengths + 1)
        joined = np.full(int((lengths + 1).sum()), 0x20, np.uint8)
        inside = np.zeros(len(part) + 1, np.int8)
        inside[starts] += 1
        inside[ends] -= 1  # words never touch, except where one text ends and the next begins
        joined[_word_places(places, lengths)] = part[np.cumsum(inside[:-1]).astype(bool)] if len(part) else part
        shingles = np.where(words > 0, np.maximum(words - words_per_shingle + 1, 1), 0)
        first = np.repeat(np.cumsum(words) - words, shingles) + _counting(shingles)
        last = np.minimum(first + words_per_shingle, np.repeat(np.cumsum(words), shingles)) - 1
        begin, end = places[first], places[last] + lengths[last]
        raw = joined.tobytes()
        hashes = np.frombuffer(b"".join([digest(raw[i:j]) for i, j in zip(begin.tolist(), end.tolist())]), np.uint8)
        out[a:b] = _majority(hashes.reshape(-1, 8), shingles)
    return out


def _counting(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count in turn."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


def _word_places(places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(places, lengths) + _counting(lengths)


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits set in over half of each text's hashes (big-endian rows of eight bytes)."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        begins = (np.cumsum(counts) - counts)[full]
        bits = np.add.reduceat(np.unpackbits(hashes, axis=1), begins, axis=0, dtype=np.int32)
        major = np.packbits(bits * 2 > counts[full][:, None], axis=1)
        out[full] = major.view(">u8").ravel()
    return out


def fingerprint_documents(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, *others: Column) -> DataFrame:
    """(doc_id, fingerprint as a signed long, `others`) for every row of `docs`; a null text has no words."""
    rows = docs.select("text", F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("fingerprint"), *others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array(fingerprints(batch.column("text"), words_per_shingle).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), marks, *batch.columns[3:]], batch.schema.names[1:])

    return rows.mapInArrow(run, rows.drop("text").schema)


def _pivots() -> list[int]:
    """Well-spread reference fingerprints from a linear recurrence, as signed longs."""
    value, out = 1, []
    for _ in range(PIVOTS):
        value = (value * 6364136223846793005 + 1442695040888963407) % (1 << 64)
        mixed = value ^ (value >> 29)
        out.append(mixed - (1 << 64) if mixed >> 63 else mixed)
    return out


def link_fingerprints(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most `max_bits` (0 to 2) bits.

    Two changed bits leave at least two of four blocks of 16 bits alone, so pairs are proposed by equal
    pairs of blocks. Each fingerprint carries its Hamming distances to the pivots. By the triangle
    inequality those of two near fingerprints differ by `max_bits` at most; a pair with a larger
    difference in any place is discarded, and the survivors are verified on all 64 bits.
    """
    if not 0 <= max_bits <= BLOCKS - 2:
        raise ValueError("the blocks find pairs of at most 2 differing bits")
    mark = F.col("fingerprint")
    blocks = [F.shiftrightunsigned(mark, 16 * k).bitwiseAND(F.lit(0xFFFF)) for k in range(BLOCKS)]
    keys = [
        F.shiftleft(F.shiftleft(blocks[i], 16).bitwiseOR(blocks[j]), 3).bitwiseOR(F.lit(n))
        for n, (i, j) in enumerate((i, j) for i in range(BLOCKS) for j in range(i))
    ]
    distances = [F.bit_count(mark.bitwiseXOR(F.lit(p))).alias(f"d{k}") for k, p in enumerate(_pivots())]
    table = marks.where("fingerprint IS NOT NULL").select("fingerprint").distinct().select("fingerprint", *distances, F.explode(F.array(*keys)).alias("key"))
    left, right = table.alias("l"), table.alias("r")
    near = F.lit(True)
    for k in range(PIVOTS):
        near &= F.abs(F.col(f"l.d{k}") - F.col(f"r.d{k}")) <= max_bits
    a, b = F.col("l.fingerprint"), F.col("r.fingerprint")
    same_key = F.col("l.key") == F.col("r.key")
    verified = F.bit_count(a.bitwiseXOR(b)) <= max_bits
    return left.join(right, same_key & (a < b) & near & verified).select(a.alias("a"), b.alias("b")).distinct()


def _classes(marks: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, component, component_id) for every fingerprint of `marks`.

    `component` tells groups apart; `component_id`, the smallest doc_id in a group, may be that of several
    groups if an id repeats with different texts.
    """
    components = connected_components(link_fingerprints(marks, max_bits)).toDF("fingerprint", "component")
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    classes = distinct.join(components, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("component"), "smallest")
    smallest = classes.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return stored(classes.join(smallest, "component").select("fingerprint", "component", "component_id"), "classes")


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs` (doc_id, text).

    The component is the smallest doc_id that can be reached over links. Equal fingerprints are one node, so
    a group of copies of any size costs one row after the first aggregation. A row without an id belongs to
    the component of its fingerprint; if no member has an id, the component is null.
    """
    marks = stored(fingerprint_documents(docs, words_per_shingle), "fingerprints")
    return marks.join(_classes(marks, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of `docs`, with all its columns, of every group of near-duplicates: that with the smallest doc_id.

    An id may repeat. With different texts, each of its rows counts in the group of its own text; of equal
    rows one stays. Rows without an id stay.
    """
    version = F.xxhash64("text").alias("version")
    marks = stored(fingerprint_documents(docs, words_per_shingle, version), "fingerprints")
    rows = marks.join(_classes(marks, max_bits), "fingerprint").where("doc_id = component_id")
    copies = rows.groupBy("component", "doc_id", "version").agg(F.count(F.lit(1)).alias("copies"))
    kept = stored(copies.groupBy("component").agg(F.min(F.struct("version", "doc_id", "copies")).alias("kept")).select("kept.*"), "kept")

    def of(kept: DataFrame) -> DataFrame:
        # The ids grow with the corpus, so they are never broadcast.
        same = (docs["doc_id"] == kept["doc_id"]) & (F.xxhash64(docs["text"]) == kept["version"])
        return docs.join(kept.hint("merge"), same, "left_semi")

    alone = of(kept.where("copies = 1")).unionByName(docs.where("doc_id IS NULL"))
    repeated = kept.where("copies > 1")
    return alone if repeated.isEmpty() else alone.unionByName(of(repeated).dropDuplicates(["doc_id", "text"]))
